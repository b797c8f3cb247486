"""Filter URLs with allow and block lists that may be far larger than executor memory.

A ``(host, path, verdict)`` rule matches a URL on that host or any subdomain whose path starts with
the rule's path. Spark writes the rules to segment files that store a sorted array of 64-bit xxHash
digests alongside the full keys. Tasks memory-map the files, look up a batch of keys with one
vectorised binary search, and compare the stored keys, so a hash collision never affects a verdict.
Rules are applied map-side; pages are not shuffled.

The index has one key per rule, plus one per host that lists the path lengths of its rules. A URL
is first looked up by its host suffixes, and then only by path prefixes of those lengths.
"""

import json
import math
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tieout.llm.expressions import coalesce_empty, make_struct
from tieout.sources import files
from tieout.sources.task_files import resolve_uri, whole_file

ALLOW, BLOCK = "allow", "block"

_MANIFEST_FILE = "_index.json"
_MAX_COPIED_BYTES = 16 * 2**30
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


class RuleIndex(NamedTuple):
    """Metadata of a built index. Keys are partitioned by digest modulo ``n_segments``."""

    folder: str
    n_segments: int
    file_names: dict[str, str]
    n_bytes: int
    longest_host: int


def extract_host(url: Column | str) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return _ascii_lower(
        F.regexp_extract(coalesce_empty(url), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column | str) -> Column:
    """Extract the text after the host, up to ``?`` or ``#``."""
    return F.regexp_extract(coalesce_empty(url), _HOST_AND_PATH_PATTERN, 2)


def build_rule_index(
    rules: DataFrame, folder: str, rules_per_segment: int = 1_000_000
) -> RuleIndex:
    """Write an index of ``(host, path, verdict)`` rules to a folder without an existing index.

    A null path matches every path. Invalid rules are dropped: those with no host or no verdict,
    and those whose path does not start with ``/``. If duplicate rules conflict, ``block`` takes
    precedence. Any verdict other than ``allow`` or ``block`` raises ``ValueError``.
    """
    spark = rules.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.exists(spark, f"{folder}/{_MANIFEST_FILE}"):
        raise FileExistsError(folder)
    host = _ascii_lower(coalesce_empty("host"))
    path = coalesce_empty("path")
    verdict = F.col("verdict")
    valid_rules = rules.filter(
        host.rlike("^[^/]+$") & path.rlike(r"^(/|\z)") & verdict.isNotNull()
    )
    n_rules, max_host_length, unknown_verdict = valid_rules.select(
        F.count("*"),
        F.max(F.length(host)),
        F.max(F.when(~verdict.isin(ALLOW, BLOCK), verdict)),
    ).first()
    if unknown_verdict is not None:
        raise ValueError(f"a rule has the verdict {unknown_verdict!r}")
    n_segments = max(1, math.ceil(n_rules / rules_per_segment))
    build_id = uuid4().hex

    def write_segment(entries: pa.Table) -> pa.Table:
        segment = entries["segment"][0].as_py()
        name = f"rules-{build_id}-{segment:05d}.arrow"
        sorted_entries = (
            entries.drop_columns("segment").sort_by("digest").combine_chunks()
        )
        with whole_file(f"{folder}/{name}") as file, pa.ipc.new_file(
            file, sorted_entries.schema
        ) as writer:
            writer.write_table(sorted_entries, max_chunksize=len(sorted_entries))
        return pa.table(
            {"segment": [segment], "name": [name], "n_bytes": [sorted_entries.nbytes]}
        )

    host_entry = make_struct(key=host, path_length=F.length(path), blocks=F.lit(None))
    rule_entry = make_struct(
        key=F.concat(host, path), path_length=F.lit(None), blocks=verdict == BLOCK
    )
    segment_files = (
        valid_rules.select(F.inline(F.array(host_entry, rule_entry)))
        .groupBy("key")
        .agg(
            F.collect_set("path_length").alias("path_lengths"),
            F.max("blocks").alias("blocks"),
        )
        .withColumn("digest", F.xxhash64("key"))
        .withColumn("segment", F.pmod("digest", F.lit(n_segments)))
        .groupBy("segment")
        .applyInArrow(write_segment, "segment long, name string, n_bytes long")
        .collect()
    )
    manifest = {
        "n_segments": n_segments,
        "file_names": {str(row.segment): row.name for row in segment_files},
        "n_bytes": sum(row.n_bytes for row in segment_files),
        "longest_host": max_host_length or 0,
    }
    files.create_text(spark, f"{folder}/{_MANIFEST_FILE}", json.dumps(manifest))
    return RuleIndex(folder, **manifest)


def open_rule_index(spark: SparkSession, folder: str) -> RuleIndex:
    """Load an existing index from its manifest."""
    folder = files.qualify_path(spark, folder)
    return RuleIndex(
        folder, **json.loads(files.read_text(spark, f"{folder}/{_MANIFEST_FILE}"))
    )


def apply_url_rules(
    pages: DataFrame, index: RuleIndex, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add or replace the ``host``, ``path``, ``rule`` and ``verdict`` columns.

    The longest matching rule applies, with ties broken by the longer host. If no rule matches,
    ``rule`` is null and the verdict is ``default``. A URL that is null or has no ``://`` has an
    empty host and path, and matches no rule.
    """
    resolve_path = _build_segment_path_resolver(pages.sparkSession, index)

    @F.arrow_udf("rule string, blocks boolean")
    def probe_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        segment_paths = {
            int(segment_id): resolve_path(name)
            for segment_id, name in index.file_names.items()
        }
        lookup = DigestLookup(segment_paths, index.n_segments)
        decisions = _match_rules(
            hosts.to_pylist(), paths.to_pylist(), lookup, index.longest_host
        )
        return pa.array(
            decisions, pa.struct({"rule": pa.string(), "blocks": pa.bool_()})
        )

    host = extract_host(url_col)
    path = extract_path(url_col)
    decision = probe_rules(host, path)
    verdict = (
        F.when(decision["blocks"], BLOCK)
        .when(~decision["blocks"], ALLOW)
        .otherwise(default)
    )
    return pages.withColumns(
        {"host": host, "path": path, "rule": decision["rule"], "verdict": verdict}
    )


class DigestLookup:
    """Key lookup over memory-mapped segments, whose memory is shared by all tasks on a node."""

    def __init__(self, segment_paths: dict[int, str], n_segments: int) -> None:
        self._n_segments = n_segments
        self._segments = {
            segment_id: pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
            for segment_id, path in segment_paths.items()
        }

    def find(self, keys: list[str], field: str) -> Iterator[tuple[int, object]]:
        """Yield the index in ``keys`` and the stored ``field`` value of each key that is found."""
        # Match Spark's xxhash64, which computed the stored digests: seed 42 and signed values.
        unsigned = np.fromiter(
            (xxh64_intdigest(key.encode(), 42) for key in keys), np.uint64
        )
        digests = unsigned.view(np.int64)
        query_keys = pa.array(keys, pa.string())
        segment_ids = digests % self._n_segments
        for segment_id, segment in self._segments.items():
            stored_digests = segment["digest"].to_numpy()
            key_indices = np.flatnonzero(segment_ids == segment_id)
            positions = stored_digests.searchsorted(digests[key_indices])
            while len(key_indices):
                digest_matches = (positions < len(stored_digests)) & (
                    stored_digests.take(positions, mode="clip") == digests[key_indices]
                )
                key_indices = key_indices[digest_matches]
                positions = positions[digest_matches]
                key_matches = np.asarray(
                    pc.equal(
                        segment["key"].take(positions), query_keys.take(key_indices)
                    ),
                    bool,
                )
                yield from zip(
                    key_indices[key_matches].tolist(),
                    segment[field].take(positions[key_matches]).to_pylist(),
                )
                # Keys with colliding digests are adjacent, so probe the next position.
                key_indices = key_indices[~key_matches]
                positions = positions[~key_matches] + 1


def _match_rules(
    hosts: list[str], paths: list[str], lookup: DigestLookup, max_host_length: int
) -> list[tuple[str | None, bool | None]]:
    domains = [
        (row, domain)
        for row, host in enumerate(hosts)
        for domain in _candidate_domains(host, max_host_length)
    ]
    candidates = []
    for i, path_lengths in lookup.find(
        [domain for _, domain in domains], "path_lengths"
    ):
        row, domain = domains[i]
        prefix_lengths = [
            length for length in path_lengths if length <= len(paths[row])
        ]
        candidates += [
            (domain + paths[row][:length], len(domain), row)
            for length in prefix_lengths
        ]
    candidates.sort(key=lambda candidate: (len(candidate[0]), candidate[1]))

    decisions: list[tuple[str | None, bool | None]] = [(None, None)] * len(hosts)
    for i, is_blocked in sorted(
        lookup.find([rule for rule, _, _ in candidates], "blocks")
    ):
        rule, _, row = candidates[i]
        decisions[row] = (rule, is_blocked)
    return decisions


def _candidate_domains(host: str, max_length: int) -> Iterator[str]:
    """Yield the host and its parent domains, skipping any too long to match a rule."""
    if len(host) <= max_length:
        yield host
    suffix = host[-max_length - 1 :]
    while suffix := suffix.partition(".")[2]:
        yield suffix


def _build_segment_path_resolver(
    spark: SparkSession, index: RuleIndex
) -> Callable[[str], str]:
    """Return a function that resolves a segment file name to a path a task can memory-map.

    An index on a mounted file system is mapped in place, regardless of size. From other storage,
    Spark copies the index to each executor once, subject to a size limit.
    """
    if index.folder.startswith("file:"):
        _, local_dir = resolve_uri(index.folder)
        return lambda name: f"{local_dir}/{name}"
    if index.n_bytes > _MAX_COPIED_BYTES:
        raise ValueError("this index is too large to copy: keep it in a mounted folder")
    for name in index.file_names.values():
        spark.sparkContext.addFile(f"{index.folder}/{name}")
    return SparkFiles.get


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
