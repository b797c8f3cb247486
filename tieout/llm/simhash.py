"""SimHash near-duplicate detection: link fingerprints within a maximum Hamming distance.

Links are found with the pivot distance tables in ``pivots``. To distribute the search, distinct
fingerprints are partitioned into bounded-size cells such that every close pair shares at least one
cell. The bits that vary within an oversized cell are divided into ``max_bits + 1`` masks, and the
cell is split by each mask; a close pair must agree on at least one of them. Cells that are still
oversized are split again. No link is lost, and task size does not grow with the corpus or with the
number of exact duplicates.

Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer words than the
shingle size forms a single shingle. Null text or text without words has fingerprint 0, which is
linked like any other. Columns other than ``doc_id`` and ``text`` do not affect the grouping.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tieout.functions.frames import alias_columns, union_by_name
from tieout.llm.expressions import (
    let_bind,
    coalesce_empty,
    make_struct,
    unique_column_name,
)
from tieout.llm.pivots import find_close_pairs, find_component_roots
from tieout.scaling.components import connected_components
from tieout.sources.scratch import materialize, materialize_step

_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


@dataclass(frozen=True)
class SimHashSettings:
    """``shingle_words`` and ``max_bits`` determine the result; the rest only tune performance."""

    shingle_words: int = 3
    max_bits: int = 3
    n_pivots: int = 25
    cell_rows: int = 1024


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a signed 64-bit fingerprint: the strict bitwise majority of the shingles' XXH64."""

    @F.arrow_udf("long")
    def simhash_fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return simhash_fingerprint(coalesce_empty(text).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if no
    row in the component has an id. Duplicate rows are preserved; empty input gives empty output.
    """
    grouped = _with_group_representatives(docs, F.col("doc_id"), settings)
    return grouped.select(
        F.col("member").alias("doc_id"),
        "fingerprint",
        F.col("leader").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each group, unchanged.

    Ties between different texts with the same id are broken by text hash. Among rows with the
    same id and text, an arbitrary one is kept.
    """
    doc_id = F.col("doc_id")
    key_col = unique_column_name(docs, "identity")
    row_key = make_struct(
        no_id=doc_id.isNull(), doc_id=doc_id, digest=F.xxhash64("text")
    )
    representatives = _with_group_representatives(docs, row_key, settings).filter(
        F.col("member") == F.col("leader")
    )
    retained_keys = representatives.select(
        F.to_json("leader").alias(key_col)
    ).distinct()
    # Exact duplicates are dropped before the shuffle, which the join reuses only for a flat key.
    deduplicated = docs.withColumn(key_col, F.to_json(row_key)).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(retained_keys, key_col, "left_semi").drop(key_col)


def fingerprint_links(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return ``(node, neighbour)`` edges with the same connected components as all close pairs.

    The ``fingerprint`` column must be unique. Each cell emits at most one edge per member,
    regardless of how many close pairs it contains.
    """

    def build_cell_edges(table: pa.Table) -> pa.RecordBatch:
        cells = table["cell"].to_numpy()
        values = table["fingerprint"].to_numpy()
        pairs = find_close_pairs(
            cells, values.view(np.uint64), settings.max_bits, settings.n_pivots
        )
        roots = values[find_component_roots(len(values), pairs)]
        return pa.record_batch({"node": values, "neighbour": roots}).filter(
            roots != values
        )

    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(build_cell_edges, _rebatch_by_cell(batches))

    cells = _partition_into_cells(fingerprints, settings)
    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell")
    return sorted_cells.mapInArrow(link_partition, "node long, neighbour long")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _with_group_representatives(
    docs: DataFrame, member: Column, settings: SimHashSettings
) -> DataFrame:
    """Return each row's ``member``, ``fingerprint`` and ``leader`` (its group's minimum member)."""
    fingerprint = simhash("text", settings.shingle_words)
    members = materialize(
        docs.select(*alias_columns(member=member, fingerprint=fingerprint))
    )
    distinct_fingerprints = materialize(
        members.groupBy("fingerprint").agg(
            *alias_columns(leader=F.min("member"), n_rows=F.count("*"))
        )
    )
    links = materialize_step(fingerprint_links, distinct_fingerprints, settings)
    components = connected_components(links).toDF("fingerprint", "component")
    duplicates = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter(F.col("component").isNotNull() | (F.col("n_rows") > 1))
        .withColumn("component", F.coalesce("component", "fingerprint"))
    )
    # Materialized inputs give plain joins, so adaptive query execution can split skewed keys.
    representatives = materialize(
        duplicates.groupBy("component").agg(F.min("leader").alias("leader"))
    )
    assignments = materialize(
        duplicates.select("fingerprint", "component").join(representatives, "component")
    )
    return members.join(assignments, "fingerprint", "left").select(
        "member", "fingerprint", F.coalesce("leader", "member").alias("leader")
    )


def _partition_into_cells(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return ``(cell, fingerprint)`` rows such that every close pair shares a bounded-size cell.

    Each split reduces the number of varying bits, so the loop terminates. A cell with at most
    ``max_bits`` varying bits is not split further, as it has at most ``2**max_bits`` members.
    """
    n_masks = settings.max_bits + 1
    fingerprint = F.col("fingerprint")
    varying_bits = F.bit_or(fingerprint).bitwiseXOR(F.bit_and(fingerprint))
    # All rows start in cell 0. A literal would turn the first join below into a nested loop join.
    pending = fingerprints.select(fingerprint.bitwiseAND(0).alias("cell"), fingerprint)
    completed = []
    while True:
        oversized_cells = materialize(
            pending.groupBy("cell")
            .agg(*alias_columns(n_rows=F.count("*"), varying=varying_bits))
            .filter(
                (F.col("n_rows") > settings.cell_rows)
                & (F.bit_count("varying") >= n_masks)
            )
            .select("cell", _split_bit_masks(F.col("varying"), n_masks).alias("masks"))
        )
        if oversized_cells.isEmpty():
            return union_by_name([*completed, pending])
        with_masks = materialize(pending.join(oversized_cells, "cell", "left"))
        completed.append(with_masks.filter(F.col("masks").isNull()).drop("masks"))
        pending = with_masks.select(
            "cell", fingerprint, F.explode("masks").alias("mask")
        ).select(
            F.xxhash64("cell", "mask", fingerprint.bitwiseAND(F.col("mask"))).alias(
                "cell"
            ),
            fingerprint,
        )


def _split_bit_masks(varying_bits: Column, n_masks: int) -> Column:
    """Distribute the set bits of ``varying_bits`` round-robin across ``n_masks`` masks."""
    all_bits = F.lit([*(1 << bit for bit in range(63)), -(1 << 63)]).cast(
        "array<bigint>"
    )

    def build_mask(bits: Column, mask_index: int) -> Column:
        mask_bits = F.filter(bits, lambda _, i: i % n_masks == mask_index)
        return F.aggregate(
            mask_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)
    return let_bind(
        set_bits, lambda bits: F.array(*[build_mask(bits, i) for i in range(n_masks)])
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by cell so that no cell spans two output tables."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        if last_cell_start := cells.searchsorted(cells[-1]):
            yield pa.Table.from_batches([*buffered, batch[:last_cell_start]])
            buffered = []
        buffered.append(batch[last_cell_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)
