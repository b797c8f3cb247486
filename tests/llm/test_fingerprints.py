"""Tests for paragraph sketches, using Python set operations as the reference."""

import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from tests.llm.support import EDGE_CASE_TEXTS, values_by_doc_id, get_physical_plan
from tieout.llm import fingerprints

VERSIONS_SCHEMA = "doc_id long, old string, new string"


def expected_digests(text):
    paragraphs = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxh64(line.encode(), 42).digest(), signed=True)
        for line in paragraphs
    }


def lines(paragraph_ids):
    return "\n".join(f"paragraph {paragraph_id}" for paragraph_id in paragraph_ids)


def test_peeling_recovers_exact_paragraph_diff(frame):
    rng = random.Random(1)
    pairs = [
        (
            lines(rng.sample(range(2 * size), size)),
            lines(rng.sample(range(2 * size), size)),
        )
        for size in [*range(1, 40), 100, 300]
    ]
    pairs += [
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
        (None, None),
        ("a\na\n b \n", "b\r\na"),
    ]
    pairs += [
        (lines(range(20_000)), lines(range(3, 20_001))),
        (lines(range(5_000)), None),
    ]
    versions = frame(
        VERSIONS_SCHEMA, *[(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    )
    results = values_by_doc_id(versions, fingerprints.compare_versions("old", "new"))

    for (old, new), result in zip(pairs, results, strict=True):
        before = expected_digests(old)
        after = expected_digests(new)
        assert (result.removed, result.added) == (
            sorted(before - after),
            sorted(after - before),
        )
        jaccard = len(before & after) / len(before | after) if before | after else 1
        assert result.likeness == pytest.approx(jaccard)
        assert (result.old_fingerprint == result.new_fingerprint) == (before == after)
    small_diff, large_diff = results[-2:]
    assert small_diff.width == fingerprints.DEFAULT_WIDTH < 5_000 / 3 < large_diff.width
    assert small_diff.old_fingerprint.count(";") <= 3 * fingerprints.DEFAULT_WIDTH


def test_stored_fingerprints_decode_small_diffs_and_flag_large_diffs_as_incomplete(
    frame,
):
    old = lines(range(500))
    versions = frame(
        VERSIONS_SCHEMA, (0, old, lines(range(1, 502))), (1, old, None), (2, None, "")
    )
    stored = versions.withColumns(
        {name: fingerprints.fingerprint(name) for name in ("old", "new")}
    )
    stored = frame(VERSIONS_SCHEMA, *stored.collect(), (3, "16", "32"), (4, "16", None))
    comparison = fingerprints.compare_fingerprints(F.col("old"), F.col("new"))
    small_diff, large_diff, empty, width_mismatch, missing = values_by_doc_id(
        stored, comparison
    )
    assert small_diff.complete and set(small_diff.removed) == expected_digests(
        lines([0])
    )
    assert set(small_diff.added) == expected_digests(lines([500, 501]))
    assert not large_diff.complete
    assert tuple(empty) == (True, 16, [], [])
    assert width_mismatch is None and missing is None


def test_fingerprinting_preserves_columns_without_python_udfs_or_shuffles(frame):
    schema = "doc_id long, text string, fingerprint int, cell string, x string"
    docs = frame(schema, *[(None, "a", 1, None, "x")] * 2)
    result = fingerprints.fingerprint_documents(docs)
    first, second = result.collect()
    assert first == second and result.columns == docs.columns
    assert first.fingerprint.startswith("16;")
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result))
    assert fingerprints.fingerprint_documents(frame(schema)).collect() == []
