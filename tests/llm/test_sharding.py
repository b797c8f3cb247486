"""Tests for jump consistent hashing and row numbering within shards."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.naive import naive_jump_hash, naive_shard
from tests.support import row_multiset, values
from tieout.llm import sharding


@pytest.mark.parametrize("n_shards", [1, 2, 8, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(n_shards):
    keys = np.random.default_rng(7).integers(0, 2**64, 500, np.uint64)
    expected = [naive_jump_hash(int(key), n_shards) for key in keys]
    assert sharding.jump_hash(keys, n_shards).tolist() == expected


def test_shards_are_balanced_and_keys_move_only_to_new_shard():
    keys = np.random.default_rng(8).integers(0, 2**64, 90_000, np.uint64)
    before = sharding.jump_hash(keys, 8)
    after = sharding.jump_hash(keys, 9)
    assert set(after[before != after]) == {8}
    assert np.bincount(after) == pytest.approx([10_000] * 9, rel=0.04)


def test_slots_are_contiguous_with_skewed_keys(frame, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    ids = [None] * 5 + sorted([*range(-20, 380), *[17] * 200])
    shard_counts, expected = Counter(), Counter()
    for doc_id in ids:
        shard = naive_shard(doc_id, 3)
        expected[doc_id, shard, shard_counts[shard]] += 1
        shard_counts[shard] += 1
    assigned = sharding.assign_shards(frame("doc_id long", *zip(reversed(ids))), 3)
    assert row_multiset(assigned, "doc_id shard slot") == expected


def test_preserves_extra_columns_and_overwrites_output_columns(frame):
    schema = "doc_id int, text string, place int, shift int, first int, shard string, slot string"
    rows = [
        (1, "b" * 10**6, 4, 5, 6, "x", "y"),
        (1, None, *[None] * 5),
        (1, "", 1, 2, 3, "x", "y"),
    ]
    docs = frame(schema, *rows)
    assigned = sharding.assign_shards(docs, 8, ties=["text"])
    expected = [
        (*rows[i][:5], naive_shard(1, 8), slot) for slot, i in enumerate([1, 2, 0])
    ]
    assert values(assigned.select(docs.columns).orderBy("slot")) == expected
    assert sorted(assigned.columns) == sorted(docs.columns)
    assert sharding.assign_shards(frame(schema), 8).collect() == []


def test_writes_shards_and_finds_rows_moved_by_resharding(spark, tmp_path):
    df = spark.range(300).toDF("doc_id")
    sharding.write_shards(df, output_dir := str(tmp_path / "shards"), 4)
    assignments = [
        (doc_id, naive_shard(doc_id, 4), naive_shard(doc_id, 6))
        for doc_id in range(300)
    ]
    assert sorted(values(spark.read.parquet(output_dir))) == [
        row[:2] for row in assignments
    ]
    assert sorted(values(sharding.find_moved_rows(df, 4, 6))) == [
        row for row in assignments if row[2] > 3
    ]
