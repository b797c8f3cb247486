"""Tests for the data skew utilities and the shared scratch directory."""

import random
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, local_path, values
from tieout.scaling.actions import run_concurrently
from tieout.scaling.components import connected_components
from tieout.scaling.groups import MAX, MIN, SUM, ROWS_PER_TASK_SETTING, SkewAwareGroups
from tieout.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    materialize_step,
    create_scratch_folder,
)
from tieout.sources.task_files import whole_file


@pytest.fixture
def uneven(spark):
    sizes = {"big": 60, None: 30, "six": 6, "one": 1}
    rows = [
        (key, n, n * 7 % 11 or None) for key, size in sizes.items() for n in range(size)
    ]
    return spark.createDataFrame(rows, "key string, n int, value int")


@pytest.fixture(params=["listed", "stored"])
def both_plans(request, uneven, tiny_tasks, monkeypatch):
    if request.param == "stored":
        monkeypatch.setattr("tieout.scaling.groups.MAX_LISTED_GROUPS", 1)
    measured_groups = SkewAwareGroups.measure(uneven, ["key"])
    assert bool(measured_groups.listed) == (request.param == "listed")
    return SkewAwareGroups(("key",)), measured_groups


def test_only_groups_over_the_limit_are_hot(uneven, both_plans):
    regular_df, hot_df = both_plans[1].split(uneven)
    assert set(values(hot_df, "key")) == {"big", None}
    assert set(values(regular_df, "key")) == {"six", "one"}


def test_small_tables_have_no_hot_groups(uneven):
    assert not SkewAwareGroups.measure(uneven, ["key"]).hot


def test_detects_hot_group_in_large_table(spark):
    df = spark.range(22_000_000).select(F.greatest("id", F.lit(3_999)).alias("key"))
    _, hot_df = SkewAwareGroups.measure(df, ["key"], min_rows=316).split(df)
    assert row_multiset(hot_df) == {3_999: 4_000}


def test_skew_aware_totals_equal_baseline(uneven, both_plans):
    totals = {"size": F.count("*"), "top": F.max("value")}
    baseline_df, skew_aware_df = (
        groups.with_totals(uneven, **totals) for groups in both_plans
    )
    assert row_multiset(baseline_df) == row_multiset(skew_aware_df)


@pytest.mark.parametrize("fold", [SUM, MAX, MIN])
def test_running_aggregates_carry_across_range_partitions(
    uneven, both_plans, configure, fold
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    baseline_df, skew_aware_df = (
        groups.with_preceding(uneven, [F.desc("n")], "before", fold, F.col("value"))
        for groups in both_plans
    )
    assert row_multiset(baseline_df) == row_multiset(skew_aware_df)


def test_row_numbering_handles_exact_duplicates(uneven, both_plans, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = uneven.select("key", (F.col("n") % 3).alias("n"))
    baseline_df, skew_aware_df = (
        groups.with_row_number(duplicates_df, ["n"], "number") for groups in both_plans
    )
    assert row_multiset(baseline_df) == row_multiset(skew_aware_df)


def test_row_numbering_distributes_duplicates_across_partitions(spark, configure):
    configure(ROWS_PER_TASK_SETTING, 100)
    duplicates_df = spark.range(30_000).select(
        F.lit("same").alias("key"), F.lit(1).alias("n")
    )
    numbered_df = SkewAwareGroups.measure(duplicates_df, ["key"]).with_row_number(
        duplicates_df, ["n"], "number"
    )
    rows = values(numbered_df.select("number", F.spark_partition_id()))
    assert sorted(row_number for row_number, _ in rows) == list(range(1, 30_001))
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 30_000 / 4


def test_skew_aware_full_join_equals_baseline(spark, uneven, both_plans):
    right_rows = [("big", 1), ("big", 2), (None, 3), ("one", 4), ("new", 5)]
    right_df = spark.createDataFrame(right_rows, "key string, other int")
    for sides in (
        (uneven, right_df),
        (right_df, uneven),
        (uneven, right_df.filter("other > 2")),
    ):
        baseline_df, skew_aware_df = (groups.full_join(*sides) for groups in both_plans)
        assert row_multiset(baseline_df) == row_multiset(skew_aware_df)


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(1000, leaf) for leaf in range(1001, 1100)],
        (2000, 2000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node int, neighbour int")
    )
    members = values(
        components_df.groupBy("component").agg(F.collect_list("node").alias("all")),
        "all",
    )
    assert sorted(map(sorted, members)) == [
        list(range(300)),
        list(range(1000, 1100)),
        [2000],
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(5)).inputFiles()
    )


def test_scratch_folder_cleanup_preserves_other_data(spark):
    materialized_df = materialize(spark.range(5))
    with create_scratch_folder(spark) as folder:
        spark.range(5).write.parquet(f"{folder}/rows")
    assert not Path(folder).exists() and materialized_df.count() == 5


def test_materialize_step_deletes_intermediates_and_keeps_input_and_result(spark):
    source_df = materialize(spark.range(5))
    intermediate_dfs = []

    def duplicate_rows(df):
        intermediate_dfs.append(materialize(df))
        return intermediate_dfs[0].union(df)

    result = materialize_step(duplicate_rows, source_df)
    assert not local_path(intermediate_dfs[0].inputFiles()[0]).exists()
    assert (source_df.count(), result.count()) == (5, 10)


def test_interrupted_write_leaves_no_file_and_retry_writes_complete_file(tmp_path):
    path = tmp_path / "part"
    with pytest.raises(KeyboardInterrupt), whole_file(f"file:{path}") as stream:
        stream.write(b"half")
        raise KeyboardInterrupt
    assert not path.exists()
    with whole_file(f"file:{path}") as stream:
        stream.write(b"whole")
    assert path.read_bytes() == b"whole"


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_concurrent_actions_preserve_order_and_propagate_exceptions(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
