"""Tests for the table store, including atomic commits and snapshot isolation for readers."""

import shutil

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import row_multiset, local_path, values
from tieout.sources.store import RegisterFiles, Append, Overwrite, Store, Upsert


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(list(pairs), "key string, n int")


def test_overwrite_is_visible_in_views_and_preserves_earlier_reads(spark, store, rows):
    store.commit({"some table": Overwrite(rows(("old", 1)))})
    snapshot_df = store.read("some table")
    store.commit({"some table": Overwrite(rows(("new", 2)))})
    Store(spark, store.root).register_views()
    assert values(spark.table("`some table`")) == [("new", 2)]
    assert values(snapshot_df) == [("old", 1)]


def test_failed_commit_leaves_all_tables_unchanged(spark, store, rows):
    store.commit({"a": Overwrite(rows(("a", 1))), "b": Overwrite(rows(("b", 1)))})
    failing_df = rows(("b", 2)).withColumn(
        "n", F.raise_error(F.lit("stopped")).cast("int")
    )
    with pytest.raises(PySparkException, match="stopped"):
        store.commit({"a": Overwrite(rows(("a", 2))), "b": Overwrite(failing_df)})
    reopened_store = Store(spark, store.root)
    assert [values(reopened_store.read(name), "n") for name in "ab"] == [[1], [1]]


def test_upserts_replace_delete_and_reinsert_keys(store, rows):
    def upsert(*pairs):
        updates_df = rows(*pairs).withColumn("is_zero", F.col("n") == 0)
        store.commit({"t": Upsert(updates_df, ["key"], delete_flag="is_zero")})

    store.commit(
        {
            "t": Overwrite(
                rows(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("c", 1), (None, 1))
            )
        }
    )
    upsert(("a", 3), ("d", 1), ("b", 0))
    assert row_multiset(store.read("t")) == {
        ("a", 3): 1,
        ("c", 1): 2,
        ("d", 1): 1,
        (None, 1): 1,
    }
    upsert(("b", None), (None, 2), ("d", 0))
    expected = {("a", 3): 1, ("b", None): 1, ("c", 1): 2, (None, 2): 1}
    assert row_multiset(store.read("t")) == expected
    keys_df = rows(("c", 0), ("d", 0), (None, 0)).select("key")
    assert row_multiset(store.read("t", keys=keys_df)) == {("c", 1): 2, (None, 2): 1}

    store.compact()
    assert row_multiset(store.read("t")) == expected
    assert len(store.folders("t")) == 1
    assert store.changed_at("t") == 3


def test_superseded_folders_are_listed_but_not_deleted(store, rows):
    store.commit({"t": Append(rows(("a", 1)))})
    store.commit({"t": Append(rows(("a", 1)))})
    appended_folders = store.folders("t")
    assert store.superseded_folders() == []
    store.compact()
    assert store.superseded_folders() == appended_folders
    assert all(local_path(folder).exists() for folder in appended_folders)
    assert store.read("t").count() == 2


def test_keyed_read_pushes_down_range_filters(spark, store, configure, capsys):
    configure("spark.sql.maxMetadataStringLength", 1000)
    store.commit({"t": Overwrite(spark.range(100_000))})
    result_df = store.read(
        "t", keys=spark.createDataFrame([(7,), (9,), (90_000,), (None,)], "id long")
    )
    assert sorted(values(result_df)) == [7, 9, 90_000]
    result_df.explain("formatted")
    pushed_filters = next(
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    )
    assert "And(GreaterThanOrEqual(id,7),LessThanOrEqual(id,9))" in pushed_filters


def test_appends_are_merged_in_tiers(spark, store, rows):
    folder_counts = []
    for i in range(10):
        store.commit({"t": Append(rows(("a", i)))})
        store.merge_appends(fan_in=3)
        folder_counts.append(len(store.folders("t")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert sorted(values(Store(spark, store.root).read("t"), "n")) == list(range(10))


def test_copied_store_is_self_contained(spark, store, rows, tmp_path):
    store.commit({"t": Overwrite(rows(("a", 1)))})
    copied_store = Store(
        spark, str(shutil.copytree(local_path(store.root), tmp_path / "copy"))
    )
    assert all("/copy/" in path for path in copied_store.read("t").inputFiles())
    assert (
        values(copied_store.read("t")) == [("a", 1)]
        and copied_store.superseded_folders() == []
    )


def test_registered_files_are_never_modified(store, rows, tmp_path):
    source_df = rows(("a", 1))
    source_df.write.parquet(str(tmp_path / "source"))
    source_files = sorted((tmp_path / "source").iterdir())
    store.commit({"t": RegisterFiles([str(tmp_path / "source")], source_df.schema)})
    store.commit({"t": Upsert(rows(("a", 2)), ["key"])})
    store.compact()
    assert values(store.read("t")) == [("a", 2)]
    assert sorted((tmp_path / "source").iterdir()) == source_files


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_partitioned_table_preserves_column_order(store, rows, file_format):
    df = rows(("a", 1), ("b", None)).withColumn("twice", F.col("n") * 2)
    store.commit({"t": Overwrite(df, file_format, partition_by=["key"])})
    assert set(values(store.read("t"))) == {("a", 1, 2), ("b", None, None)}
    assert (local_path(store.folders("t")[0]) / "key=a").is_dir()


def test_rejects_csv_write_that_would_drop_null_rows(store, rows):
    with pytest.raises(ValueError, match="two columns"):
        store.commit(
            {"t": Overwrite(rows(("a", 1), ("b", None)), "csv", partition_by=["key"])}
        )


def test_rejects_conflicting_commit_from_concurrent_writer(spark, store, rows):
    concurrent_store = Store(spark, store.root)
    store.commit({"t": Overwrite(rows(("first", 1)))})
    with pytest.raises(FileExistsError):
        concurrent_store.commit({"t": Overwrite(rows(("second", 1)))})
    assert values(Store(spark, store.root).read("t"), "key") == ["first"]


def test_rejects_invalid_writes_and_unknown_tables(store, rows):
    store.commit({"t": Upsert(rows(("a", 1)), ["key"])})
    with pytest.raises(ValueError, match="do not fit"):
        store.commit({"t": Upsert(rows(("a", 1)).drop("n"), ["key"])})
    with pytest.raises(ValueError, match="compact"):
        store.commit({"t": Append(rows(("a", 1)))})
    with pytest.raises(ValueError, match="format"):
        Overwrite(rows(), "xlsx")
    with pytest.raises(LookupError, match="absent"):
        store.read("absent")
