"""Tests for the streaming jobs, including exactly-once recovery and updates from late data."""

import os
import random
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    PRICE,
    build_arrow_table,
    assert_matches_sql,
    values,
    write_tables,
)
from tieout.queries import streams_sql as sql
from tieout.schemas import (
    BUDGET,
    FEED_FILES,
    INPUT_TABLES,
    INTERNAL,
    GL_ENTRIES,
    TRANSACTIONS,
    VENDOR,
)
from tieout.session import STATE_STORE_SETTINGS
from tieout.sources import files
from tieout.sources.parquet import read_table
from tieout.sources.store import Store
from tieout.streaming import budget, ingest, ledger, prices, sinks
from tieout.streaming.feeds import replay_as_stream, stream_parquet_folder

JOBS = {
    prices.PRICE_ALERTS: (
        prices.start_price_alerts,
        [VENDOR, INTERNAL],
        sql.STREAM_PRICE_CHECK,
    ),
    prices.LATEST_MOVES: (prices.start_latest_moves, [VENDOR], sql.STREAM_LATEST_MOVES),
    ledger.LIVE_RECONCILIATION: (
        ledger.start_ledger_recon,
        [TRANSACTIONS, GL_ENTRIES],
        sql.STREAM_LEDGER_RECON,
    ),
    ledger.DISTINCT_TRANSACTIONS: (
        ledger.start_transaction_dedup,
        [TRANSACTIONS],
        sql.STREAM_TRANSACTION_DEDUP,
    ),
    budget.BUDGET_MONITOR: (
        budget.start_budget_monitor,
        [BUDGET],
        sql.STREAM_BUDGET_MONITOR,
    ),
    ingest.DELIVERIES: (ingest.start_file_ingest, [FEED_FILES], sql.STREAM_FILE_INGEST),
}


class LandingZone:
    """Per-table landing folders where tests write Parquet files for a stream to read."""

    def __init__(self, spark, root):
        self.spark = spark
        self.root = root
        self.numbers = count()

    def folder(self, table):
        (self.root / table.name).mkdir(parents=True, exist_ok=True)
        return self.root / table.name

    def drop(self, table, columns, *rows):
        temp_path = self.folder(table) / ".incoming"
        pq.write_table(build_arrow_table(table, columns, rows), temp_path)
        return temp_path.rename(temp_path.with_name(f"{next(self.numbers)}.parquet"))

    def streams(self, *tables):
        return [
            stream_parquet_folder(self.spark, str(self.folder(table)), table)
            for table in tables
        ]


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.mark.parametrize("name", JOBS)
def test_exactly_once_after_failure_before_or_after_commit(
    spark, landing, tmp_path, monkeypatch, name
):
    start_job, tables, expected_sql = JOBS[name]
    rows = generate_edge_case_rows()
    store_root = str(tmp_path / "store")
    original_create_text = files.create_text
    for table in tables:
        random.Random(1).shuffle(rows[table.name])

    def run_stream():
        start_job(
            *landing.streams(*tables), Store(spark, store_root)
        ).awaitTermination()

    def fail_before_commit(*args):
        raise OSError("stopped on purpose")

    def fail_after_commit(*args):
        original_create_text(*args)
        fail_before_commit()

    for i, fault in enumerate([None, fail_before_commit, fail_after_commit, None]):
        for table in tables:
            landing.drop(table, " ".join(table.columns), *rows[table.name][i::4])
        if fault:
            with monkeypatch.context() as patch:
                patch.setattr(files, "create_text", fault)
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    run_stream()
        run_stream()

    store = Store(spark, store_root)
    result_df = (
        ingest.summarize_ingest(store)
        if name == ingest.DELIVERIES
        else store.read(name)
    )
    assert_matches_sql(result_df, write_tables(tmp_path, rows), expected_sql)
    if name == ingest.DELIVERIES:
        accepted_counts = dict(values(result_df, "file_name n_accepted"))
        assert all(
            store.read(t.name).count() == accepted_counts[t.file_name]
            for t in INPUT_TABLES
        )


def test_price_alert_is_raised_updated_and_cleared(landing, store):
    streams = landing.streams(VENDOR, INTERNAL)
    query = prices.start_price_alerts(*streams, store, interval="1 second")

    def ingest_and_get_severities(table, columns, row):
        landing.drop(table, columns, row)
        # Wait twice: the first call may return after a file listing that predates the new file.
        query.processAllAvailable()
        query.processAllAvailable()
        return values(store.read(prices.PRICE_ALERTS), "severity")

    internal_columns = f"{PRICE} loaded_at"
    try:
        assert ingest_and_get_severities(VENDOR, PRICE, (1, "A", 100)) == [
            "MISSING PRICE"
        ]
        assert ingest_and_get_severities(
            INTERNAL, internal_columns, (1, "A", 94, "2025-03-01 18:00")
        ) == ["HIGH"]
        assert (
            ingest_and_get_severities(
                INTERNAL, internal_columns, (1, "A", 100, "2025-03-02 08:00")
            )
            == []
        )
        assert (
            ingest_and_get_severities(
                INTERNAL, internal_columns, (1, "A", 1, "2025-03-01 19:00")
            )
            == []
        )
        assert ingest_and_get_severities(VENDOR, PRICE, (1, "A", 200)) == ["CRITICAL"]
    finally:
        query.stop()


def test_processes_file_with_old_modification_time(landing, store):
    for day_number, file_times in ((2, None), (1, (10**9, 10**9))):
        os.utime(
            landing.drop(VENDOR, PRICE, (day_number, "A", 100 * day_number)), file_times
        )
        prices.start_latest_moves(*landing.streams(VENDOR), store).awaitTermination()
    assert values(store.read(prices.LATEST_MOVES), "prev_close current_price") == [
        (100, 200)
    ]


def test_replay_runs_in_micro_batches_and_compacts_upserts(
    spark, sample_dir, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(sinks, "UPSERTS_BEFORE_COMPACTION", 3)
    stream_df = replay_as_stream(
        read_table(spark, sample_dir, BUDGET), BUDGET, str(tmp_path), n_batches=4
    )
    budget.start_budget_monitor(stream_df, store).awaitTermination()
    assert store.last_batch(budget.BUDGET_MONITOR) == 3
    assert len(store.folders(budget.BUDGET_MONITOR)) == 2
    assert_matches_sql(
        store.read(budget.BUDGET_MONITOR), sample_dir, sql.STREAM_BUDGET_MONITOR
    )


@pytest.mark.parametrize("name", [ledger.DISTINCT_TRANSACTIONS, ingest.DELIVERIES])
def test_micro_batch_appends_are_merged_into_few_folders(
    landing, store, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(sinks, "APPENDS_PER_MERGE", 3)
    (start_job, (table,), expected_sql), rows = JOBS[name], generate_edge_case_rows()
    for i in range(10):
        landing.drop(table, " ".join(table.columns), *rows[table.name][i::10])
    start_job(
        stream_parquet_folder(store.spark, str(landing.folder(table)), table, 1), store
    ).awaitTermination()

    assert store.last_batch(name) == 9
    assert {
        len(store.folders(table_name))
        for table_name in store.names
        if table_name != ingest.DELIVERIES
    } == {2}
    result_df = (
        ingest.summarize_ingest(store)
        if name == ingest.DELIVERIES
        else store.read(name)
    )
    assert_matches_sql(result_df, write_tables(tmp_path, rows), expected_sql)


def test_uses_rocksdb_state_store_on_unconfigured_session(spark, tmp_path):
    unconfigured_spark = spark.newSession()
    for setting in STATE_STORE_SETTINGS:
        unconfigured_spark.conf.unset(setting)
    landing = LandingZone(unconfigured_spark, tmp_path / "landing")
    landing.drop(TRANSACTIONS, "txn_id", (1,))
    query = ledger.start_transaction_dedup(
        *landing.streams(TRANSACTIONS), Store(unconfigured_spark, str(tmp_path))
    )
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
