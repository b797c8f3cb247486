"""Queries that replay full input tables through the streaming jobs and return the final results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tieout.queries.inputs import create_temp_store
from tieout.scaling.actions import run_concurrently
from tieout.schemas import (
    BUDGET,
    FEED_FILES,
    INTERNAL,
    GL_ENTRIES,
    TRANSACTIONS,
    VENDOR,
    Table,
)
from tieout.sources.parquet import read_table
from tieout.sources.scratch import create_scratch_folder
from tieout.sources.store import Store
from tieout.streaming import budget, ingest, ledger, prices
from tieout.streaming.feeds import replay_as_stream


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    *tables: Table
) -> Store:
    store = create_temp_store(spark)
    with create_scratch_folder(spark) as landing_dir:
        streams = run_concurrently(
            spark,
            lambda table: replay_as_stream(
                read_table(spark, data_dir, table), table, landing_dir
            ),
            tables,
        )
        start(*streams, store).awaitTermination()
    return store


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each delivered file once on arrival and summarize the results by file name."""
    return ingest.summarize_ingest(
        _run_stream_to_completion(spark, data_dir, ingest.start_file_ingest, FEED_FILES)
    )


def stream_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price alerts that remain open after both feeds are processed."""
    store = _run_stream_to_completion(
        spark, data_dir, prices.start_price_alerts, VENDOR, INTERNAL
    )
    return store.read(prices.PRICE_ALERTS)


def stream_latest_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each security's latest vendor close and its change from the previous close."""
    store = _run_stream_to_completion(
        spark, data_dir, prices.start_latest_moves, VENDOR
    )
    return store.read(prices.LATEST_MOVES)


def stream_ledger_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming reconciliation after all transactions and GL entries are processed."""
    store = _run_stream_to_completion(
        spark, data_dir, ledger.start_ledger_recon, TRANSACTIONS, GL_ENTRIES
    )
    return store.read(ledger.LIVE_RECONCILIATION)


def stream_transaction_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction feed with exact duplicates removed."""
    store = _run_stream_to_completion(
        spark, data_dir, ledger.start_transaction_dedup, TRANSACTIONS
    )
    return store.read(ledger.DISTINCT_TRANSACTIONS)


def stream_budget_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly variance and materiality by department after all budget lines are processed."""
    store = _run_stream_to_completion(
        spark, data_dir, budget.start_budget_monitor, BUDGET
    )
    return store.read(budget.BUDGET_MONITOR)
