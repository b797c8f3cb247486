"""Queries that merge feed deliveries and corrections into stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tieout.limits import Limits
from tieout.plans import catch_up, incremental_recon, merges
from tieout.queries.inputs import BACKFILL_TIME, create_store_with_tables
from tieout.schemas import (
    FEED_FILES,
    INPUT_TABLES,
    INTERNAL,
    SECURITIES_MASTER,
    GL_ENTRIES,
    TRANSACTIONS,
    VENDOR,
)
from tieout.sources.parquet import read_table


def vendor_price_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered vendor prices into the stored table, and return each row with its origin."""
    files_df = read_table(spark, data_dir, FEED_FILES)
    return merges.upsert_vendor_prices(
        files_df, create_store_with_tables(spark, data_dir, VENDOR)
    )


def master_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delivered securities master updates, and return the full SCD Type 2 history."""
    files_df = read_table(spark, data_dir, FEED_FILES)
    return merges.merge_master_history(
        files_df, create_store_with_tables(spark, data_dir, SECURITIES_MASTER)
    )


def missing_price_backfill(
    spark: SparkSession, data_dir: str, run_time: datetime = BACKFILL_TIME
) -> DataFrame:
    """Backfill missing internal prices from the vendor feed, and return the backfilled rows."""
    return merges.backfill_missing_prices(
        create_store_with_tables(spark, data_dir, VENDOR, INTERNAL), run_time
    )


def ledger_recon_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered transactions and GL entries, and return the account-days that changed."""
    store = create_store_with_tables(spark, data_dir, TRANSACTIONS, GL_ENTRIES)
    return incremental_recon.merge_ledger_deliveries(
        read_table(spark, data_dir, FEED_FILES), store
    )


def delivery_catch_up_run(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Merge all deliveries into the six input tables, and return each day's closing dashboard."""
    store = create_store_with_tables(spark, data_dir, *INPUT_TABLES)
    return catch_up.catch_up(read_table(spark, data_dir, FEED_FILES), store, limits)
