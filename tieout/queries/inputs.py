"""Helpers that build query inputs from a data directory."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tieout.limits import PriceLimits
from tieout.operators.ledger import build_ledger_cells
from tieout.operators.ledger_items import build_ledger_items
from tieout.operators.price_pairs import join_price_feeds, count_price_pairs
from tieout.plans.loading import register_parquet_tables
from tieout.schemas import INTERNAL, GL_ENTRIES, TRANSACTIONS, VENDOR, Table
from tieout.sources.csv_files import CsvFolder
from tieout.sources.parquet import read_inputs, read_tables
from tieout.sources.scratch import create_scratch_folder
from tieout.sources.store import Store

# Default business dates. Queries never read the system clock, so results are reproducible.
AGING_DATE = date(2025, 3, 20)
BACKFILL_TIME = datetime(2025, 3, 22)
RISK_CUTOFF = date(2025, 2, 15)
FORECAST_YEAR = 2025


def read_price_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and join the vendor and internal price feeds."""
    return join_price_feeds(*read_tables(spark, data_dir, VENDOR, INTERNAL))


def read_price_pair_counts(
    spark: SparkSession, data_dir: str, limits: PriceLimits = PriceLimits()
) -> DataFrame:
    """Read the vendor and internal price feeds and count their price pairs."""
    return count_price_pairs(*read_tables(spark, data_dir, VENDOR, INTERNAL), limits)


def read_ledger_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transactions and GL entries and aggregate their flows by date and account."""
    return build_ledger_cells(*read_tables(spark, data_dir, TRANSACTIONS, GL_ENTRIES))


def read_ledger_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read transactions and GL entries into a single item-level DataFrame."""
    return build_ledger_items(*read_tables(spark, data_dir, TRANSACTIONS, GL_ENTRIES))


def create_temp_store(spark: SparkSession) -> Store:
    """Create an empty store scoped to the lifetime of the Spark application."""
    return Store(spark, create_scratch_folder(spark).path)


def create_store_with_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> Store:
    """Create a temporary store initialized with the given tables from ``data_dir``."""
    store = create_temp_store(spark)
    register_parquet_tables(data_dir, store, *tables)
    return store


@contextmanager
def exported_csv(spark: SparkSession, data_dir: str) -> Iterator[CsvFolder]:
    """Yield a temporary CSV export of the six unmodified input tables for the loading jobs."""
    with create_scratch_folder(spark) as folder:
        csv_folder = CsvFolder(spark, folder)
        csv_folder.export(read_inputs(spark, data_dir))
        yield csv_folder
