"""Queries that load the input tables and run data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import quality
from tieout.plans import cleaning, loading, screening
from tieout.queries.inputs import (
    exported_csv,
    create_temp_store,
    create_store_with_tables,
)
from tieout.schemas import (
    BUDGET,
    FEED_FILES,
    INTERNAL,
    GL_ENTRIES,
    TRANSACTIONS,
    VENDOR,
)
from tieout.sources import deliveries
from tieout.sources.delivery_folders import export_deliveries, parse_export_path
from tieout.sources.parquet import read_inputs, read_table, read_tables
from tieout.sources.scratch import create_scratch_folder


def setup_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six tables from CSV with key constraints and count stored and rejected rows."""
    with exported_csv(spark, data_dir) as csv_folder:
        return loading.setup_tables(csv_folder, create_temp_store(spark))


def load_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six tables from CSV with schema inference and report each column's type."""
    with exported_csv(spark, data_dir) as csv_folder:
        return loading.load_inferred(csv_folder, create_temp_store(spark))


def refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the six tables into a store, register them as views and return control totals."""
    store = create_temp_store(spark)
    loading.refresh_tables(read_inputs(spark, data_dir), store)
    store.register_views()
    return quality.compute_control_totals(loading.read_stored_inputs(store))


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the six tables."""
    return quality.row_counts(read_inputs(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key values that are duplicated or contain nulls in the five keyed tables."""
    return quality.find_key_violations(
        read_inputs(spark, data_dir, quality.KEYED_TABLES)
    )


def unknown_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find security IDs that appear in the feeds but not in the securities master."""
    return quality.find_unknown_securities(
        read_inputs(spark, data_dir, quality.KEYED_TABLES)
    )


def ledger_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine transactions and postings that fail validation and list each failure."""
    return screening.screen_ledger(
        create_store_with_tables(spark, data_dir, TRANSACTIONS, GL_ENTRIES)
    )


def price_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete or invalid prices in either feed, which the comparison would miss."""
    return quality.validate_price_rows(*read_tables(spark, data_dir, VENDOR, INTERNAL))


def budget_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find budget lines that variance analysis cannot classify or date, e.g. unbudgeted spend."""
    return quality.validate_budget_rows(read_table(spark, data_dir, BUDGET))


def load_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed files into typed tables, quarantine invalid lines and return per-file outcomes."""
    return screening.load_deliveries(
        read_table(spark, data_dir, FEED_FILES), create_temp_store(spark)
    )


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each rejected file cannot be loaded."""
    return deliveries.header_check(read_table(spark, data_dir, FEED_FILES))


def rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed values that fail type validation, with their file, line and column."""
    lines_df = deliveries.parse_lines(read_table(spark, data_dir, FEED_FILES))
    return deliveries.rejected_values(lines_df)


def repair_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected prices and amounts, repairing those with only formatting errors."""
    lines_df = deliveries.parse_lines(read_table(spark, data_dir, FEED_FILES))
    return deliveries.repair_amounts(lines_df)


def clean_input_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and validate the feed files, write cleaned copies and return per-file results."""
    with create_scratch_folder(spark) as folder:
        export_deliveries(read_table(spark, data_dir, FEED_FILES), folder)
        results_df = cleaning.clean_folder(
            spark, folder, create_scratch_folder(spark).path
        )
    return results_df.withColumns(parse_export_path()).drop("path", "cleaned_path")
