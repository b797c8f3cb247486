"""Price check queries: vendor versus internal closing prices, and the history of both feeds."""

from pyspark.sql import DataFrame, SparkSession

from tieout.limits import Limits
from tieout.operators import price_checks, price_history, price_loads, valuation
from tieout.queries.inputs import read_price_pairs, read_price_pair_counts
from tieout.schemas import INTERNAL, SECURITIES_MASTER, TRANSACTIONS, VENDOR
from tieout.sources.parquet import read_table, read_tables


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether both feeds have a price for each date and security in either feed."""
    return price_checks.price_coverage(read_price_pairs(spark, data_dir))


def missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor prices that the internal system did not load."""
    master_df = read_table(spark, data_dir, SECURITIES_MASTER)
    return price_checks.missing_prices(read_price_pairs(spark, data_dir), master_df)


def price_exceptions(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Find internal closes that differ from the vendor's by more than 1%, with their severity."""
    master_df = read_table(spark, data_dir, SECURITIES_MASTER)
    return price_checks.price_exceptions(
        read_price_pairs(spark, data_dir), master_df, limits.prices
    )


def price_daily_summary(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Count missing prices, discrepancies and critical issues per day, with the error rate."""
    pair_counts_df = read_price_pair_counts(spark, data_dir, limits.prices)
    return price_checks.price_daily_summary(pair_counts_df, limits.prices)


def price_report_summary(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return the daily price summary in the end-of-day report's format."""
    pair_counts_df = read_price_pair_counts(spark, data_dir, limits.prices)
    return price_checks.build_price_report_summary(pair_counts_df, limits.prices)


def price_moves(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Find vendor closes that moved more than 5% from the previous close."""
    return price_checks.price_moves(
        *read_tables(spark, data_dir, VENDOR, SECURITIES_MASTER), limits.prices
    )


def price_detail(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Assign each vendor price a severity from its absolute difference to the internal price."""
    master_df = read_table(spark, data_dir, SECURITIES_MASTER)
    return price_checks.price_detail(
        read_price_pairs(spark, data_dir), master_df, limits.prices
    )


def price_detail_signed(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return the price detail using the signed difference, so only overpricing is flagged."""
    master_df = read_table(spark, data_dir, SECURITIES_MASTER)
    pairs_df = read_price_pairs(spark, data_dir)
    return price_checks.price_detail(pairs_df, master_df, limits.prices, signed=True)


def price_quality_rollup(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Count price issues by asset class and vendor source, with all subtotals."""
    master_df = read_table(spark, data_dir, SECURITIES_MASTER)
    pair_counts_df = read_price_pair_counts(spark, data_dir, limits.prices)
    return price_checks.price_quality_rollup(pair_counts_df, master_df, limits.prices)


def price_load_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count internal prices loaded by and after each day's 18:00 cutoff, with the maximum delay."""
    return price_loads.compute_price_load_timeliness(
        read_table(spark, data_dir, INTERNAL)
    )


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find internal prices that were reloaded with a different value."""
    return price_loads.find_price_restatements(read_table(spark, data_dir, INTERNAL))


def stale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive identical vendor closes."""
    return price_history.stale_prices(read_table(spark, data_dir, VENDOR))


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business-day gaps in each security's vendor prices, with the close to forward-fill."""
    return price_history.find_vendor_feed_gaps(read_table(spark, data_dir, VENDOR))


def price_issue_streaks(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Find streaks of three or more closes with a missing or incorrect internal price."""
    feeds = read_tables(spark, data_dir, VENDOR, INTERNAL)
    return price_history.price_issue_streaks(*feeds, limits.prices)


def price_error_causes(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Classify each incorrect internal price by its likely cause."""
    feeds = read_tables(spark, data_dir, VENDOR, INTERNAL)
    return price_history.classify_price_errors(*feeds, limits.prices)


def price_rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns with an absolute z-score above 4 against the security's previous 20 returns."""
    return price_history.find_rolling_price_outliers(
        read_table(spark, data_dir, VENDOR)
    )


def price_move_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's normal range of daily returns, for setting its review thresholds."""
    return price_history.price_move_bands(read_table(spark, data_dir, VENDOR))


def off_market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades priced more than 5% from the latest vendor close, or with no close available."""
    return valuation.off_market_trades(
        *read_tables(spark, data_dir, TRANSACTIONS, VENDOR)
    )


def mispricing_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the valuation error caused by mispriced holdings, per account and day."""
    tables = read_tables(spark, data_dir, TRANSACTIONS, VENDOR, INTERNAL)
    return valuation.compute_mispricing_exposure(*tables)
