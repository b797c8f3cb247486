"""Estimates and models for calibrating limits and prioritizing reviews."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.models import anomalies, break_risk, market, segments, spend, suggestions
from tieout.operators import estimates
from tieout.operators.price_pairs import build_weighted_price_pairs
from tieout.queries.inputs import (
    FORECAST_YEAR,
    RISK_CUTOFF,
    read_ledger_cells,
    read_ledger_items,
)
from tieout.schemas import (
    BUDGET,
    INTERNAL,
    SECURITIES_MASTER,
    GL_ENTRIES,
    TRANSACTIONS,
    VENDOR,
)
from tieout.sources.parquet import read_table, read_tables


def price_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of price gaps per asset class."""
    vendor_df, internal_df, master_df = read_tables(
        spark, data_dir, VENDOR, INTERNAL, SECURITIES_MASTER
    )
    return estimates.estimate_price_gap_quantiles(
        build_weighted_price_pairs(vendor_df, internal_df), master_df
    )


def break_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of ledger break sizes per month."""
    return estimates.estimate_break_size_quantiles(read_ledger_cells(spark, data_dir))


def active_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active accounts, securities and holdings per period."""
    return estimates.active_counts_approx(read_table(spark, data_dir, TRANSACTIONS))


def break_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = RISK_CUTOFF
) -> DataFrame:
    """Predict the break probability for each account and day on or after ``cutoff``."""
    return break_risk.break_risk_model(read_ledger_items(spark, data_dir), cutoff)


def spend_forecast(
    spark: SparkSession, data_dir: str, from_year: int = FORECAST_YEAR
) -> DataFrame:
    """Forecast spend for each budget line from ``from_year`` onward."""
    return spend.spend_forecast(read_table(spark, data_dir, BUDGET), from_year)


def price_market_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each security's returns on market returns."""
    return market.price_market_model(read_table(spark, data_dir, VENDOR))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each account's activity and assign it to one of five segments."""
    return segments.account_segments(read_table(spark, data_dir, TRANSACTIONS))


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each posting's amount, day and description are for its account."""
    return anomalies.posting_anomaly_scores(read_table(spark, data_dir, GL_ENTRIES))


def match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three candidate postings for each unmatched transaction."""
    return suggestions.match_suggestions(
        *read_tables(spark, data_dir, TRANSACTIONS, GL_ENTRIES)
    )
