"""Time-series price checks: stale prices, feed gaps, persistent errors and outliers."""

from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import decimal_lit, exceeds_percent
from tieout.functions.frames import alias_columns, all_not_null
from tieout.functions.grading import first_match
from tieout.functions.kernels import clip_outliers
from tieout.limits import PriceLimits
from tieout.operators.closes import (
    compute_daily_returns,
    is_mispriced,
    security_date_window,
    join_latest_internal_prices,
    get_vendor_closes,
)
from tieout.operators.price_checks import move_percent
from tieout.schemas import PRICE_KEY

# Multipliers of the vendor close for each type of scale error, and the tolerance for a match.
SCALE_ERROR_FACTORS = {
    "DECIMAL SHIFT": ("0.01", "0.1", "10", "100"),
    "HALVED OR DOUBLED": ("0.5", "2"),
}
SCALE_ERROR_TOLERANCE_PCT = Decimal(2)


def _find_consecutive_runs(
    closes: DataFrame, value_col: str, min_length: int, *extra_aggs: Column
) -> DataFrame:
    """Find each security's maximal runs of consecutive closes with the same ``value_col``."""
    security_window = security_date_window()
    return (
        closes.withColumns(
            {
                "starts_run": ~F.col(value_col).eqNullSafe(
                    F.lag(value_col).over(security_window)
                ),
                "is_last": F.lead("price_date").over(security_window).isNull(),
            }
        )
        .withColumn("run", F.count_if("starts_run").over(security_window))
        .groupBy("security_id", "run", value_col)
        .agg(
            *alias_columns(
                first_date=F.min("price_date"), last_date=F.max("price_date")
            ),
            *alias_columns(length=F.count("*"), is_open=F.bool_or("is_last")),
            *extra_aggs,
        )
        .where(F.col("length") >= min_length)
    )


def stale_prices(vendor: DataFrame, min_closes: int = 3) -> DataFrame:
    """Find runs of unchanged vendor closes.

    Both feeds agree on a stale price, so comparing them does not detect it.
    """
    return _find_consecutive_runs(
        get_vendor_closes(vendor, positive_only=False), "vendor_price", min_closes
    ).select(
        "security_id",
        "first_date",
        "last_date",
        *alias_columns(close_price=F.col("vendor_price"), n_closes=F.col("length")),
        "is_open",
    )


def price_issue_streaks(
    vendor: DataFrame,
    internal: DataFrame,
    limits: PriceLimits = PriceLimits(),
    min_days: int = 3,
) -> DataFrame:
    """Find runs of consecutive vendor closes whose internal price is missing or incorrect."""
    is_missing = F.col("internal_price").isNull()
    closes = join_latest_internal_prices(vendor, internal).withColumn(
        "issue", is_missing | is_mispriced(limits)
    )
    return (
        _find_consecutive_runs(
            closes, "issue", min_days, F.count_if(is_missing).alias("n_missing")
        )
        .where("issue")
        .withColumnRenamed("length", "n_days")
        .select(
            "security_id", "first_date", "last_date", "n_days", "n_missing", "is_open"
        )
    )


def find_vendor_feed_gaps(vendor: DataFrame) -> DataFrame:
    """Find ranges of business days with no vendor close between two closes of a security.

    The calendar is derived from the feed: any date that appears in it is a business day.
    """
    date_window = Window.orderBy("price_date")
    calendar = (
        vendor.select("price_date")
        .where(all_not_null("price_date"))
        .distinct()
        .withColumns(
            {
                "day_no": F.row_number().over(date_window).cast("long"),
                "day_before": F.lag("price_date").over(date_window),
                "day_after": F.lead("price_date").over(date_window),
            }
        )
    )
    security_window = security_date_window()
    # The calendar has one row per date, so it is always small enough to broadcast.
    return (
        get_vendor_closes(vendor, positive_only=False)
        .join(F.broadcast(calendar), "price_date")
        .select(
            "security_id",
            F.lag("day_after").over(security_window).alias("gap_start"),
            F.col("day_before").alias("gap_end"),
            (F.col("day_no") - F.lag("day_no").over(security_window) - 1).alias(
                "n_days"
            ),
            F.lag("vendor_price").over(security_window).alias("last_close"),
            F.col("vendor_price").alias("next_close"),
        )
        .where(F.col("n_days") > 0)
    )


def classify_price_errors(
    vendor: DataFrame, internal: DataFrame, limits: PriceLimits = PriceLimits()
) -> DataFrame:
    """Label each incorrect internal price with its likely cause: prior close, scale error or other."""
    vendor_price = F.col("vendor_price")
    internal_price = F.col("internal_price")

    def matches_factor(factor: str) -> Column:
        scaled_price = vendor_price * decimal_lit(factor)
        return ~exceeds_percent(
            internal_price - scaled_price, scaled_price, SCALE_ERROR_TOLERANCE_PCT
        )

    scale_cases = [
        (matches_factor(factor), label)
        for label in SCALE_ERROR_FACTORS
        for factor in SCALE_ERROR_FACTORS[label]
    ]
    cause = first_match(
        [(internal_price == F.col("prev_close"), "PRIOR CLOSE"), *scale_cases], "OTHER"
    )
    return (
        join_latest_internal_prices(vendor, internal)
        .withColumn("prev_close", F.lag(vendor_price).over(security_date_window()))
        .where(is_mispriced(limits))
        .select(*PRICE_KEY, vendor_price, internal_price, cause.alias("cause"))
    )


def find_rolling_price_outliers(
    vendor: DataFrame,
    lookback: int = 20,
    max_z: float = 4.0,
    min_volatility_pct: float = 0.0001,
) -> DataFrame:
    """Find outlier returns by z-score against the security's previous ``lookback`` returns."""
    lookback_window = security_date_window().rowsBetween(-lookback, -1)
    volatility = F.col("volatility_pct")
    z_score = F.try_divide(F.col("return_pct") - F.col("mean"), volatility)
    return (
        compute_daily_returns(vendor)
        .withColumns(
            {
                "n_recent": F.count("*").over(lookback_window),
                "mean": F.avg("return_pct").over(lookback_window),
                "volatility_pct": F.stddev_samp("return_pct").over(lookback_window),
            }
        )
        .where((F.col("n_recent") == lookback) & (volatility > min_volatility_pct))
        .where(F.abs(z_score) > max_z)
        .select(*PRICE_KEY, "return_pct", volatility, z_score.alias("z_score"))
    )


def price_move_bands(vendor: DataFrame, num_stddevs: int = 3) -> DataFrame:
    """Compute each security's normal range of daily moves using iterative sigma clipping.

    Moves beyond ``num_stddevs`` standard deviations are removed repeatedly until none remain. A
    security has at most one move per day, so all its iterations run in one task after one shuffle.
    """

    @F.pandas_udf("n_kept long, low long, high long, n_passes int")
    def sigma_clip(move_histories: pd.Series) -> pd.DataFrame:
        bands = [clip_outliers(moves.tolist(), num_stddevs) for moves in move_histories]
        return pd.DataFrame(bands, columns=["n_kept", "low", "high", "n_passes"])

    def bps_to_percent(bps_col: str) -> Column:
        return (F.col(bps_col) * decimal_lit("0.01")).cast("decimal(18,2)")

    return (
        compute_daily_returns(vendor)
        .groupBy("security_id")
        .agg(F.collect_list((move_percent() * 100).cast("long")).alias("hundredths"))
        .withColumn("band", sigma_clip("hundredths"))
        .select(
            "security_id",
            F.size("hundredths").cast("long").alias("n_moves"),
            "band.n_kept",
            *alias_columns(
                low_pct=bps_to_percent("band.low"), high_pct=bps_to_percent("band.high")
            ),
            F.col("band.n_passes").alias("n_rounds"),
        )
    )
