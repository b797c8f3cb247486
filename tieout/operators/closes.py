"""Deduplicate prices to one close per date and security for time-series checks.

After deduplication a security has at most one row per day, so its window partition is bounded
by the number of dates, regardless of how many rows it has in the feed.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tieout.functions.amounts import exceeds_percent
from tieout.functions.frames import all_not_null
from tieout.limits import PriceLimits
from tieout.operators.price_checks import price_gap
from tieout.schemas import PRICE_KEY


def security_date_window() -> WindowSpec:
    """Return a window partitioned by security and ordered by price date."""
    return Window.partitionBy("security_id").orderBy("price_date")


def get_vendor_closes(vendor: DataFrame, *, positive_only: bool = True) -> DataFrame:
    """Return the maximum close price per non-null key as ``vendor_price``."""
    valid_prices = vendor.filter(all_not_null(*PRICE_KEY, "close_price"))
    if positive_only:
        valid_prices = valid_prices.filter(F.col("close_price") > 0)
    return valid_prices.groupBy(*PRICE_KEY).agg(
        F.max("close_price").alias("vendor_price")
    )


def compute_daily_returns(vendor: DataFrame) -> DataFrame:
    """Return vendor closes with ``prev_close`` and ``return_pct``, excluding each security's first."""
    prev_close = F.col("prev_close")
    change = F.col("current_price") - prev_close
    return (
        get_vendor_closes(vendor)
        .withColumnRenamed("vendor_price", "current_price")
        .withColumn("prev_close", F.lag("current_price").over(security_date_window()))
        .filter(prev_close.isNotNull())
        .withColumn(
            "return_pct", change.cast("double") * 100 / prev_close.cast("double")
        )
    )


def join_latest_internal_prices(vendor: DataFrame, internal: DataFrame) -> DataFrame:
    """Join each positive vendor close to the most recently loaded internal price, if any.

    A null ``loaded_at`` is treated as the oldest, and ties go to the highest price. Both feeds are
    unioned and aggregated once, so this needs a single shuffle and also works on streams.
    """
    close_price = F.col("close_price")
    vendor_prices = vendor.filter(close_price > 0).select(
        *PRICE_KEY, close_price.alias("quote")
    )
    internal_prices = internal.filter(close_price.isNotNull()).select(
        *PRICE_KEY, F.struct("loaded_at", close_price).alias("load")
    )
    return (
        vendor_prices.unionByName(internal_prices, allowMissingColumns=True)
        .filter(all_not_null(*PRICE_KEY))
        .groupBy(*PRICE_KEY)
        .agg(
            F.max("quote").alias("vendor_price"),
            F.max("load")["close_price"].alias("internal_price"),
        )
        .filter(all_not_null("vendor_price"))
    )


def is_mispriced(limits: PriceLimits) -> Column:
    """Return whether a deduplicated close's unrounded price gap exceeds the lowest threshold."""
    return exceeds_percent(price_gap(), F.col("vendor_price"), limits.medium_pct)
