"""Internal price loads: timeliness, restatements and backfill of missing prices."""

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.frames import alias_columns, all_not_null, union_by_name
from tieout.schemas import PRICE_KEY, TIMESTAMP


def compute_price_load_timeliness(
    internal: DataFrame, deadline: time = time(18)
) -> DataFrame:
    """Return daily on-time and late counts and the maximum delay, using each price's first load."""
    deadline_seconds = deadline.hour * 3600 + deadline.minute * 60 + deadline.second
    since_midnight = F.min("loaded_at") - F.col("price_date").cast(TIMESTAMP)
    delay_seconds = F.col("late_by")
    return (
        internal.filter(all_not_null(*PRICE_KEY, "close_price"))
        .groupBy(*PRICE_KEY)
        .agg((since_midnight.cast("decimal(19,6)") - deadline_seconds).alias("late_by"))
        .groupBy("price_date")
        .agg(
            F.count("*").alias("n_prices"),
            F.count_if(delay_seconds <= 0).alias("n_on_time"),
            F.count_if(delay_seconds > 0).alias("n_late"),
            F.count_if(delay_seconds.isNull()).alias("n_undated"),
            F.greatest(F.floor(F.max(delay_seconds)).cast("long"), F.lit(0)).alias(
                "max_late_seconds"
            ),
        )
    )


def find_price_restatements(internal: DataFrame) -> DataFrame:
    """Find prices reloaded with a different value, and return their first and latest loads."""
    load = F.struct("loaded_at", "close_price")
    price = F.col("close_price")
    is_partly_null = F.bool_or(price.isNull()) & F.bool_or(price.isNotNull())
    return (
        internal.filter(all_not_null(*PRICE_KEY))
        .distinct()
        .groupBy(*PRICE_KEY)
        .agg(
            *alias_columns(n_loads=F.count("*"), first=F.min(load), last=F.max(load)),
            (is_partly_null | (F.min(price) != F.max(price))).alias("restated"),
        )
        .filter("restated")
        .select(
            *PRICE_KEY,
            "n_loads",
            F.col("first.close_price").alias("first_price"),
            F.col("first.loaded_at").alias("first_loaded_at"),
            F.col("last.close_price").alias("last_price"),
            F.col("last.loaded_at").alias("last_loaded_at"),
            (F.col("last.close_price") - F.col("first.close_price")).alias(
                "price_change"
            ),
        )
    )


def build_backfill_prices(
    vendor: DataFrame, internal: DataFrame, run_time: datetime
) -> DataFrame:
    """Build internal rows to backfill from vendor closes whose key has no internal price.

    ``action`` is ``UPDATED`` if the key exists with only null prices, and ``INSERTED`` otherwise.
    """
    close = F.col("close_price")
    vendor_prices = vendor.select(*PRICE_KEY, close)
    internal_keys = internal.select(*PRICE_KEY, close.isNotNull().alias("priced"))
    has_internal_price = F.col("priced")
    return (
        union_by_name([vendor_prices, internal_keys])
        .filter(all_not_null(*PRICE_KEY))
        .groupBy(*PRICE_KEY)
        .agg(
            *alias_columns(
                close_price=F.max(close), priced=F.bool_or(has_internal_price)
            )
        )
        .filter(close.isNotNull() & ~has_internal_price.eqNullSafe(True))
        .select(
            *PRICE_KEY,
            close,
            F.lit(run_time.isoformat()).cast(TIMESTAMP).alias("loaded_at"),
            F.when(has_internal_price.isNull(), "INSERTED")
            .otherwise("UPDATED")
            .alias("action"),
        )
    )
