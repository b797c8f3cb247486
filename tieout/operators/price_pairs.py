"""Join vendor and internal closing prices on date and security.

Inputs are not cleaned: ids are compared exactly, null keys never match, and a key duplicated
in both feeds produces the Cartesian product of its rows.
"""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import decimal_lit, or_zero
from tieout.functions.frames import alias_columns, all_not_null, union_by_name
from tieout.limits import PriceLimits
from tieout.scaling.groups import SUM, SkewAwareGroups, get_rows_per_task
from tieout.schemas import PRICE, PRICE_KEY

GAP_DECIMAL_PLACES = 4

_TICK = Decimal(1).scaleb(-PRICE.scale)
_MAX_PRICE = 10 ** (PRICE.precision - PRICE.scale) - _TICK


def _select_feed_columns(
    vendor: DataFrame, internal: DataFrame, join_keys: Sequence[str] = PRICE_KEY
) -> tuple[DataFrame, DataFrame]:
    close = F.col("close_price")
    return (
        vendor.select(
            *join_keys,
            "source",
            *alias_columns(vendor_price=close, in_vendor=F.lit(True)),
        ),
        internal.select(*join_keys, close.alias("internal_price")),
    )


def _find_skewed_keys(prices: DataFrame) -> SkewAwareGroups:
    """Find keys whose join output could overload a task, even if their input rows would not."""
    return SkewAwareGroups.measure(
        prices, PRICE_KEY, math.isqrt(get_rows_per_task(prices.sparkSession))
    )


def join_price_feeds(vendor: DataFrame, internal: DataFrame) -> DataFrame:
    """Full outer join the feeds, returning one row per matched pair and per unmatched row.

    ``in_vendor`` is true if a vendor row exists, regardless of its price, and null otherwise.
    ``n_pairs`` is always 1. Spark narrows the join type for checks that require one side to exist.
    """
    vendor_prices, internal_prices = _select_feed_columns(vendor, internal)
    key_groups = _find_skewed_keys(union_by_name([vendor_prices, internal_prices]))
    return key_groups.full_join(vendor_prices, internal_prices).withColumn(
        "n_pairs", F.lit(1).cast("long")
    )


def build_weighted_price_pairs(vendor: DataFrame, internal: DataFrame) -> DataFrame:
    """Return pairs with both prices, for statistics. Each row represents ``n_pairs`` equal pairs."""
    has_key_and_price = all_not_null(*PRICE_KEY, "close_price")
    vendor_prices, internal_prices = _select_feed_columns(
        vendor.filter(has_key_and_price), internal.filter(has_key_and_price)
    )
    vendor_prices = vendor_prices.select(*PRICE_KEY, "vendor_price")
    # The join only explodes if a key is skewed in both feeds, so measuring one is enough.
    return _find_skewed_keys(internal_prices).weighted_join(
        vendor_prices, internal_prices, "n_pairs"
    )


def find_skewed_internal_keys(internal: DataFrame) -> SkewAwareGroups:
    """Find the skewed keys whose pairs ``count_price_pairs`` counts without materializing them."""
    # Keys skewed only in the vendor feed are left to Spark, which can split that side of the join.
    return _find_skewed_keys(internal.filter(all_not_null(*PRICE_KEY)))


def count_price_pairs(
    vendor: DataFrame,
    internal: DataFrame,
    limits: PriceLimits = PriceLimits(),
    *,
    per: Sequence[str] = (),
    crowded: SkewAwareGroups | None = None,
) -> DataFrame:
    """Return the vendor side of ``join_price_feeds``, pre-aggregated for checks that only count.

    A key with thousands of rows in each feed has millions of pairs. Instead of listing them, one
    row represents the ``n_pairs`` pairs of a vendor price with the same grade under ``limits``.

    ``per`` lists additional join keys. If ``internal`` is expensive to compute twice, call
    ``find_skewed_internal_keys`` on its source rows and pass the result as ``crowded``.
    """
    join_keys = [*PRICE_KEY, *per]
    vendor_prices, internal_prices = _select_feed_columns(
        vendor, internal.filter(all_not_null(*PRICE_KEY)), join_keys
    )
    key_groups = crowded or find_skewed_internal_keys(internal)
    skewed_counts = []
    if key_groups.hot:
        vendor_prices, skewed_vendor_prices = key_groups.split(vendor_prices)
        internal_prices, skewed_internal_prices = key_groups.split(internal_prices)
        skewed_counts = _count_skewed_key_pairs(
            skewed_vendor_prices, skewed_internal_prices, join_keys, key_groups, limits
        )
    pairs = vendor_prices.join(internal_prices, join_keys, "left")
    return union_by_name(
        [pairs.withColumn("n_pairs", F.lit(1).cast("long")), *skewed_counts]
    )


def _count_skewed_key_pairs(
    vendor_prices: DataFrame,
    internal_prices: DataFrame,
    join_keys: list[str],
    key_groups: SkewAwareGroups,
    limits: PriceLimits,
) -> list[DataFrame]:
    """Count pairs using a cumulative count of internal prices up to each band's upper bound."""
    vendor_columns = vendor_prices.columns
    price = F.col("internal_price")
    n_copies = F.col("copies")
    vendor_prices = vendor_prices.groupBy(vendor_columns).agg(
        F.count("*").alias("copies")
    )

    null_counts = internal_prices.groupBy(*join_keys).agg(
        F.count_if(price.isNull()).alias("n_unpriced")
    )
    missing_counts = vendor_prices.join(
        key_groups.broadcast_if_few(null_counts), join_keys, "left"
    ).select(
        *vendor_columns,
        (n_copies * F.coalesce("n_unpriced", F.lit(1))).alias("n_pairs"),
    )

    prices_and_bounds = union_by_name(
        [
            internal_prices.filter(price.isNotNull())
            .groupBy(*join_keys, price)
            .count(),
            vendor_prices.withColumn(
                "internal_price", F.explode(_band_upper_bounds(limits))
            ),
        ]
    )
    internal_first_order = [price, "in_vendor", "vendor_price", "source"]
    cumulative_counts = (
        SkewAwareGroups.measure(prices_and_bounds, join_keys)
        .with_preceding(
            prices_and_bounds, internal_first_order, "up_to_end", SUM, F.col("count")
        )
        .filter("in_vendor")
    )
    n_below_band = F.lag("up_to_end").over(
        Window.partitionBy(vendor_columns).orderBy(price)
    )
    n_in_band = or_zero("up_to_end") - or_zero(n_below_band)
    band_counts = cumulative_counts.select(
        *vendor_columns, price, (n_copies * n_in_band).alias("n_pairs")
    )
    return [
        counts.filter(F.col("n_pairs") > 0) for counts in (missing_counts, band_counts)
    ]


def _band_upper_bounds(limits: PriceLimits) -> Column:
    """Return the inclusive upper bound of each band of internal prices with the same grade.

    The last band ends at the maximum price. Some checks round the gap before comparing it with
    a limit and others do not, so each limit has two boundaries on each side of the vendor price.
    """
    rounding_unit = Decimal(1).scaleb(-GAP_DECIMAL_PLACES)
    percentages = (limits.medium_pct, limits.high_pct, limits.critical_pct)
    thresholds = [Decimal(str(limit)) for limit in percentages]
    thresholds += [
        threshold // rounding_unit * rounding_unit + rounding_unit / 2
        for threshold in thresholds
    ]
    factors = [
        1 + sign * threshold / 100 for threshold in thresholds for sign in (-1, 1)
    ]
    boundaries = [F.col("vendor_price") * decimal_lit(factor) for factor in factors]
    at_or_below = [F.floor(boundary, PRICE.scale) for boundary in boundaries]
    strictly_below = [
        F.ceil(boundary, PRICE.scale) - decimal_lit(_TICK) for boundary in boundaries
    ]
    upper_bounds = [
        bound.try_cast(PRICE)
        for bound in (*at_or_below, *strictly_below, decimal_lit(_MAX_PRICE))
    ]
    return F.array_distinct(F.array_compact(F.array(*upper_bounds)))
