"""Daily checks for missing prices, discrepancies between feeds and large price moves.

``pairs`` is the output of ``join_price_feeds``. ``pair_counts`` is the output of
``count_price_pairs`` with the same limits, or of ``join_price_feeds`` if the job already has the
pairs. The vendor feed is treated as the source of truth.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import decimal_lit, exceeds_percent, percent_of
from tieout.functions.frames import sort_if
from tieout.functions.grading import first_match, label_rank
from tieout.limits import PriceLimits
from tieout.operators.price_pairs import GAP_DECIMAL_PLACES
from tieout.schemas import PRICE_KEY

# Price report labels, most severe first.
MISSING_PRICE = "MISSING PRICE"
CRITICAL = "CRITICAL"
HIGH = "HIGH"
MEDIUM = "MEDIUM"
OK = "OK"
SEVERITIES = (MISSING_PRICE, CRITICAL, HIGH, MEDIUM, OK)
ESCALATION_LABELS = (
    "CRITICAL — ESCALATE IMMEDIATELY",
    "HIGH — REVIEW TODAY",
    "MEDIUM — INVESTIGATE",
)
MOVE_FLAGS = ("CRITICAL MOVE — VERIFY SOURCE", "LARGE MOVE — REVIEW", "NORMAL")
NOT_IN_VENDOR = "MISSING IN VENDOR"
NOT_IN_INTERNAL = "MISSING IN INTERNAL"
IN_BOTH = "MATCHED"
NOT_LOADED_STATUS = "MISSING - NOT LOADED IN INTERNAL SYSTEM"

_PRICE_DETAIL_COLUMNS = (*PRICE_KEY, "security_name", "asset_class")
_PRICE_COLUMNS = ("vendor_price", "internal_price")


def price_gap() -> Column:
    """Return the internal price minus the vendor price."""
    return F.col("internal_price") - F.col("vendor_price")


def count_pairs(condition: Column) -> Column:
    """Return an aggregate that sums ``n_pairs`` over the rows matching ``condition``."""
    return F.coalesce(F.sum(F.when(condition, F.col("n_pairs"))), F.lit(0))


def _gap_percent(gap: Column) -> Column:
    return percent_of(gap, F.col("vendor_price"), GAP_DECIMAL_PLACES).cast(
        "decimal(20,4)"
    )


def _severity_conditions(
    pct_diff: Column, limits: PriceLimits, labels: Sequence[str]
) -> list[tuple[Column, str]]:
    thresholds = (limits.critical_pct, limits.high_pct, limits.medium_pct)
    return [
        (pct_diff > decimal_lit(threshold), label)
        for threshold, label in zip(thresholds, labels, strict=True)
    ]


def price_coverage(pairs: DataFrame, *, ordered: bool = False) -> DataFrame:
    """Report whether both feeds have a price for each row. ``MATCHED`` does not imply equality."""
    status = first_match(
        [
            (F.col("in_vendor").isNull(), NOT_IN_VENDOR),
            (F.col("internal_price").isNull(), NOT_IN_INTERNAL),
            (F.col("vendor_price").isNull(), NOT_IN_VENDOR),
        ],
        IN_BOTH,
    )
    coverage = pairs.select(*PRICE_KEY, *_PRICE_COLUMNS, status.alias("status"))
    return sort_if(ordered, coverage, *PRICE_KEY)


def missing_prices(
    pairs: DataFrame, security_master: DataFrame, *, ordered: bool = False
) -> DataFrame:
    """Return vendor rows with a missing or null internal price, including unknown securities."""
    missing = (
        pairs.filter(F.col("in_vendor") & F.col("internal_price").isNull())
        .join(security_master, "security_id", "left")
        .select(
            *_PRICE_DETAIL_COLUMNS,
            "vendor_price",
            F.lit(NOT_LOADED_STATUS).alias("issue"),
        )
    )
    return sort_if(ordered, missing, *PRICE_KEY)


def price_exceptions(
    pairs: DataFrame,
    security_master: DataFrame,
    limits: PriceLimits = PriceLimits(),
    *,
    ordered: bool = False,
) -> DataFrame:
    """Return prices of known securities whose rounded absolute gap exceeds ``medium_pct``."""
    pct_diff = F.col("pct_diff")
    exceptions = (
        pairs.filter(price_gap() != 0)
        .withColumns(
            {"price_diff": price_gap(), "pct_diff": _gap_percent(F.abs(price_gap()))}
        )
        .filter(pct_diff > decimal_lit(limits.medium_pct))
        .join(security_master, "security_id")
        .select(*_PRICE_DETAIL_COLUMNS, *_PRICE_COLUMNS, "price_diff", pct_diff)
        .withColumn(
            "severity",
            first_match(_severity_conditions(pct_diff, limits, ESCALATION_LABELS)),
        )
    )
    return sort_if(ordered, exceptions, pct_diff.desc(), *PRICE_KEY)


def with_severity(
    prices: DataFrame, limits: PriceLimits = PriceLimits(), *, signed: bool = False
) -> DataFrame:
    """Add the signed ``pct_diff`` and its ``severity`` to rows with both price columns.

    If ``signed`` is set, only overpricing is flagged, so even a very low price is ``OK``.
    """
    pct_diff = F.col("pct_diff") if signed else F.abs("pct_diff")
    missing_case = (F.col("internal_price").isNull(), MISSING_PRICE)
    severity = first_match(
        [
            missing_case,
            *_severity_conditions(pct_diff, limits, (CRITICAL, HIGH, MEDIUM)),
        ],
        OK,
    )
    return prices.withColumn("pct_diff", _gap_percent(price_gap())).withColumn(
        "severity", severity
    )


def price_detail(
    pairs: DataFrame,
    security_master: DataFrame,
    limits: PriceLimits = PriceLimits(),
    *,
    signed: bool = False,
    ordered: bool = False,
) -> DataFrame:
    """Return all vendor prices classified by ``with_severity``, including unknown securities."""
    detail = (
        with_severity(pairs.filter("in_vendor"), limits, signed=signed)
        .join(security_master, "security_id", "left")
        .select(*_PRICE_DETAIL_COLUMNS, *_PRICE_COLUMNS, "pct_diff", "severity")
    )
    return sort_if(
        ordered, detail, label_rank(F.col("severity"), SEVERITIES), *PRICE_KEY
    )


def _count_issues(
    pair_counts: DataFrame, group_cols: Sequence[str], limits: PriceLimits
) -> DataFrame:
    vendor_price = F.col("vendor_price")
    is_discrepancy, is_critical = (
        (vendor_price > 0) & exceeds_percent(price_gap(), vendor_price, threshold)
        for threshold in (limits.medium_pct, limits.critical_pct)
    )
    return (
        pair_counts.filter("in_vendor")
        .groupBy(*group_cols)
        .agg(
            F.sum("n_pairs").alias("n_prices"),
            count_pairs(F.col("internal_price").isNull()).alias("n_missing"),
            count_pairs(is_discrepancy).alias("n_discrepancies"),
            count_pairs(is_critical).alias("n_critical"),
        )
    )


def price_daily_summary(
    pair_counts: DataFrame,
    limits: PriceLimits = PriceLimits(),
    *,
    ordered: bool = False,
) -> DataFrame:
    """Return daily counts of missing prices, discrepancies and critical gaps, and the error rate.

    Gaps are compared without rounding here, and a critical gap also counts as a discrepancy.
    """
    error_count = (F.col("n_missing") + F.col("n_discrepancies")).cast("decimal(15,0)")
    error_rate = percent_of(error_count, F.col("n_prices").cast("decimal(15,0)"), 2)
    summary = _count_issues(pair_counts, ["price_date"], limits).select(
        "price_date",
        F.col("n_prices").alias("total_securities"),
        F.col("n_missing").alias("missing_prices"),
        F.col("n_discrepancies").alias("price_discrepancies"),
        F.col("n_critical").alias("critical_issues"),
        error_rate.cast("decimal(5,2)").alias("error_rate_pct"),
    )
    return sort_if(ordered, summary, "price_date")


def build_price_report_summary(
    pair_counts: DataFrame,
    limits: PriceLimits = PriceLimits(),
    *,
    ordered: bool = False,
) -> DataFrame:
    """Return the daily summary with the column names used by the end-of-day report."""
    summary = price_daily_summary(pair_counts, limits, ordered=ordered)
    return summary.withColumnRenamed("price_discrepancies", "discrepancies")


def price_quality_rollup(
    pair_counts: DataFrame,
    security_master: DataFrame,
    limits: PriceLimits = PriceLimits(),
) -> DataFrame:
    """Count price issues by asset class and vendor source, including all subtotals."""
    group_cols = ["asset_class", "source"]
    issue_counts = _count_issues(
        pair_counts.join(security_master, "security_id", "left"), group_cols, limits
    )
    count_cols = [name for name in issue_counts.columns if name not in group_cols]
    level = F.lit(["BOTH", "ASSET CLASS", "SOURCE", "ALL"])[F.grouping_id().cast("int")]
    return (
        issue_counts.cube(*group_cols)
        .agg(level.alias("level"), *[F.sum(name).alias(name) for name in count_cols])
        .select("level", *group_cols, *count_cols)
    )


def move_percent() -> Column:
    """Return the signed percent change from ``prev_close`` to ``current_price``, to 2 decimals."""
    prev_close = F.col("prev_close")
    return percent_of(F.col("current_price") - prev_close, prev_close, 2).cast(
        "decimal(18,2)"
    )


def move_flag(limits: PriceLimits) -> Column:
    """Classify the unrounded price move from ``prev_close`` to ``current_price``."""
    prev_close = F.col("prev_close")
    change = F.col("current_price") - prev_close
    critical, large, normal = MOVE_FLAGS
    return first_match(
        [
            (exceeds_percent(change, prev_close, limits.critical_move_pct), critical),
            (exceeds_percent(change, prev_close, limits.large_move_pct), large),
        ],
        normal,
    )


def price_moves(
    vendor_prices: DataFrame,
    security_master: DataFrame,
    limits: PriceLimits = PriceLimits(),
    *,
    ordered: bool = False,
) -> DataFrame:
    """Find large moves from the previous vendor close, regardless of its age, for known securities.

    Each security's rows are ordered by date, then price. Same-day prices within half the threshold
    of each other cannot trigger a move, so they are first bucketed and each bucket is reduced to
    its min and max. This bounds the window partition size by the number of dates, however often a
    close is restated.
    """
    close = F.col("close_price")
    prev_close = F.col("prev_close")
    bucket_width = math.log1p(float(limits.large_move_pct) / 100 / 2)
    bucket_keys = [F.signum(close), F.floor(F.log(F.abs(close)) / bucket_width)]
    security_window = Window.partitionBy("security_id").orderBy(
        "price_date", "current_price"
    )
    change = F.col("current_price") - prev_close
    moves = (
        vendor_prices.groupBy(*PRICE_KEY, *bucket_keys)
        .agg(F.min(close).alias("current_price"), F.max(close).alias("highest"))
        .withColumn("prev_close", F.lag("highest").over(security_window))
        .filter(exceeds_percent(change, prev_close, limits.large_move_pct))
        .join(security_master, "security_id")
        .select(*PRICE_KEY, "security_name", prev_close, "current_price")
        .withColumns(
            {"day_over_day_chg_pct": move_percent(), "flag": move_flag(limits)}
        )
    )
    return sort_if(
        ordered, moves, F.abs(F.try_divide(change, prev_close)).desc(), *PRICE_KEY
    )
