"""Ledger break analysis: contributing securities, break duration and offsetting accounts.

``items`` is the output of ``build_ledger_items``. Items with a null date or account are excluded,
and null amounts are treated as 0.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import decimal_lit, sum_totals
from tieout.functions.frames import all_not_null
from tieout.limits import LedgerLimits
from tieout.operators.ledger import two_sided_break_amount
from tieout.operators.ledger_items import ACCOUNT_DAY_KEY, flow_aggregates
from tieout.scaling.components import connected_components
from tieout.scaling.groups import SkewAwareGroups
from tieout.schemas import MONEY_TOTAL
from tieout.sources.scratch import materialize


def _daily_gaps(items: DataFrame, *extra_keys: str) -> DataFrame:
    return (
        items.filter(all_not_null(*ACCOUNT_DAY_KEY))
        .groupBy(*ACCOUNT_DAY_KEY, *extra_keys)
        .agg(*flow_aggregates())
        .withColumn("gap", two_sided_break_amount())
    )


def break_drilldown(items: DataFrame) -> DataFrame:
    """Split each account's daily break by security, ranked by descending absolute amount."""
    gaps = materialize(_daily_gaps(items, "security_id").filter(F.col("gap") != 0))
    account_days = SkewAwareGroups.measure(gaps, ACCOUNT_DAY_KEY)
    breaks = account_days.with_totals(gaps, cell_break=F.sum("gap")).filter(
        F.col("cell_break") != 0
    )
    return account_days.with_row_number(
        breaks, [F.abs("gap").desc(), "security_id"], "place"
    ).select(
        F.col("item_date").alias("recon_date"),
        "account_id",
        F.col("place").cast("int"),
        "security_id",
        "txn_flow",
        "gl_flow",
        F.col("gap").alias("break_amount"),
        F.col("cell_break").cast(MONEY_TOTAL),
    )


def break_episodes(items: DataFrame) -> DataFrame:
    """Return each period during which an account's cumulative difference was non-zero.

    An episode that clears within days is a timing difference; one that never clears is a real break.
    """
    running_window = Window.partitionBy("account_id").orderBy("item_date")
    difference = F.col("difference")
    is_episode_start = difference == F.col("gap")
    return (
        _daily_gaps(items)
        .filter(F.col("gap") != 0)
        .withColumn("difference", F.sum("gap").over(running_window).cast(MONEY_TOTAL))
        .withColumn(
            "opened_on",
            F.max(F.when(is_episode_start, F.col("item_date"))).over(running_window),
        )
        .groupBy("account_id", "opened_on")
        .agg(
            F.max(F.when(difference == 0, F.col("item_date"))).alias("cleared_on"),
            F.min_by(difference, "item_date").alias("opening_difference"),
            F.max(F.abs(difference)).alias("peak_difference"),
        )
        .withColumn("days_to_clear", F.datediff("cleared_on", "opened_on"))
    )


def month_end_rollforward(items: DataFrame) -> DataFrame:
    """Return the opening difference, flows and closing difference per account and month."""
    running_window = Window.partitionBy("account_id").orderBy("month_start")
    closing = F.col("closing_difference")
    return (
        _daily_gaps(items)
        .groupBy("account_id", F.trunc("item_date", "month").alias("month_start"))
        .agg(
            *[sum_totals(name).alias(name) for name in ("txn_flow", "gl_flow", "gap")],
            F.count_if(F.col("gap") != 0).alias("break_days"),
        )
        .withColumn(
            "closing_difference", F.sum("gap").over(running_window).cast(MONEY_TOTAL)
        )
        .select(
            "account_id",
            "month_start",
            (closing - F.col("gap")).cast(MONEY_TOTAL).alias("opening_difference"),
            "txn_flow",
            "gl_flow",
            closing,
            "break_days",
        )
    )


def _offsetting_gap_edges(items: DataFrame, limits: LedgerLimits) -> DataFrame:
    """Return one edge per offsetting gap, from its account to the lowest account ID in its group.

    Accounts whose gaps share a date, security and absolute amount are all connected once both
    signs occur, so a star graph gives the same connected components as linking every pair.
    """
    gaps = materialize(
        _daily_gaps(items.filter(all_not_null("security_id")), "security_id")
        .select(*ACCOUNT_DAY_KEY, "security_id", "gap", F.abs("gap").alias("size"))
        .filter(F.col("size") > decimal_lit(limits.tolerance))
    )
    return (
        SkewAwareGroups.measure(gaps, ["item_date", "security_id", "size"])
        .with_totals(
            gaps,
            lowest=F.min("gap"),
            highest=F.max("gap"),
            neighbour=F.min("account_id"),
        )
        .filter(F.col("lowest") != F.col("highest"))
        .select(F.col("account_id").alias("node"), "neighbour")
    )


def misposting_clusters(
    items: DataFrame, limits: LedgerLimits = LedgerLimits()
) -> DataFrame:
    """Cluster accounts linked, directly or transitively, by offsetting same-day gaps in a security."""
    edges = materialize(_offsetting_gap_edges(items, limits))
    offset_counts = edges.groupBy("node").agg(F.count("*").alias("n_offsets"))
    accounts = materialize(connected_components(edges).join(offset_counts, "node"))
    return (
        SkewAwareGroups.measure(accounts, ["component"])
        .with_totals(accounts, cluster_id=F.min("node"), cluster_size=F.count("*"))
        .select(
            F.col("node").alias("account_id"), "cluster_id", "cluster_size", "n_offsets"
        )
    )
