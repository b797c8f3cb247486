"""Reconcile each account's daily transaction flow against its general ledger (GL) flow.

A cell is one (date, account) combination, and ``cells`` is the output of ``build_ledger_cells``.
The reports have different audiences and intentionally handle one-sided cells differently:

=================  ===========================================================
``ledger_recon``   assigns a dedicated status and a null break amount
``ledger_report``  assigns a dedicated status and uses the flow as the break
``break_summary``  counts them as breaks, unless the flow is zero
``break_aging``    excludes them, along with gaps equal to the tolerance
=================  ===========================================================
"""

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import decimal_lit, or_zero, sum_amounts, sum_totals
from tieout.functions.frames import alias_columns, all_not_null, sort_if, union_by_name
from tieout.functions.grading import first_match
from tieout.limits import LedgerLimits
from tieout.operators.ledger_items import BUY, COUPON, DIVIDEND, SELL
from tieout.schemas import MONEY_TOTAL

CELL_KEY = ("recon_date", "account_id")


class StatusLabels(NamedTuple):
    """Display labels for the five possible statuses of a cell."""

    no_transactions: str
    no_postings: str
    reconciled: str
    critical: str
    broken: str


# Status labels for the full reconciliation, the end-of-day report and break aging.
RECON_STATUSES = StatusLabels(
    "NO TRANSACTIONS FOUND",
    "NO GL ENTRIES FOUND",
    "RECONCILED",
    "CRITICAL BREAK",
    "BREAK — INVESTIGATE",
)
REPORT_STATUSES = StatusLabels(
    "NO TRANSACTIONS", "NO GL ENTRY", "RECONCILED", "CRITICAL BREAK", "BREAK"
)
AGED = "AGED — ESCALATE"
AGING = "AGING — PRIORITY"
RECENT = "RECENT"


def txn_daily_totals(transactions: DataFrame, *, ordered: bool = False) -> DataFrame:
    """Sum buys, sells and income per account and day. Net flow includes all transaction types."""

    def sum_for_types(*txn_types: str) -> Column:
        return sum_amounts(
            F.when(F.col("txn_type").isin(*txn_types), F.col("amount")).otherwise(0)
        )

    totals = transactions.groupBy("txn_date", "account_id").agg(
        F.count("*").alias("trade_count"),
        sum_for_types(BUY).alias("total_buys"),
        sum_for_types(SELL).alias("total_sells"),
        sum_for_types(DIVIDEND, COUPON).alias("income"),
        sum_amounts("amount").alias("net_flow"),
    )
    return sort_if(ordered, totals, "txn_date", "account_id")


def _net_gl_flow() -> Column:
    """Return total debits minus total credits, or null if either is all null in the group."""
    return (sum_amounts("debit") - sum_amounts("credit")).cast(MONEY_TOTAL)


def gl_daily_totals(postings: DataFrame, *, ordered: bool = False) -> DataFrame:
    """Sum debits, credits and net flow per account and day."""
    totals = postings.groupBy("entry_date", "account_id").agg(
        F.count("*").alias("gl_entry_count"),
        sum_amounts("debit").alias("total_debits"),
        sum_amounts("credit").alias("total_credits"),
        _net_gl_flow().alias("net_gl_flow"),
    )
    return sort_if(ordered, totals, "entry_date", "account_id")


def build_ledger_cells(
    transactions: DataFrame,
    postings: DataFrame,
    *,
    per: Sequence[str] = (),
    assign: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Compute ``txn_flow`` and ``gl_flow`` for every cell on either side. Null keys never match.

    Both sides are unioned into a single aggregation, which needs one shuffle and no join, is
    robust to account skew and also works on streams. ``per`` lists additional grouping columns,
    and ``assign`` is a transform that can add them to the unioned rows of both sides.
    """
    txn_rows = transactions.withColumns(
        {"recon_date": F.col("txn_date"), "booked": F.lit(True)}
    )
    gl_rows = postings.withColumns(
        {"recon_date": F.col("entry_date"), "booked": F.lit(False)}
    )
    return (
        assign(union_by_name([txn_rows, gl_rows]))
        .groupBy(
            *CELL_KEY,
            *per,
            (F.col("booked") & ~all_not_null(*CELL_KEY)).alias("kept_apart"),
        )
        .agg(*alias_columns(txn_flow=sum_amounts("amount"), gl_flow=_net_gl_flow()))
        .drop("kept_apart")
    )


def build_cells_from_totals(txn_totals: DataFrame, gl_totals: DataFrame) -> DataFrame:
    """Build the same cells as ``build_ledger_cells`` from precomputed daily totals."""
    txn_flows = txn_totals.select("txn_date", "account_id", "net_flow").toDF(
        *CELL_KEY, "txn_flow"
    )
    gl_flows = gl_totals.select("entry_date", "account_id", "net_gl_flow").toDF(
        *CELL_KEY, "gl_flow"
    )
    return txn_flows.join(gl_flows, list(CELL_KEY), "full")


def two_sided_break_amount() -> Column:
    """Return transaction flow minus GL flow, or null if either side is missing."""
    return (F.col("txn_flow") - F.col("gl_flow")).cast(MONEY_TOTAL)


def _break_amount() -> Column:
    return (or_zero("txn_flow") - or_zero("gl_flow")).cast(MONEY_TOTAL)


def _is_balanced(limits: LedgerLimits) -> Column:
    return F.abs(_break_amount()) < decimal_lit(limits.tolerance)


def _status(limits: LedgerLimits, labels: StatusLabels) -> Column:
    return first_match(
        [
            (F.col("txn_flow").isNull(), labels.no_transactions),
            (F.col("gl_flow").isNull(), labels.no_postings),
            (_is_balanced(limits), labels.reconciled),
            (
                F.abs(_break_amount()) > decimal_lit(limits.critical_amount),
                labels.critical,
            ),
        ],
        labels.broken,
    )


def _flow_columns() -> list[Column]:
    return alias_columns(
        txn_net_flow=F.col("txn_flow"),
        gl_net_flow=F.col("gl_flow"),
        break_amount=two_sided_break_amount(),
    )


def ledger_recon(
    cells: DataFrame, limits: LedgerLimits = LedgerLimits(), *, ordered: bool = False
) -> DataFrame:
    """Return both flows, the break amount and the reconciliation status for every cell."""
    status = _status(limits, RECON_STATUSES).alias("recon_status")
    return sort_if(
        ordered, cells.select(*CELL_KEY, *_flow_columns(), status), *CELL_KEY
    )


def ledger_report(
    cells: DataFrame, limits: LedgerLimits = LedgerLimits(), *, ordered: bool = False
) -> DataFrame:
    """Add the end-of-day report's ``break_amount`` and ``status`` columns to the cells."""
    report = cells.withColumns(
        {"break_amount": _break_amount(), "status": _status(limits, REPORT_STATUSES)}
    )
    return sort_if(ordered, report, F.abs("break_amount").desc(), *CELL_KEY)


def break_summary(
    cells: DataFrame, limits: LedgerLimits = LedgerLimits(), *, ordered: bool = False
) -> DataFrame:
    """Return daily counts of reconciled and unreconciled accounts, and the gross break amount."""
    is_balanced = _is_balanced(limits)
    summary = cells.groupBy("recon_date").agg(
        F.count("*").alias("total_accounts"),
        *alias_columns(
            reconciled=F.count_if(is_balanced), breaks=F.count_if(~is_balanced)
        ),
        or_zero(sum_totals(F.when(~is_balanced, F.abs(_break_amount())))).alias(
            "total_break_amount"
        ),
    )
    return sort_if(ordered, summary, "recon_date")


def aging_status(age_days: Column, limits: LedgerLimits) -> Column:
    """Return the aging status of a break or item that has been open for ``age_days`` days."""
    return first_match(
        [(age_days > limits.aged_days, AGED), (age_days > limits.aging_days, AGING)],
        RECENT,
    )


def break_aging(
    cells: DataFrame,
    as_of: date,
    limits: LedgerLimits = LedgerLimits(),
    *,
    ordered: bool = False,
) -> DataFrame:
    """Return two-sided breaks with their age in calendar days (negative if after ``as_of``)."""
    age_days = F.col("days_outstanding")
    abs_break = F.abs("break_amount")
    breaks = (
        cells.select(*CELL_KEY, *_flow_columns())
        .filter(abs_break > decimal_lit(limits.tolerance))
        .withColumn("days_outstanding", F.datediff(F.lit(as_of), "recon_date"))
        .withColumn("aging_status", aging_status(age_days, limits))
    )
    return sort_if(ordered, breaks, age_days.desc(), abs_break.desc(), "account_id")


def compute_account_balances(
    cells: DataFrame, limits: LedgerLimits = LedgerLimits()
) -> DataFrame:
    """Return each account's transaction and GL balances and its count of unreconciled cells."""
    is_flagged = _status(limits, REPORT_STATUSES) != REPORT_STATUSES.reconciled
    return cells.groupBy("account_id").agg(
        or_zero(sum_totals("txn_flow")).alias("txn_balance"),
        or_zero(sum_totals("gl_flow")).alias("gl_balance"),
        *alias_columns(
            difference=sum_totals(_break_amount()), flagged_days=F.count_if(is_flagged)
        ),
    )
