"""Reports across the three controls: dashboard, highlights, exception queue and scorecard."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import sum_totals, or_zero
from tieout.functions.frames import (
    build_map,
    alias_columns,
    all_not_null,
    sort_if,
    union_by_name,
)
from tieout.functions.grading import highlight, label_rank
from tieout.operators.budget import MATERIAL
from tieout.operators.ledger import REPORT_STATUSES
from tieout.operators.price_checks import CRITICAL, OK, count_pairs, price_gap

# Dashboard check names in display order, followed by the two status labels.
PRICE_ISSUES = "Pricing – Total Issues"
CRITICAL_PRICES = "Pricing – Critical"
GL_BREAKS = "GL Breaks"
MATERIAL_VARIANCES = "Budget Material Variances"
CHECKS = (PRICE_ISSUES, CRITICAL_PRICES, GL_BREAKS, MATERIAL_VARIANCES)
CLEAN = "✓ CLEAN"
NEEDS_REVIEW = "⚠ NEEDS REVIEW"


def build_dashboard(
    graded_prices: DataFrame,
    ledger_report: DataFrame,
    budget_report: DataFrame,
    *,
    ordered: bool = False,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return an issue count and status for each of the four checks, even for empty inputs.

    ``graded_prices`` holds price pairs or pair counts with a ``severity`` column. A missing price
    is an issue, but a one-sided ledger cell is not a break. If ``per`` is given, each input is
    grouped by those columns and counted only for the values it contains.
    """
    severity = F.col("severity")
    is_break = F.col("status").isin(REPORT_STATUSES.broken, REPORT_STATUSES.critical)
    is_material = F.col("materiality") == MATERIAL
    counts = [
        graded_prices.filter("in_vendor")
        .groupBy(*per)
        .agg(
            count_pairs(severity != OK).alias(PRICE_ISSUES),
            count_pairs(severity == CRITICAL).alias(CRITICAL_PRICES),
        ),
        ledger_report.groupBy(*per).agg(F.count_if(is_break).alias(GL_BREAKS)),
        budget_report.groupBy(*per).agg(
            F.count_if(is_material).alias(MATERIAL_VARIANCES)
        ),
    ]
    checks = union_by_name(
        df.unpivot(list(per), None, "check_name", "n_issues") for df in counts
    )
    checks_with_status = checks.withColumn("status", check_status())
    return sort_if(ordered, checks_with_status, label_rank(F.col("check_name"), CHECKS))


def check_status() -> Column:
    """Return the dashboard status for the count in ``n_issues``."""
    return F.when(F.col("n_issues") > 0, NEEDS_REVIEW).otherwise(CLEAN)


def compute_run_totals(checks: DataFrame) -> DataFrame:
    """Summarize the dashboard as one row with a count per control, for job logs and alerts."""

    def sum_issues(check_name: str) -> Column:
        return F.sum(F.when(F.col("check_name") == check_name, F.col("n_issues")))

    return checks.agg(
        sum_issues(PRICE_ISSUES).alias("pricing_issues"),
        sum_issues(GL_BREAKS).alias("gl_breaks"),
        sum_issues(MATERIAL_VARIANCES).alias("budget_material"),
    )


def tag_highlights(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``<column>_highlight`` column with the display colour for each of ``columns``."""
    colours = [highlight(F.col(name)).alias(f"{name}_highlight") for name in columns]
    return report.select("*", *colours)


def count_highlights(
    report: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count rows per value in each of ``columns``, along with the value's highlight colour.

    ``weight`` names a column holding the number of report rows that each row represents.
    """
    tags = {
        name: F.struct(
            *alias_columns(value=F.col(name), highlight=F.col(f"{name}_highlight"))
        )
        for name in columns
    }
    n_rows = F.sum(weight) if weight else F.count("*")
    return (
        tag_highlights(report, columns)
        .select("*", F.explode(build_map(tags)).alias("column_name", "tag"))
        .groupBy("column_name", "tag.value", "tag.highlight")
        .agg(n_rows.alias("n_rows"))
    )


def exception_queue(
    price_detail: DataFrame, ledger_report: DataFrame, budget_report: DataFrame
) -> DataFrame:
    """Union flagged prices, unreconciled ledger cells and material budget lines into one queue."""

    def to_queue_schema(
        df: DataFrame, area: str, difference: Column, **column_mapping: str
    ) -> DataFrame:
        return df.select(
            *alias_columns(
                area=F.lit(area), difference=difference.cast("decimal(26,4)")
            ),
            *[
                F.col(source).cast("string").alias(name)
                for name, source in column_mapping.items()
            ],
        )

    price_exceptions = to_queue_schema(
        price_detail.filter(F.col("severity") != OK),
        "PRICE",
        price_gap(),
        period="price_date",
        subject="security_id",
        finding="severity",
    )
    ledger_exceptions = to_queue_schema(
        ledger_report.filter(F.col("status") != REPORT_STATUSES.reconciled),
        "LEDGER",
        F.col("break_amount"),
        period="recon_date",
        subject="account_id",
        finding="status",
    )
    budget_exceptions = to_queue_schema(
        budget_report.filter(F.col("materiality") == MATERIAL),
        "BUDGET",
        F.col("variance"),
        period="month",
        subject="department",
        detail="category",
        finding="materiality",
    )
    return union_by_name(
        [price_exceptions, ledger_exceptions, budget_exceptions]
    ).select("area", "period", "subject", "detail", "finding", "difference")


def build_daily_control_scorecard(
    price_summary: DataFrame, break_summary: DataFrame
) -> DataFrame:
    """Combine daily price issue and ledger break counts, with rolling seven-day totals."""
    price_counts = price_summary.select(
        *alias_columns(
            control_date=F.col("price_date"), prices_checked=F.col("total_securities")
        ),
        (F.col("missing_prices") + F.col("price_discrepancies")).alias("price_issues"),
    )
    ledger_counts = break_summary.withColumnsRenamed(
        {"recon_date": "control_date", "total_accounts": "cells_checked"}
    )
    count_columns = ("prices_checked", "price_issues", "cells_checked", "breaks")
    # An unpartitioned window is safe here because its input has only one row per date.
    seven_day_window = Window.orderBy(F.unix_date("control_date")).rangeBetween(-6, 0)
    return (
        union_by_name([price_counts, ledger_counts])
        .filter(all_not_null("control_date"))
        .groupBy("control_date")
        .agg(
            *[or_zero(F.sum(name)).alias(name) for name in count_columns],
            or_zero(sum_totals("total_break_amount")).alias("break_amount"),
        )
        .withColumns(
            {
                f"{name}_7d": F.sum(name).over(seven_day_window)
                for name in ("price_issues", "breaks")
            }
        )
    )
