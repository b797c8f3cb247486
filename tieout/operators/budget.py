"""Budget-versus-actual variance by line, department, category and month.

Every line is an expense, so a positive variance is an overspend. String keys are not normalised.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import (
    decimal_lit,
    exceeds_percent,
    percent_of,
    rounded_quotient,
    sum_amounts,
)
from tieout.functions.frames import alias_columns, sort_if
from tieout.functions.grading import first_match
from tieout.functions.periods import MonthOrder, month_sort_key, month_start
from tieout.limits import BudgetLimits
from tieout.schemas import MONEY_TOTAL, PERCENT_LIMIT

# Labels for the end-of-day report, the full analysis, the variance direction and the trend.
MATERIAL = "MATERIAL"
NOTABLE = "NOTABLE"
OK = "OK"
ANALYSIS_GRADES = ("MATERIAL — EXPLAIN", "NOTABLE", "Within tolerance")
FAVORABLE = "Favorable"
UNFAVORABLE = "Unfavorable"
IMPROVING = "Improving"
WORSENING = "Worsening"
STABLE = "Stable"

LINE_KEY = ("month", "department", "category")
_VARIANCE_PERCENT_TYPE = "decimal(28,1)"


def line_variance() -> Column:
    """Return a line's actual minus its budget, or null if either is null."""
    return F.col("actual_amount") - F.col("budget_amount")


def materiality(
    variance: Column,
    budget: Column,
    notable_pct: Column | Decimal,
    material_pct: Column | Decimal,
    labels: Sequence[str] = (MATERIAL, NOTABLE, OK),
) -> Column:
    """Grade the unrounded absolute variance by materiality. A zero budget is never flagged."""
    material_label, notable_label, ok_label = labels
    return first_match(
        [
            (exceeds_percent(variance, budget, material_pct), material_label),
            (exceeds_percent(variance, budget, notable_pct), notable_label),
        ],
        ok_label,
    )


def _line_variance_percent() -> Column:
    return percent_of(line_variance(), F.col("budget_amount"), 1).cast(
        _VARIANCE_PERCENT_TYPE
    )


def _grade_lines(
    budget: DataFrame,
    limits: BudgetLimits,
    labels: Sequence[str],
    ordered: bool,
    keep: Sequence[str] = (),
) -> DataFrame:
    budget_amount = F.col("budget_amount")
    grade = materiality(
        line_variance(), budget_amount, limits.notable_pct, limits.material_pct, labels
    )
    lines = budget.select(
        *LINE_KEY,
        *alias_columns(budget=budget_amount, actual=F.col("actual_amount")),
        *alias_columns(variance=line_variance(), variance_pct=_line_variance_percent()),
        F.when(line_variance() <= 0, FAVORABLE).otherwise(UNFAVORABLE).alias("type"),
        grade.alias("materiality"),
        *keep,
    )
    return sort_if(ordered, lines, F.abs("variance").desc(), *LINE_KEY)


def budget_report(
    budget: DataFrame,
    limits: BudgetLimits = BudgetLimits(),
    *,
    ordered: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each line's variance, direction and materiality, using the end-of-day report labels.

    ``keep`` lists additional columns of ``budget`` to pass through.
    """
    return _grade_lines(budget, limits, (MATERIAL, NOTABLE, OK), ordered, keep)


def budget_variance(
    budget: DataFrame, limits: BudgetLimits = BudgetLimits(), *, ordered: bool = False
) -> DataFrame:
    """Return each line's variance and direction, and whether it needs an explanation."""
    return _grade_lines(budget, limits, ANALYSIS_GRADES, ordered).withColumnsRenamed(
        {"variance": "variance_amount", "type": "variance_type"}
    )


def budget_custom_limits(
    budget: DataFrame,
    category_limits: DataFrame,
    defaults: BudgetLimits = BudgetLimits(),
) -> DataFrame:
    """Return lines that exceed their category's user-defined limits, falling back to ``defaults``."""
    effective_limits = {
        name: F.coalesce(name, decimal_lit(getattr(defaults, name))).cast(PERCENT_LIMIT)
        for name in ("notable_pct", "material_pct")
    }
    grade = materiality(line_variance(), F.col("budget_amount"), **effective_limits)
    return (
        budget.join(category_limits, "category", "left")
        .select(
            *LINE_KEY,
            *alias_columns(
                variance=line_variance(), variance_pct=_line_variance_percent()
            ),
            *alias_columns(**effective_limits, materiality=grade),
        )
        .filter(F.col("materiality") != OK)
    )


def _variance_totals(
    budget: DataFrame, group_cols: Sequence[str], **counts: Column
) -> DataFrame:
    """Aggregate totals per group. The variance only includes lines with both amounts."""
    totals = {
        "total_budget": sum_amounts("budget_amount"),
        "total_actual": sum_amounts("actual_amount"),
        "total_variance": sum_amounts(line_variance()),
    }
    variance_pct = rounded_quotient(
        F.col("total_variance") * 100, F.col("total_budget"), 1
    )
    return (
        budget.groupBy(*group_cols)
        .agg(*alias_columns(**totals, **counts))
        .select(
            *group_cols,
            *totals,
            variance_pct.cast(_VARIANCE_PERCENT_TYPE).alias("variance_pct"),
            *counts,
        )
    )


def department_variance(
    budget: DataFrame,
    month_order: MonthOrder = MonthOrder.CALENDAR,
    *,
    ordered: bool = False,
) -> DataFrame:
    """Return each department's monthly totals and its counts of lines over and within budget.

    Month labels are not validated; ``month_order`` only affects the sort order.
    """
    totals = _variance_totals(
        budget,
        ["month", "department"],
        categories_over_budget=F.count_if(line_variance() > 0),
        categories_under_budget=F.count_if(line_variance() <= 0),
    )
    sort_key = month_sort_key(F.col("month"), month_order)
    return sort_if(
        ordered, totals, sort_key, "month", F.desc("total_variance"), "department"
    )


def category_variance(
    budget: DataFrame, limits: BudgetLimits = BudgetLimits(), *, ordered: bool = False
) -> DataFrame:
    """Return each category's totals, distinct department count and number of overrun lines."""
    is_overrun = line_variance() * 100 > F.col("budget_amount") * decimal_lit(
        limits.overrun_pct
    )
    totals = _variance_totals(
        budget,
        ["category"],
        departments_affected=F.count_distinct("department"),
        instances_over_10pct=F.count_if(is_overrun),
    )
    return sort_if(ordered, totals, F.abs("total_variance").desc(), "category")


def filter_valid_months(df: DataFrame) -> DataFrame:
    """Keep rows with a valid month label, adding ``month_start`` and ``budget_year``."""
    return (
        df.withColumn("month_start", month_start(F.col("month")))
        .filter(F.col("month_start").isNotNull())
        .withColumn("budget_year", F.year("month_start"))
    )


def _add_month_order(df: DataFrame, month_order: MonthOrder) -> DataFrame:
    """Add the month sort key (``position``) and the partition key for running totals (``cycle``)."""
    if MonthOrder(month_order) is MonthOrder.LABEL:
        return df.withColumns({"position": F.col("month"), "cycle": F.lit(0)})
    return filter_valid_months(df).withColumnsRenamed(
        {"month_start": "position", "budget_year": "cycle"}
    )


def budget_ytd(
    budget: DataFrame,
    month_order: MonthOrder = MonthOrder.CALENDAR,
    *,
    ordered: bool = False,
) -> DataFrame:
    """Return each department's cumulative budget and spend by month.

    Running totals reset every year in calendar order and never reset in label order.
    """
    monthly = budget.groupBy("month", "department").agg(
        sum_amounts("budget_amount").alias("monthly_budget"),
        sum_amounts("actual_amount").alias("monthly_actual"),
    )
    ytd_window = Window.partitionBy("department", "cycle").orderBy("position")
    running_totals = {
        f"ytd_{measure}": F.sum(f"monthly_{measure}").over(ytd_window).cast(MONEY_TOTAL)
        for measure in ("budget", "actual")
    }
    cumulative = (
        _add_month_order(monthly, month_order)
        .withColumns(running_totals)
        .withColumn(
            "ytd_variance",
            (F.col("ytd_actual") - F.col("ytd_budget")).cast(MONEY_TOTAL),
        )
    )
    return sort_if(ordered, cumulative, "department", "position").drop(
        "position", "cycle"
    )


def variance_trend(
    budget: DataFrame,
    month_order: MonthOrder = MonthOrder.CALENDAR,
    *,
    ordered: bool = False,
) -> DataFrame:
    """Return monthly totals with the month-over-month change in variance and its direction."""
    monthly = _variance_totals(budget, ["month"])
    variance = F.col("variance")
    change = F.col("variance_change_vs_prior_month")
    # An unpartitioned window is safe here because there is only one row per month.
    previous_variance = F.lag(variance).over(Window.orderBy("position"))
    direction = first_match([(change < 0, IMPROVING), (change > 0, WORSENING)], STABLE)
    trend = (
        _add_month_order(monthly, month_order)
        .withColumnRenamed("total_variance", "variance")
        .withColumn(
            "variance_change_vs_prior_month",
            (variance - previous_variance).cast(MONEY_TOTAL),
        )
        .withColumn("trend", direction)
    )
    return sort_if(ordered, trend, "position").drop("position", "cycle")
