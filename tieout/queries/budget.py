"""Budget variance queries that compare actual spend with budget."""

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.periods import MonthOrder
from tieout.limits import Limits
from tieout.operators import budget, budget_outlook
from tieout.schemas import BUDGET, VARIANCE_LIMITS
from tieout.sources.parquet import read_table, read_tables


def budget_variance(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return each budget line's variance, direction and materiality."""
    return budget.budget_variance(read_table(spark, data_dir, BUDGET), limits.budget)


def budget_report(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return each budget line's variance using the end-of-day report's short labels."""
    return budget.budget_report(read_table(spark, data_dir, BUDGET), limits.budget)


def department_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's monthly variance, with counts of lines over and under budget."""
    return budget.department_variance(read_table(spark, data_dir, BUDGET))


def category_variance(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Aggregate variance by spend category across all months and departments."""
    return budget.category_variance(read_table(spark, data_dir, BUDGET), limits.budget)


def budget_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's year-to-date spend against budget for each calendar year."""
    return budget.budget_ytd(read_table(spark, data_dir, BUDGET), MonthOrder.CALENDAR)


def budget_ytd_label_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative spend with months sorted as text, to match reports using that order."""
    return budget.budget_ytd(read_table(spark, data_dir, BUDGET), MonthOrder.LABEL)


def variance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month trend in budget variance."""
    return budget.variance_trend(
        read_table(spark, data_dir, BUDGET), MonthOrder.CALENDAR
    )


def variance_trend_label_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance trend with months sorted as text, to match reports using that order."""
    return budget.variance_trend(read_table(spark, data_dir, BUDGET), MonthOrder.LABEL)


def budget_custom_limits(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return budget lines that exceed their category's user-defined variance limits."""
    input_dfs = read_tables(spark, data_dir, BUDGET, VARIANCE_LIMITS)
    return budget.budget_custom_limits(*input_dfs, limits.budget)


def budget_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an annual rollup by department and category, with prior-year actuals."""
    return budget_outlook.compute_budget_subtotals(read_table(spark, data_dir, BUDGET))


def budget_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project whether each department will exceed its annual budget at its current run rate."""
    return budget_outlook.budget_pace(read_table(spark, data_dir, BUDGET))


def top_overspenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten departments by overspend for each month."""
    return budget_outlook.top_overspenders(read_table(spark, data_dir, BUDGET))
