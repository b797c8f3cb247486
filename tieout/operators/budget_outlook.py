"""Budget management reports: annual statement, spending pace and top overspenders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero, rounded_quotient, sum_amounts, sum_totals
from tieout.functions.frames import alias_columns, all_not_null
from tieout.operators.budget import LINE_KEY, filter_valid_months, line_variance
from tieout.schemas import MONEY_TOTAL


def compute_budget_subtotals(budget: DataFrame) -> DataFrame:
    """Roll up budget and spend by year, department and category, with prior-year actuals."""
    group_cols = ["budget_year", "department", "category"]
    level = F.lit(["CATEGORY", "DEPARTMENT", "YEAR"])[F.bit_count(F.grouping_id())]
    prior_year_window = (
        Window.partitionBy("level", "department", "category")
        .orderBy("budget_year")
        .rangeBetween(-1, -1)
    )
    total_budget = F.col("total_budget")
    total_actual = F.col("total_actual")
    return (
        filter_valid_months(budget)
        .groupBy(group_cols)
        .agg(
            *alias_columns(
                total_budget=F.sum("budget_amount"), total_actual=F.sum("actual_amount")
            )
        )
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            level.alias("level"),
            or_zero(sum_totals(total_budget)).alias("total_budget"),
            or_zero(sum_totals(total_actual)).alias("total_actual"),
        )
        .select(
            "level",
            *group_cols,
            total_budget,
            total_actual,
            (total_actual - total_budget).cast(MONEY_TOTAL).alias("variance"),
            F.max(total_actual).over(prior_year_window).alias("prior_year_actual"),
        )
    )


def budget_pace(budget: DataFrame) -> DataFrame:
    """Project each department's annual spend against budget and find the month the budget ran out.

    The projection extrapolates the average spend of the reported months to all planned months.
    """
    department_year_key = ["budget_year", "department"]
    year_window = Window.partitionBy(department_year_key)
    is_exhausted = F.sum("spent").over(year_window.orderBy("month_start")) > F.sum(
        "planned"
    ).over(year_window)
    projected_spend = rounded_quotient(
        F.col("spent") * F.col("months_planned").cast("decimal(2,0)"),
        F.col("months_reported"),
        2,
    )
    return (
        filter_valid_months(budget)
        .groupBy(*department_year_key, "month_start")
        .agg(
            or_zero(sum_amounts("budget_amount")).alias("planned"),
            or_zero(sum_amounts("actual_amount")).alias("spent"),
            (F.count("actual_amount") > 0).alias("reported"),
        )
        .withColumn("exhausted_month", F.when(is_exhausted, F.month("month_start")))
        .groupBy(department_year_key)
        .agg(
            *alias_columns(
                year_budget=sum_totals("planned"), spent=sum_totals("spent")
            ),
            F.count("*").cast("int").alias("months_planned"),
            F.count_if("reported").cast("int").alias("months_reported"),
            F.min("exhausted_month").alias("first_exhausted"),
        )
        .withColumn("projected_spend", projected_spend.cast("decimal(26,2)"))
        .withColumn(
            "over_pace",
            (F.col("projected_spend") > F.col("year_budget")).eqNullSafe(True),
        )
        .withColumn("exhausted_month", F.col("first_exhausted"))
        .drop("first_exhausted")
    )


def top_overspenders(budget: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` overspending departments per month, each with its most overspent category.

    Spark applies the top-N limit within each task before shuffling for the ranking window.
    """
    overspend = F.col("overspend")
    rank_window = Window.partitionBy("month").orderBy(overspend.desc(), "department")
    return (
        budget.filter(all_not_null(*LINE_KEY, "budget_amount", "actual_amount"))
        .groupBy(*LINE_KEY)
        .agg(sum_amounts(line_variance()).alias("variance"))
        .groupBy("month", "department")
        .agg(
            sum_totals("variance").alias("overspend"),
            F.min_by("category", F.struct(-F.col("variance"), "category")).alias(
                "top_category"
            ),
            F.max("variance").alias("top_category_overspend"),
        )
        .filter(overspend > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .select(
            "month",
            "place",
            "department",
            overspend,
            "top_category",
            "top_category_overspend",
        )
    )
