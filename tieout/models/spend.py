"""Forecast spend as the budget multiplied by fitted seasonal, department and category effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero, sum_amounts
from tieout.functions.frames import all_not_null
from tieout.operators.budget import LINE_KEY, filter_valid_months
from tieout.sources.scratch import materialize

# Effects are fitted in this order, each on the residuals of the previous ones.
EFFECT_GROUPINGS = (("category", "season"), ("department",), ("department", "category"))

# Pseudo-count of zero-error lines, which shrinks effects with little history towards zero.
_PRIOR_LINES = 2
# Clip each line's relative error to this bound so that one-off bookings do not skew the fit.
_MAX_ERROR = 0.25


def _prepare_budget_lines(budget: DataFrame) -> DataFrame:
    fully_reported = F.count("actual_amount") == F.count("*")
    lines = (
        budget.filter(
            all_not_null("department", "category") & (F.col("budget_amount") > 0)
        )
        .groupBy(*LINE_KEY)
        .agg(
            sum_amounts("budget_amount").alias("budget"),
            F.when(fully_reported, sum_amounts("actual_amount")).alias("actual"),
        )
    )
    return filter_valid_months(lines).withColumn("season", F.month("month_start"))


def _clipped_relative_error() -> Column:
    error = F.col("actual") / F.col("forecast") - 1
    return F.greatest(F.least(error, F.lit(_MAX_ERROR)), F.lit(-_MAX_ERROR))


def spend_forecast(budget: DataFrame, from_year: int) -> DataFrame:
    """Forecast every budget line from ``from_year`` onwards, using the actuals of earlier years.

    A line is one month, department and category. Lines with no history fall back to their budget.
    """
    lines = materialize(_prepare_budget_lines(budget)).withColumn(
        "forecast", F.col("budget").cast("double")
    )
    is_history = (F.col("budget_year") < from_year) & all_not_null("actual")
    effect = (F.sum(_clipped_relative_error()) / (F.count("*") + _PRIOR_LINES)).alias(
        "habit"
    )
    for keys in EFFECT_GROUPINGS:
        effects = materialize(lines.filter(is_history).groupBy(*keys).agg(effect))
        lines = (
            lines.join(effects, list(keys), "left")
            .withColumn("forecast", F.col("forecast") * (1 + or_zero("habit")))
            .drop("habit")
        )
    return lines.filter(F.col("budget_year") >= from_year).select(
        *LINE_KEY, "budget", "actual", "forecast"
    )
