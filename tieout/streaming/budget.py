"""Streaming budget variance. Supports out-of-order and arbitrarily late budget lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.amounts import sum_amounts
from tieout.functions.frames import all_not_null
from tieout.limits import BudgetLimits
from tieout.operators.budget import materiality
from tieout.schemas import MONEY_TOTAL
from tieout.sources.store import Store, Upsert
from tieout.streaming.sinks import start_table_sink

BUDGET_MONITOR = "budget_monitor"


def start_budget_monitor(
    budget: DataFrame,
    store: Store,
    limits: BudgetLimits = BudgetLimits(),
    interval: str | None = None,
) -> StreamingQuery:
    """Continuously upsert monthly variance and materiality per department into ``budget_monitor``.

    Lines missing either amount are excluded, so unreported spend is not counted as a saving.
    """
    key = ("month", "department")
    total_budget = F.col("total_budget")
    variance = F.col("variance")
    materiality_level = materiality(
        variance, total_budget, limits.notable_pct, limits.material_pct
    )
    totals_df = (
        budget.filter(all_not_null(*key, "budget_amount", "actual_amount"))
        .groupBy(*key)
        .agg(
            F.count("*").alias("n_lines"),
            sum_amounts("budget_amount").alias("total_budget"),
            sum_amounts("actual_amount").alias("total_actual"),
        )
        .withColumn(
            "variance", (F.col("total_actual") - total_budget).cast(MONEY_TOTAL)
        )
        .withColumn("materiality", materiality_level)
    )
    return start_table_sink(
        totals_df,
        store,
        BUDGET_MONITOR,
        lambda batch_df: Upsert(batch_df, key),
        interval,
    )
