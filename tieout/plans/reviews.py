"""Jobs that produce the control team's review report and the cleared and open ledger items."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.frames import join_null_safe, all_not_null
from tieout.limits import LedgerLimits, Limits
from tieout.operators.budget import budget_custom_limits
from tieout.operators.ledger import compute_account_balances, build_ledger_cells
from tieout.operators.ledger_items import ITEM_COLUMNS, build_ledger_items
from tieout.operators.matching import MATCHED, match_items
from tieout.operators.open_items import clear_items
from tieout.operators.price_checks import price_exceptions
from tieout.operators.price_pairs import join_price_feeds
from tieout.plans.loading import read_stored_tables
from tieout.plans.publishing import publish, publish_in_place
from tieout.scaling.actions import persisted
from tieout.schemas import (
    BUDGET,
    INTERNAL,
    SECURITIES_MASTER,
    GL_ENTRIES,
    TRANSACTIONS,
    VENDOR,
)
from tieout.sources.store import Store

SUMMARY = "Summary"
PRICING = "Pricing"
RECONCILIATION = "Reconciliation"
VARIANCE = "Variance"
CLEARED_ITEMS = "cleared_items"
OPEN_ITEMS = "open_items"
YELLOW = "FFFF00"


def run_review_report(
    input_store: Store,
    report_dir: str,
    category_limits_df: DataFrame,
    limits: Limits = Limits(),
    file_format: str = "parquet",
) -> Store:
    """Overwrite the four report datasets, each in ``report_dir/current/<name>``.

    ``Summary`` has each account's balances and unmatched item count, ``Pricing`` the price
    exceptions, ``Reconciliation`` all items side by side, and ``Variance`` the budget lines
    that exceed their category's limits. Flagged rows have a yellow ``highlight``.
    """
    vendor_df, internal_df, master_df, budget_df = read_stored_tables(
        input_store, VENDOR, INTERNAL, SECURITIES_MASTER, BUDGET
    )
    ledger_dfs = read_stored_tables(input_store, TRANSACTIONS, GL_ENTRIES)
    is_unmatched = F.col("status") != MATCHED

    def add_highlight(df: DataFrame, is_flagged: Column = F.lit(True)) -> DataFrame:
        return df.withColumn("highlight", F.when(is_flagged, YELLOW))

    with persisted(match_items(build_ledger_items(*ledger_dfs))) as items_df:
        flagged_counts_df = items_df.groupBy("account_id").agg(
            F.count_if(is_unmatched).alias("flagged_items")
        )
        balances_df = compute_account_balances(
            build_ledger_cells(*ledger_dfs), limits.ledger
        )
        summary_df = join_null_safe(
            balances_df, flagged_counts_df, ["account_id"], "left"
        )
        datasets = {
            SUMMARY: add_highlight(summary_df, F.col("flagged_items") > 0),
            PRICING: add_highlight(
                price_exceptions(
                    join_price_feeds(vendor_df, internal_df), master_df, limits.prices
                )
            ),
            RECONCILIATION: add_highlight(items_df, is_unmatched),
            VARIANCE: add_highlight(
                budget_custom_limits(budget_df, category_limits_df, limits.budget)
            ),
        }
        return publish_in_place(
            input_store.spark, f"{report_dir}/current", datasets, file_format
        )


def run_item_clearing(
    input_store: Store,
    output_store: Store,
    as_of: date,
    limits: LedgerLimits = LedgerLimits(),
    file_format: str = "parquet",
) -> None:
    """Publish ``cleared_items`` with clearing details and ``open_items`` aged to ``as_of``."""
    items_df = build_ledger_items(
        *read_stored_tables(input_store, TRANSACTIONS, GL_ENTRIES)
    )
    outcomes_df = clear_items(items_df, as_of, limits)
    is_open = all_not_null("aging_status")
    datasets = {
        CLEARED_ITEMS: outcomes_df.filter(~is_open).drop("aging_status"),
        OPEN_ITEMS: outcomes_df.filter(is_open).select(
            *ITEM_COLUMNS, "rule", "aging_status"
        ),
    }
    publish(output_store, datasets, file_format)
