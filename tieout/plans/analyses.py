"""Price, ledger and budget analyses. Each reads stored tables and publishes five sorted datasets."""

from datetime import date

from tieout.functions.periods import MonthOrder
from tieout.limits import BudgetLimits, LedgerLimits, PriceLimits
from tieout.operators import budget, ledger, price_checks
from tieout.operators.price_pairs import join_price_feeds
from tieout.plans.loading import read_stored_table, read_stored_tables
from tieout.plans.publishing import publish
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


def run_price_qa(
    table_store: Store,
    result_store: Store,
    limits: PriceLimits = PriceLimits(),
    file_format: str = "parquet",
) -> None:
    """Publish price coverage, missing prices, exceptions, the daily summary and large moves."""
    vendor, internal, master = read_stored_tables(
        table_store, VENDOR, INTERNAL, SECURITIES_MASTER
    )
    with persisted(join_price_feeds(vendor, internal).drop("source")) as pairs:
        datasets = {
            "price_coverage": price_checks.price_coverage(pairs, ordered=True),
            "missing_prices": price_checks.missing_prices(pairs, master, ordered=True),
            "price_exceptions": price_checks.price_exceptions(
                pairs, master, limits, ordered=True
            ),
            "price_daily_summary": price_checks.price_daily_summary(
                pairs, limits, ordered=True
            ),
            "price_moves": price_checks.price_moves(
                vendor, master, limits, ordered=True
            ),
        }
        publish(result_store, datasets, file_format)


def run_ledger_recon(
    table_store: Store,
    result_store: Store,
    as_of: date,
    limits: LedgerLimits = LedgerLimits(),
    file_format: str = "parquet",
) -> None:
    """Publish daily transaction and GL totals, breaks, the break summary and aging at ``as_of``.

    Each table is read and aggregated only once.
    """
    transactions, gl_entries = read_stored_tables(table_store, TRANSACTIONS, GL_ENTRIES)
    with (
        persisted(ledger.txn_daily_totals(transactions)) as txn_totals,
        persisted(ledger.gl_daily_totals(gl_entries)) as gl_totals,
        persisted(ledger.build_cells_from_totals(txn_totals, gl_totals)) as cells,
    ):
        datasets = {
            "txn_daily_totals": txn_totals.orderBy("txn_date", "account_id"),
            "gl_daily_totals": gl_totals.orderBy("entry_date", "account_id"),
            "ledger_recon": ledger.ledger_recon(cells, limits, ordered=True),
            "break_summary": ledger.break_summary(cells, limits, ordered=True),
            "break_aging": ledger.break_aging(cells, as_of, limits, ordered=True),
        }
        publish(result_store, datasets, file_format)


def run_budget_analysis(
    table_store: Store,
    result_store: Store,
    month_order: MonthOrder = MonthOrder.LABEL,
    limits: BudgetLimits = BudgetLimits(),
    file_format: str = "parquet",
) -> None:
    """Publish the variance by line, department and category, cumulative spend and the trend.

    When months are sorted by label, the two order-dependent datasets get a ``_label_order``
    suffix so that they are not mistaken for calendar year-to-date figures.
    """
    budget_lines = read_stored_table(table_store, BUDGET)
    suffix = "_label_order" if MonthOrder(month_order) is MonthOrder.LABEL else ""
    datasets = {
        "budget_variance": budget.budget_variance(budget_lines, limits, ordered=True),
        "department_variance": budget.department_variance(
            budget_lines, month_order, ordered=True
        ),
        f"budget_ytd{suffix}": budget.budget_ytd(
            budget_lines, month_order, ordered=True
        ),
        "category_variance": budget.category_variance(
            budget_lines, limits, ordered=True
        ),
        f"variance_trend{suffix}": budget.variance_trend(
            budget_lines, month_order, ordered=True
        ),
    }
    publish(result_store, datasets, file_format)
