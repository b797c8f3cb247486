"""Scheduled end-of-day job: load the six CSV inputs and publish the five report datasets."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.frames import alias_columns, union_by_name
from tieout.limits import Limits
from tieout.operators.budget import budget_report
from tieout.operators.ledger import build_ledger_cells, ledger_report
from tieout.operators.price_checks import (
    price_detail,
    build_price_report_summary,
    with_severity,
)
from tieout.operators.price_pairs import join_price_feeds
from tieout.operators.reporting import (
    build_dashboard,
    exception_queue,
    compute_run_totals,
    tag_highlights,
)
from tieout.plans.loading import refresh_tables, read_stored_tables
from tieout.plans.publishing import publish_in_place
from tieout.scaling.actions import persisted
from tieout.schemas import (
    BUDGET,
    INTERNAL,
    SECURITIES_MASTER,
    GL_ENTRIES,
    TRANSACTIONS,
    VENDOR,
)
from tieout.sources.csv_files import CsvFolder
from tieout.sources.store import Overwrite, Store

log = logging.getLogger(__name__)

# The five report datasets and their flag columns.
PRICING_SUMMARY = "Pricing Summary"
PRICING_DETAIL = "Pricing Detail"
GL_RECONCILIATION = "GL Reconciliation"
BUDGET_VARIANCE = "Budget Variance"
DASHBOARD = "Dashboard"
FLAG_COLUMNS = {
    PRICING_DETAIL: ["severity"],
    GL_RECONCILIATION: ["status"],
    BUDGET_VARIANCE: ["type", "materiality"],
}
EXCEPTION_QUEUE = "exception_queue"


@dataclass(frozen=True)
class ReportSettings(Limits):
    """Thresholds and output format for the report.

    For backward compatibility, price severity is based on the signed difference by default, so
    only overpricing is flagged. Set ``signed=False`` to flag underpricing as well.
    """

    signed: bool = True
    file_format: str = "parquet"


class EndOfDayResult(NamedTuple):
    """The outputs of a run: the table store, the report store and issue counts per control."""

    tables: Store
    report: Store
    totals: dict[str, int]


def run_end_of_day(
    inputs: CsvFolder, output_dir: str, settings: ReportSettings = ReportSettings()
) -> EndOfDayResult:
    """Load the inputs into ``output_dir/tables`` and publish the report in ``output_dir/report``.

    All six headers are validated before anything is written. The tables and the report are each
    replaced atomically, so readers never see partial output after an interrupted run.
    """
    table_store = Store(inputs.spark, f"{output_dir}/tables")
    refresh_tables(inputs.read_all(), table_store)
    report_store = write_report(table_store, f"{output_dir}/report", settings)
    totals = compute_run_totals(report_store.read(DASHBOARD)).first().asDict()
    log.info("published the report in %s: %s", report_store.root, totals)
    return EndOfDayResult(table_store, report_store, totals)


def write_report(
    table_store: Store, report_dir: str, settings: ReportSettings = ReportSettings()
) -> Store:
    """Publish each report dataset to ``report_dir/<name>``, sorted and with highlight colours."""
    master, budget = read_stored_tables(table_store, SECURITIES_MASTER, BUDGET)
    pairs = (
        join_price_feeds(*read_stored_tables(table_store, VENDOR, INTERNAL))
        .filter("in_vendor")
        .drop("source")
    )
    cells = build_ledger_cells(
        *read_stored_tables(table_store, TRANSACTIONS, GL_ENTRIES)
    )
    with persisted(pairs), persisted(cells):
        datasets = {
            PRICING_SUMMARY: build_price_report_summary(
                pairs, settings.prices, ordered=True
            ),
            PRICING_DETAIL: price_detail(
                pairs, master, settings.prices, signed=settings.signed, ordered=True
            ),
            GL_RECONCILIATION: ledger_report(cells, settings.ledger, ordered=True),
            BUDGET_VARIANCE: budget_report(budget, settings.budget, ordered=True),
            DASHBOARD: build_dashboard(
                with_severity(pairs, settings.prices, signed=settings.signed),
                ledger_report(cells, settings.ledger),
                budget_report(budget, settings.budget),
                ordered=True,
            ),
        }
        highlighted = {
            name: tag_highlights(datasets[name], FLAG_COLUMNS.get(name, []))
            for name in datasets
        }
        return publish_in_place(
            table_store.spark, report_dir, highlighted, settings.file_format
        )


def write_exception_queue(
    table_store: Store,
    result_store: Store,
    settings: ReportSettings = ReportSettings(signed=False),
) -> None:
    """Publish all flagged report rows as a single exception queue, partitioned by area."""
    master, budget = read_stored_tables(table_store, SECURITIES_MASTER, BUDGET)
    pairs = join_price_feeds(*read_stored_tables(table_store, VENDOR, INTERNAL))
    cells = build_ledger_cells(
        *read_stored_tables(table_store, TRANSACTIONS, GL_ENTRIES)
    )
    queue = exception_queue(
        price_detail(pairs, master, settings.prices, signed=settings.signed),
        ledger_report(cells, settings.ledger),
        budget_report(budget, settings.budget),
    )
    result_store.commit(
        {EXCEPTION_QUEUE: Overwrite(queue, settings.file_format, partition_by=["area"])}
    )


def summarize_report(report_store: Store) -> DataFrame:
    """Count published rows per dataset and label; for the dashboard, sum the issues per check."""
    one_per_row = F.lit(1).cast("long")
    count_specs = {
        PRICING_SUMMARY: (F.lit(None).cast("string"), one_per_row),
        PRICING_DETAIL: (F.col("severity"), one_per_row),
        GL_RECONCILIATION: (F.col("status"), one_per_row),
        BUDGET_VARIANCE: (F.col("materiality"), one_per_row),
        DASHBOARD: (F.col("check_name"), F.col("n_issues")),
    }
    labelled = union_by_name(
        report_store.read(name).select(
            *alias_columns(dataset=F.lit(name), label=label, n=n)
        )
        for name, (label, n) in count_specs.items()
    )
    return labelled.groupBy("dataset", "label").agg(F.sum("n").alias("n"))
