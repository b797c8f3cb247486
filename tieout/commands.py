"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
from argparse import Namespace
from dataclasses import fields
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tieout.limits import BudgetLimits, LedgerLimits, Limits, PriceLimits
from tieout.operators.quality import compute_control_totals
from tieout.plans import (
    analyses,
    cleaning,
    incremental_recon,
    loading,
    merges,
    reviews,
    screening,
)
from tieout.plans import catch_up as catching_up
from tieout.plans import end_of_day as daily
from tieout.queries.catalog import get_all_queries
from tieout.schemas import (
    BUDGET,
    FEED_FILES,
    INTERNAL,
    GL_ENTRIES,
    TRANSACTIONS,
    VARIANCE_LIMITS,
    VENDOR,
)
from tieout.sources.csv_files import CsvFolder
from tieout.sources.delivery_folders import read_delivery_folder
from tieout.sources.files import qualify_path
from tieout.sources.parquet import read_inputs
from tieout.sources.store import Overwrite, Store
from tieout.streaming import budget, ingest, ledger, prices
from tieout.streaming.feeds import stream_parquet_folder

Kind = TypeVar("Kind", PriceLimits, LedgerLimits, BudgetLimits)

LIMIT_CLASSES = (PriceLimits, LedgerLimits, BudgetLimits)
_QUERY_DATE_PARAMS = ("as_of", "run_time", "cutoff", "from_year")

# Streaming job name -> (start function, source tables, limit classes).
STREAMS = {
    "files": (ingest.start_file_ingest, [FEED_FILES], []),
    "price-alerts": (prices.start_price_alerts, [VENDOR, INTERNAL], [PriceLimits]),
    "latest-moves": (prices.start_latest_moves, [VENDOR], [PriceLimits]),
    "ledger-recon": (
        ledger.start_ledger_recon,
        [TRANSACTIONS, GL_ENTRIES],
        [LedgerLimits],
    ),
    "dedup": (ledger.start_transaction_dedup, [TRANSACTIONS], []),
    "budget-monitor": (budget.start_budget_monitor, [BUDGET], [BudgetLimits]),
}


def _build_limits(args: Namespace, limit_class: type[Kind]) -> Kind:
    return limit_class(
        **{field.name: getattr(args, field.name) for field in fields(limit_class)}
    )


def _build_all_limits(args: Namespace) -> Limits:
    return Limits(*[_build_limits(args, limit_class) for limit_class in LIMIT_CLASSES])


def _build_report_settings(args: Namespace, signed: bool) -> daily.ReportSettings:
    limits = [_build_limits(args, limit_class) for limit_class in LIMIT_CLASSES]
    return daily.ReportSettings(*limits, signed=signed, file_format=args.format)


def _open_csv_inputs(spark: SparkSession, args: Namespace) -> CsvFolder:
    multiline = False if args.single_line else None
    return CsvFolder(spark, args.input, dict(args.file), multiline)


def _open_stores(spark: SparkSession, args: Namespace) -> tuple[Store, Store]:
    return Store(spark, args.store), Store(spark, args.results)


def end_of_day(spark: SparkSession, args: Namespace) -> None:
    """Load the six CSV inputs and publish the five-part report."""
    settings = _build_report_settings(args, signed=not args.flag_low_prices)
    result = daily.run_end_of_day(_open_csv_inputs(spark, args), args.output, settings)
    _print_tables(result.report)
    for name, count in result.totals.items():
        print(f"{name}: {count}")


def setup_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the six CSV inputs with their declared schemas and keys."""
    return loading.setup_tables(_open_csv_inputs(spark, args), Store(spark, args.store))


def load_inferred(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the six CSV inputs using schema inference."""
    return loading.load_inferred(
        _open_csv_inputs(spark, args), Store(spark, args.store)
    )


def refresh_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Overwrite the six stored tables with a copy of the Parquet inputs."""
    store = Store(spark, args.store)
    loading.refresh_tables(read_inputs(spark, args.data), store)
    return compute_control_totals(loading.read_stored_inputs(store))


def price_qa(spark: SparkSession, args: Namespace) -> None:
    """Run the five price checks and publish the results."""
    analyses.run_price_qa(
        *_open_stores(spark, args), _build_limits(args, PriceLimits), args.format
    )


def ledger_recon(spark: SparkSession, args: Namespace) -> None:
    """Run the ledger reconciliation and publish its five result tables."""
    limits = _build_limits(args, LedgerLimits)
    analyses.run_ledger_recon(
        *_open_stores(spark, args), args.as_of, limits, args.format
    )


def budget_analysis(spark: SparkSession, args: Namespace) -> None:
    """Run the five budget analyses and publish the results."""
    limits = _build_limits(args, BudgetLimits)
    analyses.run_budget_analysis(
        *_open_stores(spark, args), args.month_order, limits, args.format
    )


def exception_queue(spark: SparkSession, args: Namespace) -> None:
    """Publish all flagged items as a single exception queue."""
    daily.write_exception_queue(
        *_open_stores(spark, args), _build_report_settings(args, signed=False)
    )


def review_report(spark: SparkSession, args: Namespace) -> None:
    """Publish account balances, price gaps, side-by-side items and variances at fixed paths."""
    category_limits_df = spark.createDataFrame([], VARIANCE_LIMITS.schema)
    if args.category_limits:
        folder, _, file_name = qualify_path(spark, args.category_limits).rpartition("/")
        source = CsvFolder(spark, folder, {VARIANCE_LIMITS.name: file_name})
        category_limits_df = source.read_typed(VARIANCE_LIMITS)
    input_store = Store(spark, args.store)
    limits = _build_all_limits(args)
    report_store = reviews.run_review_report(
        input_store, args.results, category_limits_df, limits, args.format
    )
    _print_tables(report_store)


def clear_items(spark: SparkSession, args: Namespace) -> None:
    """Publish clearing details for every ledger item, and aging for the open items."""
    input_store, results_store = _open_stores(spark, args)
    reviews.run_item_clearing(
        input_store,
        results_store,
        args.as_of,
        _build_limits(args, LedgerLimits),
        args.format,
    )
    _print_tables(results_store)


def clean_folder(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate CSV files, record results in file_verdicts and failure_log, and write cleaned copies."""
    return cleaning.clean_folder(spark, args.deliveries, args.results, args.format)


def catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge deliveries into all six tables and record daily counts in daily_dashboards."""
    files_df = read_delivery_folder(spark, args.deliveries)
    return catching_up.catch_up(
        files_df, Store(spark, args.store), _build_all_limits(args)
    )


def screen_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split the stored transactions and postings into valid and quarantined rows."""
    return screening.screen_ledger(Store(spark, args.store))


def load_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load delivered files into typed staging tables and quarantine invalid rows."""
    files_df = read_delivery_folder(spark, args.deliveries)
    return screening.load_deliveries(files_df, Store(spark, args.staging))


def watch_deliveries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate only files added since the last run, or run continuously with --interval."""
    staging_store = Store(spark, args.staging)
    ingest.start_folder_ingest(
        spark, args.deliveries, staging_store, args.interval
    ).awaitTermination()
    return ingest.summarize_ingest(staging_store)


def merge_prices(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert delivered vendor prices into the stored table and record them in merged_prices."""
    files_df = read_delivery_folder(spark, args.deliveries)
    return merges.upsert_vendor_prices(files_df, Store(spark, args.store))


def merge_master(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge delivered security updates into the securities master history."""
    files_df = read_delivery_folder(spark, args.deliveries)
    return merges.merge_master_history(files_df, Store(spark, args.store))


def merge_ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge delivered items into the stored reconciliation and record changes in changed_cells."""
    files_df = read_delivery_folder(spark, args.deliveries)
    store = Store(spark, args.store)
    return incremental_recon.merge_ledger_deliveries(
        files_df, store, _build_limits(args, LedgerLimits)
    )


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill missing internal prices from vendor prices and record them in backfilled_prices."""
    return merges.backfill_missing_prices(Store(spark, args.store), args.run_time)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until all available data is processed, or continuously with --interval."""
    start_job, tables, limit_classes = STREAMS[args.job]
    stream_dfs = [
        stream_parquet_folder(spark, f"{args.landing}/{table.name}", table)
        for table in tables
    ]
    limits = [_build_limits(args, limit_class) for limit_class in limit_classes]
    start_job(
        *stream_dfs, Store(spark, args.store), *limits, interval=args.interval
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run one query, with limit and date overrides where supported, and publish its result."""
    query_fn = get_all_queries()[args.name]
    results_store = Store(spark, args.results)
    overrides = {
        name: value
        for name in _QUERY_DATE_PARAMS
        if (value := getattr(args, name)) is not None
    }
    if _build_all_limits(args) != Limits():
        overrides["limits"] = _build_all_limits(args)
    if unsupported := overrides.keys() - inspect.signature(query_fn).parameters.keys():
        raise ValueError(f"{args.name} takes no {' or '.join(sorted(unsupported))}")
    results_store.commit(
        {args.name: Overwrite(query_fn(spark, args.data, **overrides), args.format)}
    )
    return results_store.read(args.name)


def show(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """List a store's tables and their folders, or preview a single table."""
    store = Store(spark, args.store)
    if args.table:
        return store.read(args.table)
    _print_tables(store)
    return None


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact tables with accumulated changes and list the superseded folders."""
    store = Store(spark, args.store)
    store.compact()
    for folder in store.superseded_folders():
        print(folder)


def _print_tables(store: Store) -> None:
    for name in store.names:
        print(f"{name}: {' '.join(store.folders(name))}")
