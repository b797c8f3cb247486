"""End-to-end runs that publish results, and summaries of the price, ledger and budget controls."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.frames import union_by_name
from tieout.functions.periods import MonthOrder
from tieout.limits import Limits
from tieout.operators import reporting
from tieout.operators.price_checks import with_severity
from tieout.plans import analyses, reviews
from tieout.plans import end_of_day as daily
from tieout.plans.publishing import compute_label_totals
from tieout.queries.budget import budget_report
from tieout.queries.inputs import (
    AGING_DATE,
    exported_csv,
    create_temp_store,
    read_price_pair_counts,
    create_store_with_tables,
)
from tieout.queries.ledger import break_summary, ledger_report
from tieout.queries.pricing import price_daily_summary
from tieout.schemas import (
    BUDGET,
    INPUT_TABLES,
    INTERNAL,
    SECURITIES_MASTER,
    GL_ENTRIES,
    TRANSACTIONS,
    VARIANCE_LIMITS,
    VENDOR,
)
from tieout.sources.parquet import read_table
from tieout.sources.scratch import create_scratch_folder


def end_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-of-day pipeline on CSV inputs, and return counts for each report section."""
    with exported_csv(spark, data_dir) as inputs:
        run = daily.run_end_of_day(inputs, create_scratch_folder(spark).path)
    return daily.summarize_report(run.report)


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report as CSV, also flagging underpricing, and return counts for each section."""
    input_store = create_store_with_tables(spark, data_dir, *INPUT_TABLES)
    settings = daily.ReportSettings(signed=False, file_format="csv")
    return daily.summarize_report(
        daily.write_report(input_store, f"{input_store.root}/report", settings)
    )


def review_report_run(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Publish the review report's four datasets at fixed paths, and return their totals."""
    input_store = create_store_with_tables(spark, data_dir, *INPUT_TABLES)
    output_dir = create_scratch_folder(spark).path
    category_limits_df = read_table(spark, data_dir, VARIANCE_LIMITS)
    report = reviews.run_review_report(
        input_store, output_dir, category_limits_df, limits
    )
    summary_status = F.when(F.col("flagged_items") > 0, "FLAGGED").otherwise("CLEAN")
    columns = {
        reviews.SUMMARY: (summary_status, "difference"),
        reviews.PRICING: ("severity", "price_diff"),
        reviews.RECONCILIATION: ("status", "amount"),
        reviews.VARIANCE: ("materiality", "variance"),
    }
    return compute_label_totals(report, columns, scale=4)


def price_qa_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five price checks, and return their control totals."""
    result_store = create_temp_store(spark)
    analyses.run_price_qa(
        create_store_with_tables(spark, data_dir, VENDOR, INTERNAL, SECURITIES_MASTER),
        result_store,
    )
    columns = {
        "price_coverage": ("status", "vendor_price"),
        "missing_prices": ("issue", "vendor_price"),
        "price_exceptions": ("severity", "price_diff"),
        "price_daily_summary": (None, "price_discrepancies"),
        "price_moves": ("flag", "day_over_day_chg_pct"),
    }
    return compute_label_totals(result_store, columns, scale=4)


def ledger_recon_run(
    spark: SparkSession, data_dir: str, as_of: date = AGING_DATE
) -> DataFrame:
    """Publish the five reconciliation results, and return their control totals."""
    result_store = create_temp_store(spark)
    analyses.run_ledger_recon(
        create_store_with_tables(spark, data_dir, TRANSACTIONS, GL_ENTRIES),
        result_store,
        as_of,
    )
    columns = {
        "txn_daily_totals": (None, "net_flow"),
        "gl_daily_totals": (None, "net_gl_flow"),
        "ledger_recon": ("recon_status", "break_amount"),
        "break_summary": (None, "total_break_amount"),
        "break_aging": ("aging_status", "break_amount"),
    }
    return compute_label_totals(result_store, columns, scale=2)


def budget_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five budget analyses in month label order, and return their control totals."""
    result_store = create_temp_store(spark)
    analyses.run_budget_analysis(
        create_store_with_tables(spark, data_dir, BUDGET),
        result_store,
        MonthOrder.LABEL,
    )
    columns = {
        "budget_variance": ("materiality", "variance_amount"),
        "department_variance": (None, "total_variance"),
        "budget_ytd_label_order": (None, "ytd_variance"),
        "category_variance": (None, "total_variance"),
        "variance_trend_label_order": ("trend", "variance"),
    }
    return compute_label_totals(result_store, columns, scale=2)


def dashboard(
    spark: SparkSession,
    data_dir: str,
    limits: Limits = Limits(),
    *,
    signed: bool = False,
) -> DataFrame:
    """Return the four dashboard counts, each marked as clean or needing review."""
    pair_counts_df = read_price_pair_counts(spark, data_dir, limits.prices)
    ledger_df = ledger_report(spark, data_dir, limits)
    budget_df = budget_report(spark, data_dir, limits)
    return reporting.build_dashboard(
        with_severity(pair_counts_df, limits.prices, signed=signed),
        ledger_df,
        budget_df,
    )


def dashboard_signed(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return the end-of-day report's dashboard, which does not flag underpricing."""
    return dashboard(spark, data_dir, limits, signed=True)


def run_totals(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Compute the three counts that the end-of-day run reports, without publishing anything."""
    return reporting.compute_run_totals(dashboard_signed(spark, data_dir, limits))


def tag_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each value in the end-of-day report's flag columns, with its highlight colour."""
    prices_df = with_severity(read_price_pair_counts(spark, data_dir), signed=True)
    ledger_df = ledger_report(spark, data_dir)
    budget_df = budget_report(spark, data_dir)
    flag_columns = daily.FLAG_COLUMNS
    return union_by_name(
        [
            reporting.count_highlights(
                prices_df, flag_columns[daily.PRICING_DETAIL], weight="n_pairs"
            ),
            reporting.count_highlights(
                ledger_df, flag_columns[daily.GL_RECONCILIATION]
            ),
            reporting.count_highlights(budget_df, flag_columns[daily.BUDGET_VARIANCE]),
        ]
    )


def exception_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return one queue of all flagged prices, ledger account-days and budget lines."""
    result_store = create_temp_store(spark)
    daily.write_exception_queue(
        create_store_with_tables(spark, data_dir, *INPUT_TABLES), result_store
    )
    return result_store.read(daily.EXCEPTION_QUEUE)


def daily_control_scorecard(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return daily price issues and ledger breaks, with rolling one-week totals."""
    price_summary_df = price_daily_summary(spark, data_dir, limits)
    return reporting.build_daily_control_scorecard(
        price_summary_df, break_summary(spark, data_dir, limits)
    )
