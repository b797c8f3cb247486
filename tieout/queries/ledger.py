"""Queries for ledger reconciliation by daily totals and for break analysis."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.limits import Limits
from tieout.operators import audit, breaks, ledger
from tieout.queries.inputs import AGING_DATE, read_ledger_cells, read_ledger_items
from tieout.schemas import GL_ENTRIES, TRANSACTIONS
from tieout.sources.parquet import read_table


def txn_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate buys, sells, income and net flow by account and day."""
    return ledger.txn_daily_totals(read_table(spark, data_dir, TRANSACTIONS))


def gl_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate debits, credits and net GL flow by account and day."""
    return ledger.gl_daily_totals(read_table(spark, data_dir, GL_ENTRIES))


def ledger_recon(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Reconcile each account's daily transaction flow with its GL flow and assign a status."""
    return ledger.ledger_recon(read_ledger_cells(spark, data_dir), limits.ledger)


def break_summary(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return daily counts of reconciled accounts and breaks, with the total break amount."""
    return ledger.break_summary(read_ledger_cells(spark, data_dir), limits.ledger)


def break_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AGING_DATE,
    limits: Limits = Limits(),
) -> DataFrame:
    """Return breaks with their age on ``as_of``, flagging older ones for escalation."""
    return ledger.break_aging(read_ledger_cells(spark, data_dir), as_of, limits.ledger)


def ledger_report(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Reconcile daily flows, reporting the full amount as the break when one side is missing."""
    return ledger.ledger_report(read_ledger_cells(spark, data_dir), limits.ledger)


def account_balances(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Return each account's transaction balance, GL balance and count of flagged days."""
    return ledger.compute_account_balances(
        read_ledger_cells(spark, data_dir), limits.ledger
    )


def break_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the securities that contribute to each account's daily break."""
    return breaks.break_drilldown(read_ledger_items(spark, data_dir))


def break_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's out-of-balance periods with their opening and clearing dates."""
    return breaks.break_episodes(read_ledger_items(spark, data_dir))


def month_end_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly rollforward of each account's unreconciled difference."""
    return breaks.month_end_rollforward(read_ledger_items(spark, data_dir))


def misposting_clusters(
    spark: SparkSession, data_dir: str, limits: Limits = Limits()
) -> DataFrame:
    """Cluster accounts with offsetting breaks so they can be investigated together."""
    return breaks.misposting_clusters(read_ledger_items(spark, data_dir), limits.ledger)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic monetary-unit sample of postings at an interval of one million."""
    return audit.audit_sample(read_table(spark, data_dir, GL_ENTRIES))
