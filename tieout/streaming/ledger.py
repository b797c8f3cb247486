"""Streaming ledger jobs that handle out-of-order and arbitrarily late data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.frames import all_not_null
from tieout.limits import LedgerLimits
from tieout.operators.ledger import CELL_KEY, build_ledger_cells, ledger_report
from tieout.sources.store import Append, Store, Upsert
from tieout.streaming.sinks import start_table_sink

LIVE_RECONCILIATION = "live_reconciliation"
DISTINCT_TRANSACTIONS = "distinct_transactions"


def start_ledger_recon(
    transactions: DataFrame,
    postings: DataFrame,
    store: Store,
    limits: LedgerLimits = LedgerLimits(),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the ledger report's cells with non-null keys into ``live_reconciliation``.

    Both feeds are aggregated into one running sum per cell, so the state holds no individual
    records, and a late posting clears its reconciliation break whenever it arrives.
    """
    report = ledger_report(
        build_ledger_cells(transactions, postings).filter(all_not_null(*CELL_KEY)),
        limits,
    )
    return start_table_sink(
        report,
        store,
        LIVE_RECONCILIATION,
        lambda batch: Upsert(batch, CELL_KEY),
        interval,
    )


def start_transaction_dedup(
    transactions: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append transactions to ``distinct_transactions``, dropping exact duplicates.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if all its occurrences have the same batch
    timestamp.
    """
    new_transactions = (
        transactions.withColumn("seen_at", F.current_timestamp())
        .groupBy(transactions.columns)
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return start_table_sink(
        new_transactions, store, DISTINCT_TRANSACTIONS, Append, interval
    )
