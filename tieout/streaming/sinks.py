"""Streaming sinks that write to a store with exactly-once semantics.

Each micro-batch's ID is committed atomically with its changes. If the job stops before Spark
checkpoints the batch as complete, Spark replays it and the sink skips the duplicate write.

``interval`` is the processing-time trigger interval, such as ``"1 minute"``. If omitted, the job
processes all available data and stops, then resumes from its checkpoint on the next run.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tieout.session import STATE_STORE_SETTINGS
from tieout.sources.store import RegisterFiles, Change, Store

CommitFn = Callable[[Mapping[str, Change]], None]

# Upserts are merged on read, so streams must compact periodically to bound the read cost.
UPSERTS_BEFORE_COMPACTION = 100
APPENDS_PER_MERGE = 8


def start_foreach_batch(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, CommitFn], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each batch of new or updated rows to ``process_batch``, which must commit exactly once.

    Sets the session's state store to RocksDB unless one is already configured.
    """
    conf = stream.sparkSession.conf
    for key, default in STATE_STORE_SETTINGS.items():
        conf.set(key, conf.get(key, default))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.last_batch(name):
            process_batch(batch, partial(store.commit, batches={name: batch_id}))
            store.compact(min_upserts=UPSERTS_BEFORE_COMPACTION)
            store.merge_appends(APPENDS_PER_MERGE)
        else:
            # The batch is already committed, but Spark only updates its state if it is consumed.
            batch.write.format("noop").mode("append").save()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
        .trigger(**trigger)
        .foreachBatch(on_batch)
        .start()
    )


def ensure_tables(store: Store, tables: Mapping[str, DataFrame]) -> None:
    """Create any missing tables as empty tables, so they can be read before the first batch."""
    missing_tables = {
        name: RegisterFiles([], df.schema)
        for name, df in tables.items()
        if name not in store
    }
    if missing_tables:
        store.commit(missing_tables)


def start_table_sink(
    stream: DataFrame,
    store: Store,
    name: str,
    build_change: Callable[[DataFrame], Change],
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table with the stream's schema by committing ``build_change(batch)`` per batch."""
    ensure_tables(store, {name: stream})
    return start_foreach_batch(
        stream,
        store,
        name,
        lambda batch, commit: commit({name: build_change(batch)}),
        interval,
    )
