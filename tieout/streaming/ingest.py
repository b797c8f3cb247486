"""Streaming ingestion of delivered CSV files, with deduplication of resent files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.frames import alias_columns, union_by_name
from tieout.plans.screening import route_lines
from tieout.scaling.actions import persisted
from tieout.sources.deliveries import LOADED, file_outcomes, parse_lines
from tieout.sources.delivery_folders import (
    read_empty_deliveries,
    stream_delivery_folder,
)
from tieout.sources.store import Append, Store, Upsert
from tieout.streaming.sinks import CommitFn, ensure_tables, start_foreach_batch

DELIVERIES = "deliveries"
EMPTY_FILES = "empty_files"
_FOLDER_STREAM_NAME = "delivery_folder"
_DELIVERY_KEY = ["file_name", "sha256"]
_LOG_COLUMNS = [
    *_DELIVERY_KEY,
    "file_id",
    "status",
    "n_accepted",
    "n_rejected",
    "n_copies",
]


def _deduplicate_deliveries(files: DataFrame) -> DataFrame:
    first_copy = F.min(F.struct("received_at", "file_id"))
    return (
        files.groupBy("file_name", F.sha2("content", 256).alias("sha256"))
        .agg(
            *alias_columns(
                content=F.first("content"), first_copy=first_copy, n_copies=F.count("*")
            )
        )
        .select(*_DELIVERY_KEY, "content", "first_copy.*", "n_copies")
    )


def _build_log_entries(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    return deliveries.join(file_outcomes(lines), ["file_id", "file_name"]).select(
        _LOG_COLUMNS
    )


def _ingest_batch(store: Store, batch: DataFrame, commit: CommitFn) -> None:
    delivery_log = store.read(DELIVERIES)
    with (
        persisted(_deduplicate_deliveries(batch)) as deliveries,
        persisted(
            deliveries.join(delivery_log, _DELIVERY_KEY, "left_anti")
        ) as new_deliveries,
        persisted(parse_lines(new_deliveries)) as lines,
    ):
        copy_counts = deliveries.select(
            *_DELIVERY_KEY, F.col("n_copies").alias("n_more")
        )
        resent = delivery_log.join(copy_counts, _DELIVERY_KEY).withColumn(
            "n_copies", F.col("n_copies") + F.col("n_more")
        )
        log_updates = union_by_name(
            [_build_log_entries(new_deliveries, lines), resent.select(_LOG_COLUMNS)]
        )
        appends = {name: Append(df) for name, df in route_lines(lines).items()}
        commit({**appends, DELIVERIES: Upsert(log_updates, _DELIVERY_KEY)})


def _build_table_templates(files: DataFrame) -> dict[str, DataFrame]:
    lines = parse_lines(files)
    return {
        **route_lines(lines),
        DELIVERIES: _build_log_entries(_deduplicate_deliveries(files), lines),
    }


def start_file_ingest(
    files: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Append each new delivery's lines to the six typed tables or to the quarantine.

    Files are deduplicated by name and content hash. The ``deliveries`` table records each
    delivery's hash, outcome and copy count, and is updated in the same commit as the data.
    """
    ensure_tables(store, _build_table_templates(files))
    return start_foreach_batch(
        files, store, DELIVERIES, partial(_ingest_batch, store), interval
    )


def start_folder_ingest(
    spark: SparkSession, folder: str, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Ingest CSV files moved into a folder or its subfolders, as in ``start_file_ingest``.

    Zero-byte files are rejected like any other file without a header. Spark's file stream skips
    them, so each batch adds those not yet recorded in the ``empty_files`` table.
    """

    def process_batch(batch: DataFrame, commit: CommitFn) -> None:
        seen_paths = store.read(EMPTY_FILES)
        new_empty_files = read_empty_deliveries(spark, folder).join(
            seen_paths, "path", "left_anti"
        )
        path_appends = {EMPTY_FILES: Append(new_empty_files.select("path"))}
        _ingest_batch(
            store,
            union_by_name([batch, new_empty_files]),
            lambda changes: commit({**changes, **path_appends}),
        )

    files = stream_delivery_folder(spark, folder)
    ensure_tables(
        store,
        {
            **_build_table_templates(files.drop("path")),
            EMPTY_FILES: files.select("path"),
        },
    )
    return start_foreach_batch(
        files, store, _FOLDER_STREAM_NAME, process_batch, interval
    )


def summarize_ingest(store: Store) -> DataFrame:
    """Count deliveries, duplicates, rejected files, and accepted/rejected lines per file name."""
    return (
        store.read(DELIVERIES)
        .groupBy("file_name")
        .agg(
            *alias_columns(
                n_deliveries=F.count("*"), n_skipped=F.sum(F.col("n_copies") - 1)
            ),
            F.count_if(F.col("status") != LOADED).alias("n_refused"),
            *alias_columns(
                n_accepted=F.sum("n_accepted"), n_rejected=F.sum("n_rejected")
            ),
        )
    )
