"""Jobs that update stored prices and securities. Each writes only its changes, in one commit."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.frames import union_by_name
from tieout.operators.changes import get_latest_records, build_version_history
from tieout.operators.price_loads import build_backfill_prices
from tieout.plans.change_log import prepare_merge
from tieout.plans.loading import (
    apply_declared_schemas,
    read_stored_table,
    read_stored_tables,
)
from tieout.plans.screening import QUARANTINE
from tieout.scaling.actions import persisted
from tieout.schemas import INTERNAL, SECURITIES_MASTER, PRICE_KEY, TIMESTAMP, VENDOR
from tieout.sources.deliveries import (
    LINE_KEY,
    get_accepted_rows,
    filter_files_for_tables,
    parse_lines,
    quarantined_lines,
)
from tieout.sources.scratch import materialize
from tieout.sources.store import Append, Overwrite, Store, Upsert

MASTER_HISTORY = "securities_master_history"
MASTER_UPDATES = "securities_master_updates"
MERGED_PRICES = "merged_prices"
BACKFILLED_PRICES = "backfilled_prices"


def build_quarantine_upsert(lines: DataFrame) -> dict[str, Upsert]:
    """Build an upsert that quarantines rejected lines; reprocessing a file adds no duplicates."""
    return {QUARANTINE: Upsert(quarantined_lines(lines), LINE_KEY)}


def build_outcome_append(df: DataFrame, store: Store) -> Append:
    """Build an append of a job's results to its audit table, tagged with the commit number."""
    return Append(df.withColumn("commit_no", F.lit(store.next_commit)))


def upsert_vendor_prices(files: DataFrame, store: Store) -> DataFrame:
    """Upsert the latest delivered price for each key, replacing all stored rows with that key.

    A price received earlier than the already merged price for its key has no effect. Returns the
    merged table with each row's ``origin``: ``INSERTED``, ``REPLACED`` or ``KEPT``. Inserted and
    replaced rows are also appended to ``merged_prices``.
    """
    key = list(PRICE_KEY)
    apply_declared_schemas(store, VENDOR)
    with persisted(parse_lines(filter_files_for_tables(files, VENDOR))) as lines:
        upserts, replaced, changes = prepare_merge(lines, VENDOR, store)
        replaced_keys = replaced.select(
            *key, F.lit("REPLACED").alias("origin")
        ).distinct()
        merged = materialize(
            upserts.join(replaced_keys, key, "left").fillna({"origin": "INSERTED"})
        )
        changes[MERGED_PRICES] = build_outcome_append(merged, store)
        store.commit(changes | build_quarantine_upsert(lines))
    origins = merged.select(*key, "origin")
    return store.read(VENDOR.name).join(origins, key, "left").fillna({"origin": "KEPT"})


def backfill_missing_prices(store: Store, run_time: datetime) -> DataFrame:
    """Backfill missing internal prices with the vendor close, and return the backfilled rows.

    The rows are also appended to ``backfilled_prices``.
    """
    apply_declared_schemas(store, INTERNAL)
    backfilled = materialize(
        build_backfill_prices(*read_stored_tables(store, VENDOR, INTERNAL), run_time)
    )
    price_upsert = Upsert(backfilled.select(INTERNAL.columns), PRICE_KEY)
    store.commit(
        {
            INTERNAL.name: price_upsert,
            BACKFILLED_PRICES: build_outcome_append(backfilled, store),
        }
    )
    return backfilled


def _build_initial_versions(master: DataFrame) -> DataFrame:
    null_timestamp = F.lit(None).cast(TIMESTAMP)
    return master.select(
        "security_id",
        F.lit(1).alias("version_no"),
        *SECURITIES_MASTER.columns[1:],
        null_timestamp.alias("valid_from"),
        null_timestamp.alias("valid_to"),
    )


def merge_master_history(files: DataFrame, store: Store) -> DataFrame:
    """Merge delivered securities master rows into the SCD Type 2 history, and return it.

    The history is seeded from the stored master. Every update is also logged, and affected
    securities are rebuilt from that log, so files may be redelivered or arrive out of order.
    """
    if MASTER_HISTORY not in store:
        store.commit(
            {
                MASTER_HISTORY: Overwrite(
                    _build_initial_versions(read_stored_table(store, SECURITIES_MASTER))
                )
            }
        )
    update_key = ["security_id", "received_at"]
    version_key = ["security_id", "version_no"]

    with persisted(
        parse_lines(filter_files_for_tables(files, SECURITIES_MASTER))
    ) as lines:
        delivered = materialize(
            get_latest_records(get_accepted_rows(lines, SECURITIES_MASTER), update_key)
        )
        affected_ids = delivered.select("security_id").distinct()
        stored_versions = store.read(MASTER_HISTORY, keys=affected_ids)
        updates = delivered
        if MASTER_UPDATES in store:
            logged = store.read(MASTER_UPDATES, keys=affected_ids)
            updates = materialize(
                get_latest_records(union_by_name([delivered, logged]), update_key)
            )

        states = union_by_name(
            [
                stored_versions.filter(F.col("valid_from").isNull()),
                updates.withColumnRenamed("received_at", "valid_from"),
            ]
        )
        versions = materialize(
            build_version_history(
                states.select(*SECURITIES_MASTER.columns, "valid_from"), "security_id"
            )
        )
        obsolete_versions = stored_versions.join(
            versions, version_key, "left_anti"
        ).withColumn("gone", F.lit(True))
        store.commit(
            {
                MASTER_HISTORY: Upsert(
                    union_by_name([versions, obsolete_versions]),
                    version_key,
                    delete_flag="gone",
                ),
                MASTER_UPDATES: Upsert(updates, update_key),
                **build_quarantine_upsert(lines),
            }
        )
    return store.read(MASTER_HISTORY)
