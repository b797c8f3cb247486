"""Idempotent merges by key that tolerate redelivered and out-of-order files.

Each merged table has two companion tables: ``<table>_changes`` holds the latest change per key and
received date, and ``<table>_originals`` holds the initially loaded rows that changes replaced. A
delivered row is applied only if no later one is logged, and the table can be reconstructed as of
any earlier date. Reloading a table resets both companion tables.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.frames import alias_columns, union_by_name
from tieout.operators.changes import get_latest_records
from tieout.schemas import Table
from tieout.sources.deliveries import get_accepted_rows
from tieout.sources.scratch import materialize
from tieout.sources.store import Append, Change, Store, Upsert


class MergeResult(NamedTuple):
    """The rows to upsert, the stored rows they replace, and the changes to commit."""

    winners: DataFrame
    replaced: DataFrame
    changes: dict[str, Change]


def prepare_merge(lines: DataFrame, table: Table, store: Store) -> MergeResult:
    """Prepare, without committing, the merge of accepted lines with a complete key into a table."""
    key = list(table.merge_key)
    daily_key = [*key, "received_on"]
    log_table, originals_table = _get_log_table_names(table)
    accepted = get_accepted_rows(lines, table).withColumn(
        "received_on", F.to_date("received_at")
    )
    daily_latest = get_latest_records(accepted, daily_key)
    if log_table not in store or store.changed_at(log_table) < store.replaced_at(
        table.name
    ):
        return _build_initial_merge(daily_latest, table, store)

    delivered = materialize(daily_latest)
    logged = store.read(log_table, keys=delivered.select(key))
    candidates = union_by_name([delivered.withColumn("is_new", F.lit(True)), logged])

    def get_latest_new_records(dedup_key: list[str]) -> DataFrame:
        return (
            get_latest_records(candidates, dedup_key, ties=["is_new"])
            .filter("is_new")
            .drop("is_new")
        )

    staged_upserts = store.stage(
        table.name, get_latest_new_records(key).select(table.columns), key
    )
    replaced = materialize(store.read(table.name, keys=staged_upserts.rows.select(key)))
    original_rows = replaced.join(logged, key, "left_anti").select(table.columns)
    changes = {
        table.name: staged_upserts,
        log_table: Upsert(get_latest_new_records(daily_key), daily_key),
        originals_table: Append(original_rows),
    }
    return MergeResult(staged_upserts.rows, replaced, changes)


def _build_initial_merge(
    daily_latest: DataFrame, table: Table, store: Store
) -> MergeResult:
    """Build the first merge after a load: log all changes and save replaced rows as originals."""
    key = list(table.merge_key)
    log_table, originals_table = _get_log_table_names(table)
    staged_log = store.stage(log_table, daily_latest)
    staged_upserts = store.stage(
        table.name, get_latest_records(staged_log.rows, key).select(table.columns), key
    )
    staged_originals = store.stage(
        originals_table, store.read(table.name, keys=staged_upserts.rows.select(key))
    )
    changes = {
        table.name: staged_upserts,
        log_table: staged_log,
        originals_table: staged_originals,
    }
    return MergeResult(staged_upserts.rows, staged_originals.rows, changes)


def versions_since(store: Store, table: Table, since: date) -> DataFrame:
    """Return every row version that started or ended on or after ``since``.

    A version is the end-of-day state from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).
    Null means unbounded.
    """
    key = list(table.merge_key)
    change_log, originals = map(store.read, _get_log_table_names(table))
    window = Window.partitionBy(key).orderBy("received_on")
    is_recent = F.coalesce("valid_to", "valid_from") >= since
    changes = materialize(
        change_log.select(
            *table.columns,
            *alias_columns(
                valid_from=F.col("received_on"),
                valid_to=F.lead("received_on").over(window),
            ),
            F.lag("received_on").over(window).isNull().alias("is_first"),
        ).filter(is_recent)
    )
    first_changes = changes.filter("is_first").select(
        *key, F.col("valid_from").alias("valid_to")
    )
    versions = union_by_name(
        [changes.drop("is_first"), originals.join(first_changes, key)]
    )
    return materialize(versions.filter(is_recent))


def _get_log_table_names(table: Table) -> tuple[str, str]:
    return f"{table.name}_changes", f"{table.name}_originals"
