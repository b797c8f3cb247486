"""Jobs that store valid rows and quarantine invalid rows with a failure reason."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.frames import alias_columns, union_by_name
from tieout.operators.ledger_items import POSTING, TRANSACTION
from tieout.operators.quality import check_postings, check_transactions
from tieout.plans.loading import read_stored_table
from tieout.scaling.actions import persisted
from tieout.schemas import INPUT_TABLES, GL_ENTRIES, TRANSACTIONS
from tieout.sources.deliveries import (
    get_accepted_rows,
    file_outcomes,
    parse_lines,
    quarantined_lines,
)
from tieout.sources.store import Overwrite, Store

QUARANTINE = "quarantined_lines"
FILE_OUTCOMES = "file_outcomes"


def route_lines(lines_df: DataFrame) -> dict[str, DataFrame]:
    """Route each parsed line to one of the six typed tables or the quarantine table."""
    typed_dfs = {
        table.name: get_accepted_rows(lines_df, table).select(table.columns)
        for table in INPUT_TABLES
    }
    return typed_dfs | {QUARANTINE: quarantined_lines(lines_df)}


def load_deliveries(files_df: DataFrame, staging_store: Store) -> DataFrame:
    """Overwrite staging with the files' typed and quarantined rows; return per-file outcomes."""
    with persisted(parse_lines(files_df)) as lines_df:
        tables = route_lines(lines_df) | {FILE_OUTCOMES: file_outcomes(lines_df)}
        staging_store.commit({name: Overwrite(df) for name, df in tables.items()})
    return staging_store.read(FILE_OUTCOMES)


def screen_ledger(store: Store) -> DataFrame:
    """Validate both ledger sides and split them into ``<table>_passed`` and ``<table>_quarantined``.

    Quarantined rows keep all their columns, plus ``failed_rules``. Returns one row per failure.
    """
    sides = {
        TRANSACTION: (TRANSACTIONS, check_transactions),
        POSTING: (GL_ENTRIES, check_postings),
    }
    has_failures = F.size("failed_rules") > 0
    changes = {}
    for table, validate in sides.values():
        validated_df = validate(read_stored_table(store, table))
        changes[f"{table.name}_passed"] = Overwrite(
            validated_df.filter(~has_failures).select(table.columns)
        )
        changes[f"{table.name}_quarantined"] = Overwrite(
            validated_df.filter(has_failures)
        )
    store.commit(changes)
    return union_by_name(
        store.read(f"{table.name}_quarantined").select(
            *alias_columns(
                side=F.lit(side),
                item_id=F.col(*table.key),
                rule=F.explode("failed_rules"),
            )
        )
        for side, (table, _) in sides.items()
    )
