"""Incrementally update a stored reconciliation as items are added, backdated and corrected.

Each stored cell holds its report columns plus the sums and non-null counts they were derived
from. A correction subtracts the replaced rows and adds the new ones, so a cell is updated without
rescanning its other items.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero, sum_totals
from tieout.functions.frames import alias_columns, all_not_null, union_by_name
from tieout.limits import LedgerLimits
from tieout.operators.ledger import CELL_KEY, ledger_report
from tieout.plans.change_log import prepare_merge
from tieout.plans.loading import apply_declared_schemas, read_stored_table
from tieout.plans.merges import build_outcome_append, build_quarantine_upsert
from tieout.scaling.actions import run_concurrently, persisted
from tieout.schemas import MONEY_TOTAL, GL_ENTRIES, TRANSACTIONS, Table
from tieout.sources.deliveries import filter_files_for_tables, parse_lines
from tieout.sources.scratch import materialize
from tieout.sources.store import Overwrite, Store, Upsert

RECONCILIATION = "reconciliation"
CHANGED_CELLS = "changed_cells"

_LEDGER_TABLES = (TRANSACTIONS, GL_ENTRIES)
_AMOUNT_COLUMNS = ("amount", "debit", "credit")
_COUNT_COLUMNS = ("n_rows", *(f"n_{name}" for name in _AMOUNT_COLUMNS))
# Cells with a null date or account never match across tables, so their key includes the table.
_STORED_KEY = (*CELL_KEY, "only_in")


def _compute_deltas(df: DataFrame, table: Table, sign: int) -> DataFrame:
    """Return each row's delta to its cell's sums and counts when added (1) or removed (-1)."""
    amount_columns = [name for name in _AMOUNT_COLUMNS if name in table.columns]
    return df.withColumnRenamed(table.date_column, "recon_date").select(
        *CELL_KEY,
        *alias_columns(
            only_in=F.when(~all_not_null(*CELL_KEY), table.name), n_rows=F.lit(sign)
        ),
        *[(F.col(name) * sign).alias(name) for name in amount_columns],
        *[
            F.when(all_not_null(name), sign).alias(f"n_{name}")
            for name in amount_columns
        ],
    )


def _aggregate_deltas(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*_STORED_KEY).agg(
        *[or_zero(F.sum(name)).alias(name) for name in _COUNT_COLUMNS],
        *[sum_totals(name).alias(name) for name in _AMOUNT_COLUMNS],
    )


def _build_reconciliation(cell_totals: DataFrame, limits: LedgerLimits) -> DataFrame:
    amount, debit, credit = (
        F.when(F.col(f"n_{name}") > 0, F.col(name)) for name in _AMOUNT_COLUMNS
    )
    flows = {"txn_flow": amount, "gl_flow": (debit - credit).cast(MONEY_TOTAL)}
    return ledger_report(cell_totals.withColumns(flows), limits)


def rebuild_reconciliation(store: Store, limits: LedgerLimits = LedgerLimits()) -> None:
    """Fully recompute the reconciliation from the stored tables. Required after limits change."""
    row_deltas = union_by_name(
        _compute_deltas(read_stored_table(store, table), table, 1)
        for table in _LEDGER_TABLES
    )
    store.commit(
        {
            RECONCILIATION: Overwrite(
                _build_reconciliation(_aggregate_deltas(row_deltas), limits)
            )
        }
    )


def _is_up_to_date(store: Store) -> bool:
    """Return whether the reconciliation exists and is at least as recent as both ledger tables."""
    last_change = max(store.changed_at(table.name) for table in _LEDGER_TABLES)
    return RECONCILIATION in store and store.changed_at(RECONCILIATION) >= last_change


def merge_ledger_deliveries(
    files: DataFrame, store: Store, limits: LedgerLimits = LedgerLimits()
) -> DataFrame:
    """Upsert delivered items by ID, update their cells and return the cells that changed.

    Both ledger tables and the reconciliation are updated in one commit, which also appends the
    result to ``changed_cells``. The merge is idempotent: reprocessing the same files leaves the
    sums unchanged. A row received earlier than the already merged row for its key has no effect.
    """
    apply_declared_schemas(store, *_LEDGER_TABLES)
    if not _is_up_to_date(store):
        rebuild_reconciliation(store, limits)
    with persisted(
        parse_lines(filter_files_for_tables(files, *_LEDGER_TABLES))
    ) as lines:
        changes, row_deltas = build_quarantine_upsert(lines), []
        merges = run_concurrently(
            store.spark,
            lambda table: prepare_merge(lines, table, store),
            _LEDGER_TABLES,
        )
        for table, (upserts, replaced, table_changes) in zip(_LEDGER_TABLES, merges):
            row_deltas += [
                _compute_deltas(upserts, table, 1),
                _compute_deltas(replaced, table, -1),
            ]
            changes |= table_changes

        cell_deltas = materialize(_aggregate_deltas(union_by_name(row_deltas)))
        old_cells = materialize(
            store.read(RECONCILIATION, keys=cell_deltas.select(*_STORED_KEY))
        )
        new_cells = materialize(
            _build_reconciliation(
                _aggregate_deltas(union_by_name([old_cells, cell_deltas])), limits
            )
        )
        new_cells = new_cells.withColumn("vanished", F.col("n_rows") == 0)
        changed_cells = materialize(
            _find_changed_cells(old_cells, new_cells.filter(~F.col("vanished")))
        )
        changes[RECONCILIATION] = Upsert(new_cells, _STORED_KEY, delete_flag="vanished")
        store.commit(
            changes | {CHANGED_CELLS: build_outcome_append(changed_cells, store)}
        )
    return changed_cells


def _find_changed_cells(old_cells: DataFrame, new_cells: DataFrame) -> DataFrame:
    def select_results(cells: DataFrame, prefix: str) -> DataFrame:
        results = cells.filter(all_not_null(*CELL_KEY)).select(
            *CELL_KEY, "status", "break_amount"
        )
        return results.toDF(*CELL_KEY, f"{prefix}_status", f"{prefix}_break")

    def has_changed(name: str) -> Column:
        return ~F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))

    joined = select_results(old_cells, "old").join(
        select_results(new_cells, "new"), list(CELL_KEY), "full"
    )
    return joined.filter(has_changed("status") | has_changed("break"))
