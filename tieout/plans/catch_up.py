"""Merge several days of deliveries into all six tables and backfill a dashboard for each day.

All days are evaluated in one pass over the tables. Each price key, ledger cell or budget line is
checked once per validity period (a date range in which it did not change), and its issues count
toward every day of that period. Most never change, so they have a single period.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.frames import join_null_safe, union_by_name
from tieout.limits import Limits
from tieout.operators.budget import budget_report
from tieout.operators.ledger import CELL_KEY, build_ledger_cells, ledger_report
from tieout.operators.price_checks import with_severity
from tieout.operators.price_pairs import find_skewed_internal_keys, count_price_pairs
from tieout.operators.reporting import CHECKS, check_status, build_dashboard
from tieout.plans.change_log import prepare_merge, versions_since
from tieout.plans.loading import apply_declared_schemas
from tieout.plans.merges import build_quarantine_upsert
from tieout.scaling.actions import run_concurrently, persisted
from tieout.schemas import (
    BUDGET,
    INPUT_TABLES,
    INTERNAL,
    GL_ENTRIES,
    PRICE_KEY,
    TRANSACTIONS,
    VENDOR,
    Table,
)
from tieout.sources.deliveries import parse_lines, reject_missing_keys
from tieout.sources.scratch import materialize
from tieout.sources.store import Overwrite, Store, Upsert

DAILY_DASHBOARDS = "daily_dashboards"
PENDING_DATES = "pending_run_dates"

_PRICES = (VENDOR, INTERNAL)
_LEDGER = (TRANSACTIONS, GL_ENTRIES)
_CHECKED_TABLES = (*_PRICES, *_LEDGER, BUDGET)
_PERIOD_COLUMNS = ("first_day", "last_day")
_COUNTS_SCHEMA = pa.schema(
    {
        "run_date": "date32",
        "check_name": "string",
        "n_issues": "int64",
        "issue_change": "int64",
    }
)


def catch_up(files: DataFrame, store: Store, limits: Limits = Limits()) -> DataFrame:
    """Merge delivered files into the six stored tables, and return all stored daily dashboards.

    Each date on which a file was received gets an end-of-day dashboard, including the
    day-over-day change in each count. A late-arriving file restates the dashboards from its
    received date onward. Rejected files, rejected lines and lines without a key are quarantined.

    The first commit updates the tables and marks the dates as pending; the second writes the
    dashboards. If a run is interrupted, the next run completes the remaining work.
    """
    apply_declared_schemas(store, *INPUT_TABLES)
    # Pre-merge snapshots provide the unchanged rows without a join against the merge's upserts.
    snapshots = {table.name: store.read(table.name) for table in _CHECKED_TABLES}
    received_dates = files.select(F.to_date("received_at").alias("run_date")).distinct()
    with persisted(reject_missing_keys(parse_lines(files))) as lines:
        changes = build_quarantine_upsert(lines) | {
            PENDING_DATES: Upsert(received_dates, ["run_date"])
        }
        prepare_table_merge = partial(prepare_merge, lines, store=store)
        for merge in run_concurrently(store.spark, prepare_table_merge, INPUT_TABLES):
            changes |= merge.changes
        store.commit(changes)

    dashboards = _build_daily_dashboards(
        store, snapshots, _get_dates_to_process(store), limits
    )
    dashboard_upsert = Upsert(dashboards, ["run_date", "check_name"])
    store.commit(
        {
            DAILY_DASHBOARDS: dashboard_upsert,
            PENDING_DATES: Overwrite(received_dates.limit(0)),
        }
    )
    return store.read(DAILY_DASHBOARDS)


def _get_dates_to_process(store: Store) -> list[date]:
    """Return the pending dates and any already processed dates after the earliest pending one."""

    def read_run_dates(table_name: str) -> set[date]:
        return {day for (day,) in store.read(table_name).select("run_date").collect()}

    pending = read_run_dates(PENDING_DATES)
    processed = read_run_dates(DAILY_DASHBOARDS) if DAILY_DASHBOARDS in store else set()
    return sorted(
        day for day in pending | processed if day >= min(pending, default=date.max)
    )


def _build_daily_dashboards(
    store: Store, snapshots: Mapping[str, DataFrame], days: list[date], limits: Limits
) -> DataFrame:
    counts = (
        _compute_daily_counts(store, snapshots, [days[0] - timedelta(1), *days], limits)
        if days
        else []
    )
    rows = [
        dict(
            zip(
                _COUNTS_SCHEMA.names,
                (day, check, current[check], current[check] - previous[check]),
            )
        )
        for day, previous, current in zip(days, counts, counts[1:])
        for check in CHECKS
    ]
    return store.spark.createDataFrame(
        pa.Table.from_pylist(rows, _COUNTS_SCHEMA)
    ).select(
        "run_date",
        "check_name",
        "n_issues",
        check_status().alias("status"),
        "issue_change",
    )


def _compute_daily_counts(
    store: Store, snapshots: Mapping[str, DataFrame], days: list[date], limits: Limits
) -> list[dict[str, int]]:
    """Return the end-of-day issue count per check for each of ``days``, which must be sorted.

    Keys that changed on or after the first day are read from the change log, and all others from
    ``snapshots``.
    """
    version_dfs = run_concurrently(
        store.spark, partial(versions_since, store, since=days[0]), _CHECKED_TABLES
    )
    versions = {table.name: df for table, df in zip(_CHECKED_TABLES, version_dfs)}
    daily_counts = (
        _count_issues_by_period(snapshots, versions, days, limits)
        .withColumn("day", F.explode(F.lit(days)))
        .filter(F.col("day").between(F.col("first_day"), F.col("last_day")))
        .groupBy("day", "check_name")
        .sum("n_issues")
    )
    counts = {(day, check): n_issues for day, check, n_issues in daily_counts.collect()}
    return [{check: counts.get((day, check), 0) for check in CHECKS} for day in days]


def _count_issues_by_period(
    snapshots: Mapping[str, DataFrame],
    versions: Mapping[str, DataFrame],
    days: list[date],
    limits: Limits,
) -> DataFrame:
    """Return the dashboard's issue counts per check and validity period."""

    def build_history(table: Table) -> DataFrame:
        table_versions = versions[table.name]
        return union_by_name(
            [
                table_versions,
                snapshots[table.name].join(
                    table_versions, list(table.merge_key), "left_anti"
                ),
            ]
        )

    def assign_periods(
        df: DataFrame, periods: DataFrame, unit: Sequence[str]
    ) -> DataFrame:
        return (
            join_null_safe(df, periods, unit, "left")
            .withColumns(_period_bounds("start", "end", days))
            .filter(_is_valid_on(F.col("first_day")))
        )

    price_periods = _build_validity_periods(_PRICES, PRICE_KEY, versions, days[0])
    prices = [
        assign_periods(build_history(feed), price_periods, PRICE_KEY)
        for feed in _PRICES
    ]
    skewed_keys = find_skewed_internal_keys(
        union_by_name([snapshots[INTERNAL.name], versions[INTERNAL.name]])
    )
    pair_counts = count_price_pairs(
        *prices, limits.prices, per=_PERIOD_COLUMNS, crowded=skewed_keys
    )

    assign_cell_periods = partial(
        assign_periods,
        periods=_build_validity_periods(_LEDGER, CELL_KEY, versions, days[0]),
        unit=CELL_KEY,
    )
    cells = build_ledger_cells(
        *map(build_history, _LEDGER), per=_PERIOD_COLUMNS, assign=assign_cell_periods
    )

    budget = build_history(BUDGET).withColumns(
        _period_bounds("valid_from", "valid_to", days)
    )
    return build_dashboard(
        with_severity(pair_counts, limits.prices),
        ledger_report(cells, limits.ledger),
        budget_report(budget, limits.budget, keep=_PERIOD_COLUMNS),
        per=_PERIOD_COLUMNS,
    )


def _build_validity_periods(
    tables: Sequence[Table],
    unit: Sequence[str],
    versions: Mapping[str, DataFrame],
    since: date,
) -> DataFrame:
    """Split each changed key's history from ``since`` on at every version boundary in ``tables``.

    ``unit`` is the grouping key, a date and an ID, whose rows are checked together. A period runs
    from ``start`` (inclusive) to ``end`` (exclusive), which is null for the last period.
    """
    boundaries = F.explode(F.array(F.lit(since), "valid_from", "valid_to"))
    starts = union_by_name(
        versions[table.name]
        .select(table.date_column, *unit[1:], boundaries)
        .toDF(*unit, "start")
        for table in tables
    )
    next_start = F.lead("start").over(Window.partitionBy(*unit).orderBy("start"))
    distinct_starts = starts.filter(F.col("start") >= since).distinct()
    return materialize(distinct_starts.withColumn("end", next_start))


def _period_bounds(start_col: str, end_col: str, days: list[date]) -> dict[str, Column]:
    """Return the first and last day of ``[start_col, end_col)``, clamped to the range of ``days``.

    The bounds are never null, so they can be used as join keys.
    """
    return {
        "first_day": F.greatest(start_col, F.lit(days[0])),
        "last_day": F.least(F.date_sub(end_col, 1), F.lit(days[-1])),
    }


def _is_valid_on(day: Column) -> Column:
    return ~((F.col("valid_from") > day) | (F.col("valid_to") <= day)).eqNullSafe(True)
