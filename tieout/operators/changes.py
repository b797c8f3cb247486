"""Deduplicate delivered rows and build version history for stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.frames import all_not_null
from tieout.scaling.groups import MAX, MIN, SkewAwareGroups
from tieout.sources.deliveries import ARRIVAL_COLUMNS


def get_latest_records(
    df: DataFrame, key: Sequence[str], ties: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per non-null key, by receipt time, file, line and then ``ties``."""
    latest = F.max_by(F.struct(*df.columns), F.struct(*ARRIVAL_COLUMNS, *ties))
    return (
        df.filter(all_not_null(*key))
        .groupBy(*key)
        .agg(latest.alias("row"))
        .select("row.*")
    )


def build_version_history(snapshots: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history from snapshots, adding ``version_no`` and ``valid_to``.

    ``snapshots`` has one row per key and ``valid_from``, with null treated as the oldest. A row
    starts a new version if any of its other columns differs from the previous row for that key.
    """
    attributes = [name for name in snapshots.columns if name not in (key, "valid_from")]
    valid_from = F.col("valid_from")
    state = F.struct(*attributes)
    key_groups = SkewAwareGroups.measure(snapshots, [key])
    dated_state = F.struct(valid_from, state.alias("state"))
    changed_rows = (
        key_groups.with_preceding(snapshots, [valid_from], "previous", MAX, dated_state)
        .filter(~state.eqNullSafe(F.col("previous.state")))
        .drop("previous")
    )
    versions = key_groups.with_row_number(changed_rows, [valid_from], "version_no")
    history = key_groups.with_preceding(
        versions, [valid_from.desc()], "valid_to", MIN, valid_from
    )
    return history.select(
        key, F.col("version_no").cast("int"), *attributes, valid_from, "valid_to"
    )
