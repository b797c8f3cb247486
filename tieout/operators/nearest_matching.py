"""Match equal amounts one-to-one across dates, nearest dates first.

The result is equivalent to greedy matching: sort all candidate pairs by distance in days,
transaction id and posting id, then keep each pair whose items are both still unmatched. The
candidate pairs are never enumerated.
"""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero
from tieout.functions.frames import alias_columns, all_not_null, union_by_name
from tieout.functions.kernels import pair_by_distance
from tieout.operators.ledger_items import (
    MATCH_KEY,
    is_posting,
    is_transaction,
    build_ledger_items,
)
from tieout.scaling.groups import SkewAwareGroups, explode_range, get_rows_per_task
from tieout.schemas import MONEY
from tieout.sources.scratch import materialize, materialize_step

_PAIRS_SCHEMA = "array<struct<txn_id: long, txn_day: int, gl_id: long, gl_day: int>>"


def _deduplicate_items(transactions: DataFrame, postings: DataFrame) -> DataFrame:
    """Return one item per side and id, dropping ids whose rows are not all exact duplicates.

    Columns not needed for matching, such as descriptions, are shuffled only as a row hash.
    """

    def with_row_hash(df: DataFrame, output_col: str) -> DataFrame:
        row = F.struct(*[F.col(name).cast("string") for name in df.columns])
        return df.withColumn(output_col, F.xxhash64(F.to_json(row)))

    items = build_ledger_items(
        with_row_hash(transactions, "txn_type"),
        with_row_hash(postings, "description"),
        with_text=True,
    )
    return (
        items.groupBy("side", "item_id")
        .agg(
            *[F.first(name).alias(name) for name in MATCH_KEY],
            (F.min("text") == F.max("text")).alias("all_copies"),
        )
        .where("all_copies")
    )


def match_items_nearest(
    transactions: DataFrame, postings: DataFrame, max_days: int = 5
) -> DataFrame:
    """Pair items with the same account, security and amount, dated at most ``max_days`` apart.

    Exact duplicates count once. Ids with conflicting rows and items with a null key are excluded.
    """
    keys = ("account_id", "security_id", "amount")
    is_complete = all_not_null(*MATCH_KEY)
    groups = SkewAwareGroups.measure(
        build_ledger_items(transactions, postings).where(is_complete), keys
    )
    items = _deduplicate_items(transactions, postings).where(is_complete)
    return pair_nearest(items, groups, max_days).select(
        "txn_id",
        "gl_id",
        "account_id",
        "security_id",
        F.col("amount").cast(MONEY),
        (F.col("gl_day") - F.col("txn_day")).alias("lag_days"),
    )


def pair_nearest(items: DataFrame, groups: SkewAwareGroups, max_days: int) -> DataFrame:
    """Pair items by nearest date within ``groups``. Keys must be non-null and ids unique per side.

    Each output row has the group keys plus both items' ids and days since the epoch: ``txn_id``,
    ``txn_day``, ``gl_id`` and ``gl_day``.
    """
    items = items.select(
        *groups.keys, "side", "item_id", F.unix_date("item_date").alias("day")
    )
    group_size = F.col("group_size")
    rows_per_task = get_rows_per_task(items.sparkSession)
    pair_dfs = []
    for distance in range(max_days + 1):
        with_sizes = materialize(
            groups.with_totals(
                items,
                group_size=F.count("*"),
                posting=F.max(_item_struct(is_posting())),
            )
        )
        small_groups = with_sizes.where(group_size.between(3, rows_per_task))
        pair_dfs.append(
            _pair_one_to_one_groups(
                with_sizes.where(group_size == 2), groups.keys, max_days
            )
        )
        pair_dfs.append(
            _pair_small_groups(small_groups, groups.keys, range(distance, max_days + 1))
        )

        large_groups = with_sizes.where(group_size > max(rows_per_task, 2)).select(
            items.columns
        )
        if large_groups.isEmpty():
            break
        # Pair large groups one distance at a time, since the remainder may then fit in a task.
        new_pairs = materialize_step(
            _pair_at_distance, large_groups, groups.keys, distance
        )
        pair_dfs.append(new_pairs)
        items = materialize(_get_unpaired_items(large_groups, new_pairs, groups.keys))
        groups = SkewAwareGroups.measure(items, groups.keys)
    return union_by_name(pair_dfs)


def _item_struct(side_filter: Column) -> Column:
    return F.when(side_filter, F.struct("item_id", "day"))


def _pair_one_to_one_groups(
    items: DataFrame, keys: Sequence[str], max_days: int
) -> DataFrame:
    """Pair groups with one item per side, the common case, without a Python UDF."""
    within_max_days = F.abs(F.col("posting.day") - F.col("day")) <= max_days
    return (
        items.where(is_transaction() & within_max_days)
        .select(*keys, "item_id", "day", "posting.*")
        .toDF(*keys, "txn_id", "txn_day", "gl_id", "gl_day")
    )


def _pair_small_groups(
    items: DataFrame, keys: Sequence[str], distances: Sequence[int]
) -> DataFrame:
    """Pair items with a pandas UDF. Each group must fit in a single task."""

    @F.pandas_udf(_PAIRS_SCHEMA)
    def pair_udf(transactions: pd.Series, postings: pd.Series) -> pd.Series:
        sides = [
            side.map(lambda group: [(item["item_id"], item["day"]) for item in group])
            for side in (transactions, postings)
        ]
        return pd.Series(
            [list(pair_by_distance(*group, distances)) for group in zip(*sides)]
        )

    sides = [
        F.collect_list(_item_struct(side_filter))
        for side_filter in (is_transaction(), is_posting())
    ]
    return (
        items.groupBy(*keys)
        .agg(pair_udf(*sides).alias("pairs"))
        .select(*keys, F.inline("pairs"))
    )


def _add_row_number(items: DataFrame, keys: Sequence[str]) -> DataFrame:
    return materialize(
        SkewAwareGroups.measure(items, keys).with_row_number(
            items, ["item_id"], "number"
        )
    )


def _pair_at_distance(
    items: DataFrame, keys: Sequence[str], distance: int
) -> DataFrame:
    """Pair items exactly ``distance`` days apart in groups too large for a single task.

    When a transaction day and a posting day are each other's only candidate, their items are
    joined on row number. Only days with competing candidates need the iterative
    ``_pair_in_blocks``.
    """
    days = items.select(*keys, "side", "day").distinct()
    txn_days = days.where(is_transaction()).select(
        *keys,
        *alias_columns(
            txn_day=F.col("day"), gl_day=F.explode(_candidate_days(distance))
        ),
    )
    gl_days = days.where(is_posting()).select(*keys, F.col("day").alias("gl_day"))
    candidate_counts = [
        F.count("*").over(Window.partitionBy(*keys, day_col))
        for day_col in ("txn_day", "gl_day")
    ]
    day_pairs = materialize(
        txn_days.join(gl_days, [*keys, "gl_day"]).withColumn(
            "contested", F.greatest(*candidate_counts) > 1
        )
    )

    def get_items_by_side(selected_days: DataFrame) -> list[DataFrame]:
        return [
            items.where(side_filter).join(
                selected_days.withColumnRenamed(day_col, "day"), [*keys, "day"], "semi"
            )
            for side_filter, day_col in (
                (is_transaction(), "txn_day"),
                (is_posting(), "gl_day"),
            )
        ]

    uncontested = day_pairs.where("NOT contested")
    contested = day_pairs.where("contested")
    ranked = _add_row_number(
        union_by_name(get_items_by_side(uncontested)), [*keys, "side", "day"]
    )

    def select_ranked_side(side_filter: Column, prefix: str) -> DataFrame:
        renames = {"item_id": f"{prefix}_id", "day": f"{prefix}_day"}
        return ranked.where(side_filter).withColumnsRenamed(renames).drop("side")

    pairs = (
        select_ranked_side(is_transaction(), "txn")
        .join(uncontested, [*keys, "txn_day"])
        .join(select_ranked_side(is_posting(), "gl"), [*keys, "gl_day", "number"])
        .drop("contested", "number")
    )
    if contested.isEmpty():
        return pairs
    return union_by_name(
        [pairs, _pair_in_blocks(*get_items_by_side(contested), keys, distance)]
    )


def _candidate_days(distance: int) -> Column:
    return F.array(*[F.col("day") + lag for lag in {-distance, distance}])


def _pair_in_blocks(
    transactions: DataFrame, postings: DataFrame, keys: Sequence[str], distance: int
) -> DataFrame:
    """Pair items where a transaction or posting has two candidate days, by fixed-point iteration.

    Transactions are split into blocks by id. Each day's postings are consumed in id order, so a
    block only needs its offset: the number of postings consumed by earlier blocks. Blocks run in
    parallel on estimated offsets, and their results give the next estimate. Only blocks whose
    offsets changed are recomputed. The first block is correct immediately and each iteration
    finalizes at least one more, so the result is exact once the offsets stop changing. Iterations
    materialize only counts; the pairs are produced at the end.
    """
    rows_per_block = max(get_rows_per_task(transactions.sparkSession) // 3, 1)
    day_keys = [*keys, "day"]
    block_keys = [*keys, "block"]
    transactions = _add_row_number(transactions, keys).withColumn(
        "block", F.expr(f"(number - 1) DIV {rows_per_block}")
    )
    postings = _add_row_number(postings, day_keys)
    offset, consumed = F.col("gone"), F.col("taken")

    def pair_with_offsets(offsets: DataFrame) -> DataFrame:
        candidate_rows = explode_range(
            offsets, offset + 1, offset + F.col("wanted"), "number"
        )
        block_txns = transactions.join(offsets, block_keys, "semi")
        block_postings = candidate_rows.join(postings, [*day_keys, "number"])
        return _pair_small_groups(
            union_by_name([block_txns, block_postings]), block_keys, [distance]
        )

    def update_offsets(counts: DataFrame) -> DataFrame:
        consumed_before = (
            F.sum(consumed).over(Window.partitionBy(day_keys).orderBy("block"))
            - consumed
        )
        new_offset = F.least(consumed_before, F.col("queued"))
        updated = counts.withColumns(
            {"gone": new_offset, "stale": ~new_offset.eqNullSafe(offset)}
        )
        block_is_stale = F.max("stale").over(Window.partitionBy(block_keys))
        return materialize(updated.withColumn("stale", block_is_stale))

    offsets = update_offsets(
        transactions.withColumn("day", F.explode(_candidate_days(distance)))
        .groupBy(*day_keys, "block")
        .agg(
            *alias_columns(
                wanted=F.count("*"), taken=F.count("*"), gone=F.lit(None).cast("long")
            )
        )
        .join(postings.groupBy(day_keys).agg(F.count("*").alias("queued")), day_keys)
    )
    while not (stale_offsets := offsets.where("stale")).isEmpty():
        counts = (
            pair_with_offsets(stale_offsets)
            .groupBy(*block_keys, F.col("gl_day").alias("day"))
            .count()
        )
        new_consumed = F.when(F.col("stale"), or_zero("count")).otherwise(consumed)
        updated_counts = offsets.join(counts, [*block_keys, "day"], "left").withColumn(
            "taken", new_consumed
        )
        offsets = update_offsets(updated_counts.drop("count"))
    return pair_with_offsets(offsets).drop("block")


def _get_unpaired_items(
    items: DataFrame, pairs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return union_by_name(
        items.where(side_filter).join(
            pairs.select(*keys, F.col(id_col).alias("item_id")),
            [*keys, "item_id"],
            "left_anti",
        )
        for side_filter, id_col in (
            (is_transaction(), "txn_id"),
            (is_posting(), "gl_id"),
        )
    )
