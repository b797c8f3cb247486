"""Skew-aware window functions and joins.

Spark processes each window partition in a single task and cannot split skewed keys in a full
outer join. ``SkewAwareGroups.measure`` detects hot keys with a scan that shuffles only counts.
Other keys use the standard plan, while hot keys use a longer plan that distributes them across
tasks. Both plans return the same rows, so skew detection affects performance but never results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero
from tieout.functions.frames import join_null_safe, alias_columns, union_by_name
from tieout.sources.scratch import materialize

ROWS_PER_TASK_SETTING = "spark.tieout.groupRowsPerTask"
_DEFAULT_ROWS_PER_TASK = 100_000

# Up to this many hot groups, key hashes are inlined in the plan and per-group rows are broadcast.
MAX_LISTED_GROUPS = 4096
_FREQUENT_ITEM_COUNTERS = 4 * MAX_LISTED_GROUPS
# Expected number of sampled rows for a group at the hot threshold when sizes are estimated.
_SAMPLES_PER_HOT_GROUP = 64
# Target partition size, as a multiple of the largest group that a single task processes.
_GROUPS_PER_PARTITION = 4


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count up to which a group is always processed by a single task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def compute_num_partitions(rows: DataFrame) -> int:
    """Return a partition count that bounds the rows per task. Triggers a count action."""
    return (
        rows.count() // (_GROUPS_PER_PARTITION * get_rows_per_task(rows.sparkSession))
        + 1
    )


class MergeableAggregate(NamedTuple):
    """An aggregate function and a combiner for two partial results, either of which may be null."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


SUM = MergeableAggregate(
    F.sum, lambda left, right: F.coalesce(left + right, left, right)
)
MAX = MergeableAggregate(F.max, F.greatest)
MIN = MergeableAggregate(F.min, F.least)


@dataclass(frozen=True)
class SkewAwareGroups:
    """Grouping columns and the hashes of hot keys, whose groups are too large for one task.

    A small set of hashes is held in ``listed``. A larger set is held in the ``stored`` DataFrame,
    in which case no broadcast hints are applied. ``colocated`` indicates that the rows are
    already partitioned by these keys or by coarser ones.
    """

    keys: tuple[str, ...]
    listed: tuple[int, ...] = ()
    stored: DataFrame | None = None
    colocated: bool = False

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str], min_rows: int | None = None
    ) -> Self:
        """Detect groups with more than ``min_rows`` rows in a table of any size. Triggers Spark jobs.

        Keys are first counted in a fixed number of hash buckets. A bucket's count is an upper
        bound on the size of its groups, so only keys in large buckets are counted individually.
        If those are too many to shuffle cheaply, group sizes are estimated by sampling, which
        misses a group of twice the threshold with a probability below one in a billion.
        The result is also valid for any subset or aggregate of ``rows``, as its groups are no larger.
        """
        keys = tuple(keys)
        min_rows = min_rows or get_rows_per_task(rows.sparkSession)
        key_hash = F.xxhash64(*keys)
        bucket = F.pmod(key_hash, F.lit(_FREQUENT_ITEM_COUNTERS))
        bucket_counts = dict(_counts_above(rows, bucket, min_rows).collect())
        if not bucket_counts:
            return cls(keys)
        candidates_df = rows.select(
            key_hash.alias("_hot"), bucket.alias("counter")
        ).filter(f"counter IN ({', '.join(map(str, bucket_counts))})")
        if (
            sum(bucket_counts.values()) > MAX_LISTED_GROUPS * min_rows
            and min_rows > _SAMPLES_PER_HOT_GROUP
        ):
            candidates_df = candidates_df.sample(
                _SAMPLES_PER_HOT_GROUP / min_rows, seed=0
            )
            min_rows = _SAMPLES_PER_HOT_GROUP
        hot_keys_df = materialize(
            _counts_above(candidates_df, F.col("_hot"), min_rows).drop("count")
        )
        hot_keys = hot_keys_df.head(MAX_LISTED_GROUPS + 1)
        if len(hot_keys) > MAX_LISTED_GROUPS:
            return cls(keys, stored=hot_keys_df)
        return cls(keys, listed=tuple(key for (key,) in hot_keys))

    @property
    def hot(self) -> bool:
        """Whether any group is too large for one task."""
        return bool(self.listed) or self.stored is not None

    def subdivide(self, rows: DataFrame, *extra_keys: str) -> Self:
        """Add grouping columns, rerunning skew detection only if a current group is hot."""
        keys = (*self.keys, *extra_keys)
        return self.measure(rows, keys) if self.hot else replace(self, keys=keys)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into those with non-skewed keys and those with hot keys."""
        key_hash = F.xxhash64(*self.keys)
        if self.stored is not None:
            join_condition = key_hash == F.col("_hot")
            return rows.join(self.stored, join_condition, "anti"), rows.join(
                self.stored, join_condition, "semi"
            )
        is_hot = key_hash.isin(*self.listed)
        return rows.filter(~is_hot), rows.filter(is_hot)

    def broadcast_if_few(self, per_group_df: DataFrame) -> DataFrame:
        """Broadcast a DataFrame with about one row per hot group, if there are few hot groups."""
        return F.broadcast(per_group_df) if self.stored is None else per_group_df

    def apply(
        self, rows: DataFrame, transform: Callable[[DataFrame, Self], DataFrame]
    ) -> DataFrame:
        """Apply a transformation whose steps each operate within these groups or finer ones.

        Non-skewed groups are shuffled once for all steps. Hot groups are transformed separately
        and are materialized first because their plans read them more than once.
        """
        if self.colocated:
            return transform(rows, self)
        if not self.hot:
            return transform(
                rows.repartition(*self.keys), replace(self, colocated=True)
            )
        normal_df, hot_df = self.split(rows)
        return union_by_name(
            [
                SkewAwareGroups(self.keys).apply(normal_df, transform),
                transform(materialize(hot_df), self),
            ]
        )

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add aggregate columns computed over each row's entire group."""
        window = Window.partitionBy(*self.keys)
        window_exprs = {
            name: agg_expr.over(window) for name, agg_expr in aggregates.items()
        }
        if not self.hot:
            return rows.withColumns(window_exprs)
        normal_df, hot_df = self.split(rows)
        hot_df = materialize(hot_df)
        totals_df = self.broadcast_if_few(
            hot_df.groupBy(*self.keys).agg(*alias_columns(**aggregates))
        )
        return union_by_name(
            [
                normal_df.withColumns(window_exprs),
                join_null_safe(hot_df, totals_df, self.keys, "inner"),
            ]
        )

    def with_preceding(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        output_col: str,
        agg: MergeableAggregate,
        value: Column,
    ) -> DataFrame:
        """Add a running aggregate of ``value`` over each group's preceding rows (null for the first).

        ``order_by`` must have no ties. Hot groups are range-partitioned in that order, and each
        range's running aggregate is combined with the aggregate of all preceding ranges.
        """
        window_expr = agg.aggregate(value).over(
            _preceding_rows_window(self.keys, order_by)
        )
        if not self.hot:
            return rows.withColumn(output_col, window_expr)
        normal_df, hot_df = self.split(rows)
        range_keys = (*self.keys, "_range")
        # Materialize, or Spark would resample the range boundaries for each of the two consumers.
        partitioned_df = materialize(
            hot_df.repartitionByRange(*self.keys, *order_by).withColumn(
                "_range", F.spark_partition_id()
            )
        )
        prior_ranges_agg = agg.aggregate(F.col("_carried")).over(
            _preceding_rows_window(self.keys, ["_range"])
        )
        offsets_df = (
            partitioned_df.groupBy(*range_keys)
            .agg(agg.aggregate(value).alias("_carried"))
            .withColumn("_carried", prior_ranges_agg)
        )
        within_range_agg = agg.aggregate(value).over(
            _preceding_rows_window(range_keys, order_by)
        )
        # There is at most one offset row per shuffle partition plus one per hot group.
        hot_result_df = (
            join_null_safe(
                partitioned_df, self.broadcast_if_few(offsets_df), range_keys, "inner"
            )
            .withColumn(output_col, agg.combine(F.col("_carried"), within_range_agg))
            .drop("_range", "_carried")
        )
        return union_by_name(
            [normal_df.withColumn(output_col, window_expr), hot_result_df]
        )

    def with_row_number(
        self, rows: DataFrame, order_by: Sequence[Column | str], output_col: str
    ) -> DataFrame:
        """Add a 1-based row number within each group. Only exact duplicates may tie in ``order_by``."""
        row_number = (
            F.row_number()
            .over(Window.partitionBy(*self.keys).orderBy(*order_by))
            .cast("long")
        )
        if not self.hot:
            return rows.withColumn(output_col, row_number)
        normal_df, hot_df = self.split(rows)
        distinct_df = _deduplicate_with_counts(hot_df, "_copies")
        offsets_df = self.with_preceding(
            distinct_df, order_by, "_before", SUM, F.col("_copies")
        )
        offset = or_zero("_before")
        numbered_df = explode_range(
            offsets_df, offset + 1, offset + F.col("_copies"), output_col
        )
        return union_by_name(
            [
                normal_df.withColumn(output_col, row_number),
                numbered_df.drop("_copies", "_before"),
            ]
        )

    def full_join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Perform a full outer join on the keys. Null keys never match.

        Hot keys use an inner join, which adaptive query execution (AQE) can split on both sides.
        Exact duplicates are collapsed before the join and expanded afterwards, so a downstream
        filter can drop them all at once. Unmatched rows come from an anti join against the other
        side's distinct hot keys.
        """
        keys = list(self.keys)
        if not self.hot:
            return left.join(right, keys, "full")
        left, hot_left = self.split(left)
        right, hot_right = self.split(right)
        distinct_df = _join_distinct_with_counts(hot_left, hot_right, keys, "_copies")
        expanded_df = explode_range(distinct_df, F.lit(1), F.col("_copies"), "_copy")
        unmatched_dfs = [
            df.join(
                self.broadcast_if_few(other_df.select(keys).distinct()),
                keys,
                "left_anti",
            )
            for df, other_df in ((hot_left, hot_right), (hot_right, hot_left))
        ]
        matched_df = expanded_df.drop("_copies", "_copy")
        return union_by_name(
            [left.join(right, keys, "full"), matched_df, *unmatched_dfs]
        )

    def weighted_join(
        self, left: DataFrame, right: DataFrame, weight_col: str
    ) -> DataFrame:
        """Inner join on the keys, with ``weight_col`` counting the identical pairs each row represents.

        Exact duplicates of rows with a hot key are collapsed before the join and never expanded.
        """
        keys = list(self.keys)
        unit_weight = F.lit(1).cast("long")
        if not self.hot:
            return left.join(right, keys).withColumn(weight_col, unit_weight)
        left, hot_left = self.split(left)
        right, hot_right = self.split(right)
        distinct_df = _join_distinct_with_counts(hot_left, hot_right, keys, weight_col)
        return union_by_name(
            [left.join(right, keys).withColumn(weight_col, unit_weight), distinct_df]
        )


def explode_range(
    rows: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive, splitting long ranges across tasks."""
    chunk_size = get_rows_per_task(rows.sparkSession)
    chunk_start = F.col(output_col)
    chunks_df = rows.withColumn(
        output_col, F.explode(F.sequence(first, last, F.lit(chunk_size)))
    )
    # An explicit partition count stops AQE from coalescing chunks that are small only until exploded.
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chunks_df.repartition(n_partitions, *chunks_df.columns).withColumn(
        output_col,
        F.explode(F.sequence(chunk_start, F.least(chunk_start + chunk_size - 1, last))),
    )


def _deduplicate_with_counts(rows: DataFrame, count_col: str) -> DataFrame:
    return rows.groupBy(rows.columns).agg(F.count("*").alias(count_col))


def _join_distinct_with_counts(
    left: DataFrame, right: DataFrame, keys: list[str], count_col: str
) -> DataFrame:
    joined_df = _deduplicate_with_counts(left, "_left").join(
        _deduplicate_with_counts(right, "_right"), keys
    )
    return joined_df.withColumn(count_col, F.col("_left") * F.col("_right")).drop(
        "_left", "_right"
    )


def _counts_above(rows: DataFrame, group_key: Column, threshold: int) -> DataFrame:
    return rows.groupBy(group_key).count().filter(F.col("count") > threshold)


def _preceding_rows_window(
    keys: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
