"""Shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, with no hash ring or lookup table.
When shards are added, only the rows assigned to the new shards move: one in ``n + 1`` when going
from ``n`` to ``n + 1`` shards.

Keys are hashed as strings, so widening a key's type does not change its shard. Rows with the same
key go to the same shard, and all nulls count as one key. Output columns replace input columns of
the same name. Empty input produces an empty result.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.expressions import unique_column_name
from tieout.sources.scratch import materialize

# The multiplier of the published algorithm's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)
# Number of low bits in monotonically_increasing_id() that hold the row index within a partition.
_ROW_BITS = 33


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key. Takes about ``ln(n_shards)`` jumps per key."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_indices):
        states = states * _LCG_MULTIPLIER + np.uint64(1)
        targets = (shards[active_indices] + 1) * (
            2.0**31 / ((states >> np.uint64(33)) + 1.0)
        )
        in_range = targets < n_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shards[active_indices] = targets[in_range]
    return shards


def compute_shard(key_col: str, n_shards: int) -> Column:
    """Return the shard for a key column, from 0 to ``n_shards - 1``."""
    if n_shards < 1:
        raise ValueError("there must be at least one shard")

    @F.arrow_udf("int")
    def jump_hash_udf(digests: pa.Array) -> pa.Array:
        return pa.array(jump_hash(digests.to_numpy(), n_shards))

    return jump_hash_udf(F.xxhash64(F.col(key_col).cast("string")))


def assign_shards(
    df: DataFrame, n_shards: int, key_col: str = "doc_id", ties: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Slots are ordered by key, nulls first, then by the tiebreaker columns in ``ties``. Rows that
    tie on all of them get consecutive slots in arbitrary order. No task has to hold a whole shard:
    each numbers one range partition and adds the shard's row count from earlier partitions.
    """
    row_id_col, partition_col, offset_col = (
        unique_column_name(df, name) for name in ("place", "stretch", "shift")
    )
    sorted_df = _sort_by_shard(df, n_shards, key_col, ties)
    # Materialize, or Spark would resample the range bounds for each of the two consumers.
    indexed_df = materialize(
        sorted_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn(
        partition_col, F.shiftright(row_id_col, _ROW_BITS)
    )
    n_preceding = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy(partition_col)
    ) - F.col("n_rows")
    offsets_df = (
        indexed_df.groupBy("shard", partition_col)
        .agg(F.count("*").alias("n_rows"), F.min(row_id_col).alias("first"))
        .select(
            "shard", partition_col, (n_preceding - F.col("first")).alias(offset_col)
        )
    )
    # Safe to broadcast: there is at most one offset per shuffle partition plus one per shard.
    return (
        indexed_df.join(F.broadcast(offsets_df), ["shard", partition_col])
        .withColumn("slot", F.col(row_id_col) + F.col(offset_col))
        .drop(row_id_col, partition_col, offset_col)
    )


def find_moved_rows(
    df: DataFrame, n_before: int, n_after: int, key_col: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``new_shard`` when the shard count changes."""
    shard_columns = {
        "shard": compute_shard(key_col, n_before),
        "new_shard": compute_shard(key_col, n_after),
    }
    return df.withColumns(shard_columns).filter(F.col("shard") != F.col("new_shard"))


def write_shards(
    df: DataFrame, output_dir: str, n_shards: int, key_col: str = "doc_id"
) -> None:
    """Write sorted Parquet files to a new directory, partitioned as ``shard=N``."""
    _sort_by_shard(df, n_shards, key_col, ()).write.partitionBy("shard").parquet(
        output_dir
    )


def _sort_by_shard(
    df: DataFrame, n_shards: int, key_col: str, ties: Sequence[str]
) -> DataFrame:
    """Range-partition and sort rows by shard, key and tiebreakers.

    The input partition id is the final range key, so a skewed key is spread across tasks.
    """
    sort_cols = ["shard", key_col, *ties]
    return (
        df.withColumn("shard", compute_shard(key_col, n_shards))
        .repartitionByRange(*sort_cols, F.spark_partition_id())
        .sortWithinPartitions(*sort_cols)
    )
