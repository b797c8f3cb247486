"""General-purpose helpers for rows and DataFrames."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in columns])


def alias_columns(**expressions: Column) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` and ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def build_map(entries: Mapping[object, Column]) -> Column:
    """Build a map column with literal keys."""
    return F.create_map(
        *[part for key, value in entries.items() for part in (F.lit(key), value)]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sort_if(ordered: bool, df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort only if ``ordered`` is true, since a global sort adds a shuffle.

    Ties are broken by partition ID to avoid skew, as equal sort keys would otherwise all go to a
    single task.
    """
    return df.orderBy(*sort_cols, F.spark_partition_id()) if ordered else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with null-safe equality on the join keys. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_other_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )
