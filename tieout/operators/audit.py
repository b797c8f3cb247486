"""Monetary-unit sampling of ledger postings for auditors."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import decimal_lit, or_zero, to_cents
from tieout.functions.frames import alias_columns
from tieout.scaling.groups import SUM, SkewAwareGroups
from tieout.schemas import MONEY_DIFFERENCE
from tieout.sources.scratch import materialize

# IDs that differ only in this many low bits form a block, whose total in cents fits in a long.
_BLOCK_BITS = 15


def _posting_weights(postings: DataFrame) -> DataFrame:
    """Return each posting's weight in ``cents``, its block and the running total ``in_block``."""
    cents = to_cents(F.abs(or_zero("debit")) + F.abs(or_zero("credit")))
    return (
        postings.groupBy("gl_id")
        .agg(F.max(cents).alias("cents"))
        .withColumn("block", F.shiftright("gl_id", _BLOCK_BITS))
        .withColumn(
            "in_block",
            F.sum("cents").over(Window.partitionBy("block").orderBy("gl_id")),
        )
    )


def _block_offsets(weights: DataFrame) -> DataFrame:
    """Return the cumulative cents ``before`` each block. Only block totals are summed globally."""
    block_totals = weights.groupBy("block").agg(
        *alias_columns(total=F.sum("cents").cast("decimal(20,0)"), ledger=F.lit(0))
    )
    offsets = SkewAwareGroups.measure(block_totals, ["ledger"]).with_preceding(
        block_totals, ["block"], "before", SUM, F.col("total")
    )
    return offsets.select("block", or_zero("before").alias("before"))


def audit_sample(
    postings: DataFrame,
    interval: Decimal = Decimal(1_000_000),
    start: Decimal = Decimal(500_000),
) -> DataFrame:
    """Sample postings at ``start`` and every ``interval`` thereafter along their cumulative weight.

    A posting's weight is its absolute debit plus its absolute credit, so larger postings are more
    likely to be selected and any of ``interval`` or more always is. The sample is deterministic.
    """
    if not 0 < start <= interval or start * 100 % 1 or interval * 100 % 1:
        raise ValueError(
            f"need whole cents with 0 < start <= interval, not {start} and {interval}"
        )
    interval_cents = int(interval * 100)
    shift_cents = int((interval - start) * 100)

    def count_sample_points(position: Column) -> Column:
        return F.call_function("div", F.col("phase") + position, F.lit(interval_cents))

    weights = materialize(_posting_weights(postings))
    phase = ((F.col("before") + shift_cents) % interval_cents).cast("long")
    cents = F.col("cents")
    running_cents = F.col("in_block")
    one_cent = decimal_lit("0.01")
    return (
        weights.join(_block_offsets(weights).withColumn("phase", phase), "block")
        .select(
            "gl_id",
            (cents * one_cent).cast(MONEY_DIFFERENCE).alias("weight"),
            ((F.col("before") + running_cents) * one_cent)
            .cast("decimal(28,2)")
            .alias("cumulative_weight"),
            (
                count_sample_points(running_cents)
                - count_sample_points(running_cents - cents)
            ).alias("n_hits"),
        )
        .filter(F.col("n_hits") > 0)
    )
