"""Approximate data profiling statistics, for calibrating thresholds and sizing jobs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.frames import build_map, alias_columns, all_not_null
from tieout.operators.ledger import two_sided_break_amount
from tieout.operators.price_checks import price_gap

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error of a quantile is at most 1/2000 of the row count. Distinct counts are exact up to
# 2^14 and have a standard error of 0.8% beyond that.
_QUANTILE_ACCURACY = 2000
_SKETCH_WEIGHT_BITS = 14
# Sampling a sketch at this many evenly spaced ranks adds the same amount of rank error again.
_POINTS_PER_SKETCH = 1000


def _approx_quantiles(value_col: str) -> dict[str, Column]:
    estimates = F.percentile_approx(
        value_col, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return {name: estimates[index] for index, name in enumerate(QUANTILES)}


def _compute_weighted_quantiles(
    df: DataFrame, key_col: str, value_col: str, weight_col: str
) -> DataFrame:
    """Return the total weight and approximate frequency-weighted quantiles for each key.

    Spark's quantile sketch does not support weights, so each weight is decomposed into powers of
    two and the value is added to one sketch per set bit. The sketches for a key (at most 63) are
    then merged by sampling them at evenly spaced ranks.
    """
    weight, bit = F.col(weight_col), F.col("bit")
    bit_positions = F.sequence(F.lit(0), F.length(F.bin(weight)) - 1)
    set_bits = F.filter(bit_positions, lambda pos: F.getbit(weight, pos) == 1)
    ranks = (f"{(i + 0.5) / _POINTS_PER_SKETCH}D" for i in range(_POINTS_PER_SKETCH))
    points = F.percentile_approx(
        value_col, F.expr(f"array({', '.join(ranks)})"), _QUANTILE_ACCURACY
    )

    key_window = Window.partitionBy(key_col)
    cdf = F.sum("mass").over(key_window.orderBy(value_col)) / F.sum("mass").over(
        key_window
    )
    estimates = {
        name: F.min(F.when(F.col("share") >= quantile, F.col(value_col)))
        for name, quantile in QUANTILES.items()
    }
    return (
        df.select(key_col, value_col, F.explode(set_bits).alias("bit"))
        .groupBy(key_col, bit)
        .agg(
            F.call_function("shiftleft", F.count("*"), bit).alias(weight_col),
            points.alias("points"),
        )
        .select(key_col, weight_col, F.posexplode("points").alias("point", value_col))
        .withColumn("mass", weight.cast("double"))
        .withColumn("share", cdf)
        .groupBy(key_col)
        .agg(
            F.sum(F.when(F.col("point") == 0, weight)).alias(weight_col),
            *alias_columns(**estimates),
        )
    )


def estimate_price_gap_quantiles(
    pairs: DataFrame, security_master: DataFrame
) -> DataFrame:
    """Estimate quantiles of the non-zero percentage gaps between the feeds, per asset class.

    Each row of ``pairs`` is weighted by ``n_pairs`` rather than replicated.
    """
    vendor_price = F.col("vendor_price")
    gap_pct = F.abs(price_gap()).cast("double") * 100 / vendor_price.cast("double")
    gaps = (
        pairs.filter((vendor_price > 0) & (price_gap() != 0))
        .select("security_id", *alias_columns(gap_pct=gap_pct, n_gaps=F.col("n_pairs")))
        .join(security_master, "security_id", "left")
    )
    return _compute_weighted_quantiles(gaps, "asset_class", "gap_pct", "n_gaps")


def estimate_break_size_quantiles(cells: DataFrame) -> DataFrame:
    """Estimate quantiles of the absolute two-sided ledger break amounts, per month."""
    # Cap at the true maximum: the sketch stores doubles, which can round a very large break up.
    estimates = {
        name: F.least(value, F.max("size"))
        for name, value in _approx_quantiles("size").items()
    }
    return (
        cells.withColumn("size", F.abs(two_sided_break_amount()))
        .filter(F.col("size") > 0)
        .groupBy(F.trunc("recon_date", "month").alias("month_start"))
        .agg(*alias_columns(n_breaks=F.count("*"), max_size=F.max("size"), **estimates))
    )


def active_counts_approx(transactions: DataFrame) -> DataFrame:
    """Estimate distinct active accounts, securities and holdings per day, month and overall.

    The table is scanned once to build daily theta sketches, which are merged for longer periods.
    A merged sketch retains the lowest hashes, so row order and duplicates do not affect it.
    """
    hashed_keys = {
        "n_accounts": F.xxhash64("account_id"),
        "n_securities": F.xxhash64("security_id"),
        "n_holdings": F.xxhash64("account_id", "security_id"),
    }
    txn_date = F.col("txn_date")
    periods = build_map(
        {"DAY": txn_date, "MONTH": F.trunc(txn_date, "month"), "ALL": F.lit(None)}
    )
    sketches = {
        name: F.theta_sketch_agg(key, _SKETCH_WEIGHT_BITS)
        for name, key in hashed_keys.items()
    }
    estimates = {
        name: F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_WEIGHT_BITS))
        for name in hashed_keys
    }
    return (
        transactions.filter(all_not_null("txn_date", "account_id", "security_id"))
        .groupBy("txn_date")
        .agg(*alias_columns(n_rows=F.count("*"), **sketches))
        .select("*", F.explode(periods).alias("level", "period_start"))
        .groupBy("level", "period_start")
        .agg(*alias_columns(n_rows=F.sum("n_rows"), **estimates))
    )
