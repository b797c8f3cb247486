"""Run each rule in ``clearing_rules`` as its own Spark plan, for scopes too large for one task.

The matches are the same as with in-memory clearing. Lots are summed and equal amounts counted
before any search, so a task receives one row per day, or one security's distinct amounts on two days.
"""

from collections import Counter
from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import sum_amounts, to_cents
from tieout.functions.frames import alias_columns, all_not_null, union_by_name
from tieout.functions.kernels import (
    match_daily_totals,
    lags_nearest_first,
    extract_split_matches,
)
from tieout.operators.clearing_rules import (
    BALANCE,
    CANCEL,
    PAIR,
    SIDES,
    SPLIT,
    ClearingRule,
)
from tieout.operators.ledger_items import (
    POSTING,
    TRANSACTION,
    is_posting,
    is_transaction,
)
from tieout.operators.nearest_matching import pair_nearest
from tieout.scaling.groups import SkewAwareGroups, compute_num_partitions
from tieout.sources.scratch import materialize, materialize_step

# Each entry allocates items of equal amount to matches: ``per_set`` each, from row number ``first``.
_LOT_USAGE_SCHEMA = "array<struct<first: long, per_set: long, kind: string>>"


def clear_in_stages(items: DataFrame, rules: Sequence[ClearingRule]) -> DataFrame:
    """Add each numbered item's clearing ``rule`` and ``lead``, the lowest number in its match."""
    matchers = {
        PAIR: _match_equal_lots,
        CANCEL: _match_reversals,
        SPLIT: _parts_of_lots,
        BALANCE: _match_balanced_days,
    }
    cleared = []
    for rule in rules:
        stage_result = materialize_step(matchers[rule.method], items, rule.scope, rule)
        stage_result = stage_result.select(*items.columns, "match")
        matched = stage_result.where(all_not_null("match"))
        match_leads = matched.groupBy("match").agg(
            *alias_columns(lead=F.min("number"), rule=F.lit(rule.name))
        )
        cleared.append(matched.join(materialize(match_leads), "match").drop("match"))
        items = stage_result.where(~all_not_null("match")).drop("match")
    return union_by_name([*cleared, items])


def _pair_nearest_lots(lots: DataFrame, keys: list[str], max_days: int) -> DataFrame:
    """Pair lots of equal amount by nearest date and return the ``match`` key of each paired ``lot``."""
    pairs = pair_nearest(
        lots, SkewAwareGroups.measure(lots, [*keys, "amount"]), max_days
    )
    lot_id = F.explode(F.array("txn_id", "gl_id"))
    match_key = F.struct("account_id", "txn_id")
    return pairs.select("account_id", *alias_columns(lot=lot_id, match=match_key))


def _match_equal_lots(
    items: DataFrame, scope: list[str], rule: ClearingRule
) -> DataFrame:
    lot_key = [*scope, "side", "item_date", "own"]
    single_item_key = F.when(
        F.col("side").isin(*rule.single), F.col("number")
    ).otherwise(0)
    keyed_items = items.withColumn("own", single_item_key)
    lots = materialize(
        keyed_items.where(all_not_null(*scope))
        .groupBy(lot_key)
        .agg(*alias_columns(amount=sum_amounts("amount"), item_id=F.min("number")))
    )
    matches = lots.select(*lot_key, F.col("item_id").alias("lot")).join(
        _pair_nearest_lots(lots, scope, rule.max_days), ["account_id", "lot"]
    )
    return keyed_items.join(materialize(matches), lot_key, "left")


def _match_reversals(
    items: DataFrame, scope: list[str], rule: ClearingRule
) -> DataFrame:
    amount = F.col("amount")
    # The matcher requires two sides and non-null keys, so relabel debits as transactions and
    # wrap the nullable security id in a struct.
    matcher_columns = {
        "side": F.when(amount > 0, TRANSACTION).otherwise(POSTING),
        "security_id": F.struct("security_id"),
        "amount": F.abs(amount),
        "item_id": F.col("number"),
    }
    postings = items.where(is_posting() & (amount != 0)).withColumns(matcher_columns)
    matches = _pair_nearest_lots(postings, scope, rule.max_days).withColumnRenamed(
        "lot", "number"
    )
    return items.join(matches, ["account_id", "number"], "left")


def _parts_of_lots(items: DataFrame, scope: list[str], rule: ClearingRule) -> DataFrame:
    """Match subsets of transaction and posting lots with equal totals, one lag at a time.

    For a given lag, each transaction day maps to one posting day, so all days run in parallel.
    """

    def allocate_split_matches(group: pa.Table) -> pa.Table:
        is_fully_allocated = pc.equal(group["used"], group["count"])
        available = group.filter(pc.invert(is_fully_allocated))
        rows = {(row["side"], row["cents"]): row for row in available.to_pylist()}
        days = sorted({(row["side"], row["day"]) for row in rows.values()})
        lots = {side: Counter() for side in SIDES}
        for (side, cents), row in rows.items():
            lots[side][cents] = row["count"] - row["used"]
        for match_no, (*amounts_by_side, n_repeats) in enumerate(
            extract_split_matches(*lots.values())
        ):
            for side, side_amounts in zip(SIDES, amounts_by_side):
                for cents, per_set in side_amounts.items():
                    row = rows[side, cents]
                    allocation = {
                        "first": row["used"] + 1,
                        "per_set": per_set,
                        "kind": f"{days} {match_no}",
                    }
                    row.update(
                        used=row["used"] + per_set * n_repeats,
                        uses=[*row["uses"], allocation],
                    )
        updated = pa.Table.from_pylist(list(rows.values()), group.schema)
        return pa.concat_tables(
            [group.filter(is_fully_allocated), updated]
        ).combine_chunks()

    amount_key = [*scope, "side", "day", "cents"]
    day = F.unix_date("item_date")
    cents = to_cents(F.col("amount"))
    keyed_items = items.withColumns({"day": day, "cents": cents})
    initial_usage = {
        "used": F.lit(0).cast("long"),
        "uses": F.array().cast(_LOT_USAGE_SCHEMA),
    }
    amounts = (
        keyed_items.where(all_not_null(*scope))
        .groupBy(amount_key)
        .count()
        .withColumns(initial_usage)
    )
    # The data is small but CPU-intensive to search. Without an explicit partition count,
    # adaptive query execution would coalesce it into one or two partitions.
    num_partitions = max(
        2 * items.sparkSession.sparkContext.defaultParallelism,
        compute_num_partitions(items),
    )
    for lag in lags_nearest_first(rule.max_days):
        booked_on = F.when(is_posting(), F.col("day") - lag).otherwise(F.col("day"))
        amounts = amounts.withColumn("booked_on", booked_on)
        amounts = amounts.repartition(num_partitions, *scope, "booked_on")
        amounts = amounts.groupBy(*scope, "booked_on").applyInArrow(
            allocate_split_matches, amounts.schema
        )

    row_number = F.col("turn")
    allocation = F.try_element_at(
        F.filter("uses", lambda x: x["first"] <= row_number), F.lit(-1)
    )
    repeat_index = F.floor((row_number - allocation["first"]) / allocation["per_set"])
    match_key = F.when(
        row_number <= F.col("used"),
        F.struct(*scope, *alias_columns(kind=allocation["kind"], copy=repeat_index)),
    )
    return (
        materialize(
            SkewAwareGroups.measure(keyed_items, amount_key).with_row_number(
                keyed_items, ["number"], "turn"
            )
        )
        .join(materialize(amounts.where("used > 0")), amount_key, "left")
        .select(*items.columns, match_key.alias("match"))
    )


def _match_balanced_days(
    items: DataFrame, scope: list[str], rule: ClearingRule
) -> DataFrame:
    """Match sets of days whose transaction and posting totals are equal.

    A scope has at most two lots per day, so its lots can be collected into one row.
    """

    @F.pandas_udf("array<struct<match_no: int, side: string, day: int>>")
    def find_balanced_days(
        transaction_lots: pd.Series, posting_lots: pd.Series
    ) -> pd.Series:
        daily_cents = [
            side.map(lambda lots: {lot["day"]: int(lot["total"] * 100) for lot in lots})
            for side in (transaction_lots, posting_lots)
        ]
        return pd.Series(
            [
                (match_no, side, day)
                for match_no, match in enumerate(
                    match_daily_totals(*lots, rule.max_days)
                )
                for side, days in zip(SIDES, match)
                for day in days
            ]
            for lots in zip(*daily_cents)
        )

    keyed_items = items.withColumn("day", F.unix_date("item_date"))
    lot_key = [*scope, "side", "day"]
    lot = F.struct("day", "total")
    matches = (
        keyed_items.where(all_not_null(*scope))
        .groupBy(lot_key)
        .agg(sum_amounts("amount").alias("total"))
        .groupBy(*scope)
        .agg(
            F.collect_list(F.when(is_transaction(), lot)).alias("booked"),
            F.collect_list(F.when(is_posting(), lot)).alias("posted"),
        )
        .where(F.least(F.size("booked"), F.size("posted")) > 0)
        .select(*scope, F.inline(find_balanced_days("booked", "posted")))
        .select(*lot_key, F.struct(*scope, "match_no").alias("match"))
    )
    return keyed_items.join(matches, lot_key, "left")
