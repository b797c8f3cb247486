"""Clearing what same-day matching leaves: late postings, reversals, then sets with equal totals."""

from collections.abc import Sequence
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import to_cents
from tieout.functions.frames import alias_columns, all_not_null, union_by_name
from tieout.operators.clearing_rules import (
    REVERSED,
    Item,
    ClearingRule,
    clear_account,
    clearing_rules,
)
from tieout.operators.ledger_items import ACCOUNT_DAY_KEY
from tieout.operators.matching import UNMATCHED, match_waterfall
from tieout.operators.staged_clearing import clear_in_stages
from tieout.scaling.groups import SkewAwareGroups
from tieout.sources.scratch import materialize, materialize_step


def match_many_to_many(items: DataFrame, max_days: int = 5) -> DataFrame:
    """Each item that the waterfall leaves, with the ``rule`` and ``match_id`` that clear it.

    The items of one match share an account, lie at most ``max_days`` apart, and have the same
    total on both sides; ``clearing_rules`` describes the rules. Postings that undo each other are
    ``REVERSED`` and what nothing clears is ``UNMATCHED``. Neither has a ``match_id``.
    """
    cleared = clear_unmatched_items(
        materialize_unmatched_items(items), clearing_rules(max_days)
    )
    return cleared.withColumn(
        "match_id", F.when(F.col("rule") != REVERSED, F.col("match_id"))
    )


def materialize_unmatched_items(items: DataFrame) -> DataFrame:
    """The items that the waterfall leaves, written to the shared folder."""
    left = match_waterfall(items).filter(F.col("rule") == UNMATCHED)
    return materialize(left.select(items.columns))


def clear_unmatched_items(items: DataFrame, rules: Sequence[ClearingRule]) -> DataFrame:
    """The items, which are read several times, with their ``rule`` and ``match_id``.

    An item without a date, account or amount stays ``UNMATCHED``. Every row is an item of its
    own, also if its id repeats. The items are shuffled once, by account, and all rules run there.
    Accounts too large for a task are taken apart by security, which gives the same rows.
    """
    complete = all_not_null(*ACCOUNT_DAY_KEY, "amount")
    order = ["item_id", *(name for name in items.columns if name != "item_id")]

    def clear(rows: DataFrame, accounts: SkewAwareGroups) -> DataFrame:
        numbered = accounts.with_row_number(rows, order, "number")
        if accounts.colocated:
            return _clear_small_scopes(numbered, accounts.keys, rules)
        return _clear_large_accounts(materialize(numbered), rules)

    eligible = items.filter(complete)
    cleared = SkewAwareGroups.measure(eligible, ["account_id"]).apply(eligible, clear)
    match_id = F.when(
        all_not_null("lead"), F.md5(F.to_json(F.struct("account_id", "lead")))
    )
    return union_by_name([cleared, items.filter(~complete)]).select(
        *items.columns,
        *alias_columns(rule=F.coalesce("rule", F.lit(UNMATCHED)), match_id=match_id)
    )


def _clear_large_accounts(items: DataFrame, rules: Sequence[ClearingRule]) -> DataFrame:
    """Rules that follow each other within one scope share a shuffle by that scope."""
    cleared = []
    for scope, own in groupby(rules, lambda rule: rule.scope):
        tried = materialize_step(_clear_scopes, items, scope, list(own))
        cleared.append(tried.filter(all_not_null("rule")))
        items = tried.filter(~all_not_null("rule")).select(items.columns)
    return union_by_name([*cleared, items])


def _clear_scopes(
    items: DataFrame, scope: Sequence[str], rules: Sequence[ClearingRule]
) -> DataFrame:
    """Only a scope that is still too large for a task takes a plan for each rule."""

    def clear(rows: DataFrame, scopes: SkewAwareGroups) -> DataFrame:
        if scopes.colocated:
            return _clear_small_scopes(rows, scope, rules)
        return clear_in_stages(rows, rules)

    return SkewAwareGroups.measure(items, scope).apply(items, clear)


def _clear_small_scopes(
    items: DataFrame, scope: Sequence[str], rules: Sequence[ClearingRule]
) -> DataFrame:
    outcome_lists = pa.list_(pa.struct({"rule": pa.string(), "lead": pa.int64()}))

    def outcomes(*fields: list) -> list[tuple[str, int] | None]:
        own = list(map(Item, *fields))
        cleared = clear_account(own, rules)
        return [cleared.get(item.number) for item in own]

    @F.arrow_udf("array<struct<rule: string, lead: long>>")
    def clear_accounts(accounts: pa.Array) -> pa.Array:
        # Arrow converts whole columns many times faster than it converts rows.
        rows = accounts.flatten()
        fields = [
            rows.field(name).to_numpy(zero_copy_only=False) for name in Item._fields
        ]
        bounds = pairwise(accumulate(accounts.value_lengths().to_pylist(), initial=0))
        found = [
            outcomes(*(one[start:end].tolist() for one in fields))
            for start, end in bounds
        ]
        return pa.array(found, outcome_lists)

    def essentials(row: Column) -> Column:
        derived = alias_columns(
            day=F.unix_date(row["item_date"]), cents=to_cents(row["amount"])
        )
        kept = [row[name].alias(name) for name in ("number", "side", "security_id")]
        return F.struct(*kept, *derived)

    return (
        items.groupBy(*scope)
        .agg(F.collect_list(F.struct(*items.columns)).alias("item"))
        .withColumn("outcome", clear_accounts(F.transform("item", essentials)))
        .select(F.inline(F.arrays_zip("item", "outcome")))
        .select("item.*", "outcome.*")
    )
