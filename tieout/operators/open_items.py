"""Clear and age the items left unmatched. ``items`` is the output of ``build_ledger_items``.

All functions apply steps in the same order: same-day matches, late postings, reversals, set
matches, then aging. As a result, no item is both matched and reversed, and cleared items are
never aged.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero, sum_amounts
from tieout.functions.frames import alias_columns, union_by_name
from tieout.limits import LedgerLimits
from tieout.operators.clearing_rules import LATE, REVERSED, clearing_rules
from tieout.operators.ledger import aging_status
from tieout.operators.ledger_items import break_contribution, is_posting, is_transaction
from tieout.operators.matching import UNMATCHED, match_waterfall
from tieout.operators.set_matching import (
    clear_unmatched_items,
    materialize_unmatched_items,
    match_many_to_many,
)
from tieout.sources.scratch import materialize

LEFTOVER = "LEFTOVER"


def find_reversal_pairs(items: DataFrame, max_days: int = 10) -> DataFrame:
    """Find unmatched postings that offset each other, such as a duplicate and its reversal.

    These appear as two breaks, one on each date, even though no correction is needed. Late
    postings are matched first. Debits and credits with the same account, security and amount are
    then paired one-to-one, nearest dates first. Postings with a null security pair with each
    other, and rows with duplicate ids are counted separately.
    """
    all_rules = clearing_rules(reversal_days=max_days)
    rules = [rule for rule in all_rules if rule.name in (LATE, REVERSED)]
    amount = F.col("amount")
    leg_aggregates = {
        f"{leg}_{field}": F.max(F.when(is_leg, F.col(f"item_{field}")))
        for leg, is_leg in (("debit", amount > 0), ("credit", amount < 0))
        for field in ("id", "date")
    }
    return (
        clear_unmatched_items(materialize_unmatched_items(items), rules)
        .filter(F.col("rule") == REVERSED)
        .groupBy("account_id", "security_id", F.abs(amount).alias("amount"), "match_id")
        .agg(*alias_columns(**leg_aggregates))
        .drop("match_id")
    )


def compute_open_item_aging(
    items: DataFrame, as_of: date, limits: LedgerLimits = LedgerLimits()
) -> DataFrame:
    """Count and sum uncleared items per account and aging bucket on ``as_of``.

    ``break_aging`` continues to age a daily break even after a late posting offsets it. Here,
    late, reversed, split and netted postings are cleared first, so only unresolved items are aged.
    """
    return (
        match_many_to_many(items)
        .filter(F.col("rule") == UNMATCHED)
        .groupBy("account_id", _aging_bucket(as_of, limits).alias("aging_status"))
        .agg(
            F.count_if(is_transaction()).alias("n_transactions"),
            F.count_if(is_posting()).alias("n_postings"),
            or_zero(sum_amounts(break_contribution())).alias("net_amount"),
            or_zero(sum_amounts(F.abs("amount"))).alias("gross_amount"),
            F.min("item_date").alias("oldest_date"),
        )
    )


def clear_items(
    items: DataFrame, as_of: date, limits: LedgerLimits = LedgerLimits()
) -> DataFrame:
    """Label each item with its clearing rule, or its ``aging_status`` on ``as_of`` if still open.

    ``rule`` is the waterfall rule, ``LATE``, ``REVERSED``, or ``LEFTOVER`` for all other items.
    Both items of a late or reversed pair share a ``pair_id``. ``LEFTOVER`` items that clear
    together share a ``set_id``, and ``set_rule`` names the rule that matched them. The result is
    backed by materialized tables, so it can be read repeatedly without caching.
    """
    labeled = materialize(match_waterfall(items).drop("turn"))
    rule = F.col("rule")
    residual = clear_unmatched_items(
        labeled.filter(rule == UNMATCHED).drop("rule"), clearing_rules()
    )
    is_paired = rule.isin(LATE, REVERSED)
    outcome_cols = alias_columns(
        rule=F.when(is_paired, rule).otherwise(LEFTOVER),
        pair_id=F.when(is_paired, F.col("match_id")),
        set_id=F.when(~is_paired, F.col("match_id")),
        set_rule=F.when(~is_paired & (rule != UNMATCHED), rule),
        aging_status=F.when(rule == UNMATCHED, _aging_bucket(as_of, limits)),
    )
    residual_outcomes = materialize(residual.select(*items.columns, *outcome_cols))
    return union_by_name([labeled.filter(rule != UNMATCHED), residual_outcomes])


def _aging_bucket(as_of: date, limits: LedgerLimits) -> Column:
    age_days = F.datediff(F.lit(as_of), "item_date")
    return F.when(age_days.isNull(), "UNDATED").otherwise(
        aging_status(age_days, limits)
    )
