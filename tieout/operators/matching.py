"""Match transactions to ledger postings at the item level.

Postings have no transaction id, so the match key is date, account, security and signed amount.
Within a match key, the nth transaction by id is paired with the nth posting by id. ``items`` is
the output of ``build_ledger_items``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.frames import alias_columns, all_not_null, union_by_name
from tieout.functions.grading import first_match
from tieout.operators.ledger_items import (
    ACCOUNT_DAY_KEY,
    MATCH_KEY,
    break_contribution,
    is_posting,
    is_transaction,
)
from tieout.scaling.groups import SkewAwareGroups
from tieout.schemas import MONEY
from tieout.sources.scratch import materialize

ONE_TO_ONE = "ONE TO ONE"
SECURITY_TOTAL = "SECURITY TOTAL"
DAY_TOTAL = "DAY TOTAL"
MATCHED, UNMATCHED = "MATCHED", "UNMATCHED"


def duplicate_items(items: DataFrame) -> DataFrame:
    """Find items with the same side and match key. ``n_ids`` of 1 indicates a re-sent item."""
    key = ("side", *MATCH_KEY)
    return (
        SkewAwareGroups.measure(items, key)
        .with_totals(items, copies=F.count("*"))
        .filter(F.col("copies") > 1)
        .groupBy(*key, "copies")
        .agg(
            *alias_columns(n_ids=F.count_distinct("item_id"), first_id=F.min("item_id"))
        )
    )


def _add_match_rank(items: DataFrame, equals: SkewAwareGroups) -> DataFrame:
    """Add ``turn``, the item's row number by id within its match key and side."""
    return equals.subdivide(items, "side").with_row_number(items, ["item_id"], "turn")


def _pair_by_rank(items: DataFrame, equals: SkewAwareGroups) -> DataFrame:
    null_key_side = F.when(~all_not_null(*MATCH_KEY), F.col("side"))
    return (
        _add_match_rank(items, equals)
        .groupBy(*MATCH_KEY, "turn", null_key_side)
        .agg(
            F.max(F.when(is_transaction(), F.col("item_id"))).alias("txn_id"),
            F.max(F.when(is_posting(), F.col("item_id"))).alias("gl_id"),
        )
    )


def match_items(items: DataFrame) -> DataFrame:
    """Return one row per matched pair or unmatched item. Items with a null key never match."""
    status = first_match(
        [
            (F.col("gl_id").isNull(), "TRANSACTION ONLY"),
            (F.col("txn_id").isNull(), "GL ONLY"),
        ],
        MATCHED,
    )
    pairs = SkewAwareGroups.measure(items, MATCH_KEY).apply(items, _pair_by_rank)
    return pairs.select(*MATCH_KEY, "txn_id", "gl_id", status.alias("status"))


def _side_counts(condition: Column) -> dict[str, Column]:
    return {
        "n_booked": F.count_if(condition & is_transaction()),
        "n_posted": F.count_if(condition & is_posting()),
    }


def _clear_equal_items(items: DataFrame, equals: SkewAwareGroups) -> DataFrame:
    """Add ``turn`` and ``rule``, leaving ``rule`` null for items without a one-to-one match."""
    with_counts = equals.with_totals(
        _add_match_rank(items, equals), **_side_counts(all_not_null(*MATCH_KEY))
    )
    is_paired = F.col("turn") <= F.least("n_booked", "n_posted")
    return with_counts.select(
        *items.columns, "turn", F.when(is_paired, ONE_TO_ONE).alias("rule")
    )


def _clear_equal_totals(
    items: DataFrame, groups: SkewAwareGroups, rule: str
) -> DataFrame:
    """Assign ``rule`` to a group's open items if both sides have some and their totals match."""
    is_open = F.col("rule").isNull() & all_not_null(*groups.keys, "amount")
    with_totals = groups.with_totals(
        items, gap=F.sum(F.when(is_open, break_contribution())), **_side_counts(is_open)
    )
    can_clear = is_open & (F.least("n_booked", "n_posted") > 0) & (F.col("gap") == 0)
    return with_totals.withColumn(
        "rule", F.coalesce("rule", F.when(can_clear, rule))
    ).select(items.columns)


def _clear_security_totals(items: DataFrame, securities: SkewAwareGroups) -> DataFrame:
    items = securities.subdivide(items, "amount").apply(items, _clear_equal_items)
    return _clear_equal_totals(items, securities, SECURITY_TOTAL)


def _clear_day_totals(items: DataFrame, days: SkewAwareGroups) -> DataFrame:
    items = days.subdivide(items, "security_id").apply(items, _clear_security_totals)
    return _clear_equal_totals(items, days, DAY_TOTAL)


def match_waterfall(items: DataFrame) -> DataFrame:
    """Label each item with the ``rule`` that clears it and its rank (``turn``) in its match key.

    Items are first matched one-to-one. The remaining items of an account-day then clear if both
    sides' totals agree for a security (split postings) or for the whole day (netted postings).
    All three passes share one shuffle, except for account-days too large for a single task.
    """
    return (
        SkewAwareGroups.measure(items, ACCOUNT_DAY_KEY)
        .apply(items, _clear_day_totals)
        .fillna({"rule": UNMATCHED})
    )


def posting_error_causes(items: DataFrame, max_days_late: int = 5) -> DataFrame:
    """Infer why each transaction is unmatched from the unmatched postings for its security.

    This only checks whether a candidate posting exists; it does not form pairs.
    """
    items = items.filter(all_not_null(*MATCH_KEY))
    labeled = SkewAwareGroups.measure(items, MATCH_KEY).apply(items, _clear_equal_items)
    unmatched = materialize(labeled.filter(F.col("rule").isNull()))
    postings = unmatched.filter(is_posting())
    candidate_dates = F.array(
        *[F.date_sub("item_date", offset + 1) for offset in range(max_days_late)]
    )
    # For each cause, in order of precedence: the join keys of the transactions it would explain.
    keys_by_cause = {
        "POSTED LATE": postings.withColumn(
            "item_date", F.explode(candidate_dates)
        ).select(*MATCH_KEY),
        "WRONG ACCOUNT": postings.select("item_date", "security_id", "amount"),
        "WRONG SIDE": postings.withColumn("amount", -F.col("amount")).select(
            *MATCH_KEY
        ),
        "OTHER AMOUNT": postings.select(*ACCOUNT_DAY_KEY, "security_id"),
    }
    cause_lookup = materialize(
        union_by_name(
            keys.distinct().withColumn(cause, F.lit(cause))
            for cause, keys in keys_by_cause.items()
        )
    )
    transactions = unmatched.filter(is_transaction())
    for cause, keys in keys_by_cause.items():
        candidates = cause_lookup.filter(all_not_null(cause)).select(
            *keys.columns, cause
        )
        transactions = transactions.join(candidates, keys.columns, "left")
    return transactions.select(
        F.col("item_id").alias("txn_id"),
        *ACCOUNT_DAY_KEY,
        "security_id",
        F.col("amount").cast(MONEY),
        F.coalesce(*keys_by_cause, F.lit("NO CANDIDATE")).alias("cause"),
    )


def find_heavy_break_accounts(items: DataFrame, min_share_pct: int = 1) -> DataFrame:
    """Find accounts with at least ``min_share_pct`` of the items left after one-to-one matching.

    Only the number of unmatched items is needed, so they are counted without forming pairs.
    Counts are exact.
    """
    unmatched_count = F.abs(F.count_if(is_transaction()) - F.count_if(is_posting()))
    account_counts = (
        items.filter(all_not_null("account_id"))
        .groupBy(*MATCH_KEY)
        .agg(
            F.when(all_not_null(*MATCH_KEY), unmatched_count)
            .otherwise(F.count("*"))
            .alias("n_left")
        )
        .filter(F.col("n_left") > 0)
        .groupBy("account_id")
        .agg(F.sum("n_left").alias("est_items"))
    )
    return account_counts.withColumn(
        "total_items", account_counts.agg(F.sum("est_items")).scalar()
    ).filter(F.col("est_items") * 100 >= F.col("total_items") * min_share_pct)
