"""Suggest the most likely postings for transactions that no matching rule clears.

A candidate pair's score is a sum of match weights in bits, all fitted on exactly matched items:

* each shared value is weighted by its rarity among matched items;
* the lag in days is weighted by how often equal items are posted with that lag;
* the posting's description is weighted by how typical its words are of the transaction type.

Blocking avoids enumerating all pairs. Postings with the same blocking key and date differ in
score only by their descriptions, so the top N of each block and day contain the overall top N,
and the ranking is identical to that of scoring every pair.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.frames import (
    join_null_safe,
    build_map,
    alias_columns,
    all_not_null,
)
from tieout.models.evidence import (
    item_feature_hashes,
    fit_lag_distribution,
    normalize_transaction_type,
    with_rarity,
    with_text_evidence,
)
from tieout.operators.clearing_rules import ClearingRule, clearing_rules
from tieout.operators.ledger_items import (
    MATCH_KEY,
    is_posting,
    is_transaction,
    build_ledger_items,
)
from tieout.operators.matching import ONE_TO_ONE, UNMATCHED, match_waterfall
from tieout.operators.set_matching import clear_unmatched_items
from tieout.sources.scratch import materialize

# Maps each blocking rule to the features that a posting and a transaction must share.
BLOCKING_RULES = {
    "SAME AMOUNT": ("account", "security", "amount"),
    "SIGN OR DECIMAL SLIP": ("account", "security", "digits"),
    "SIMILAR AMOUNT": ("account", "security", "size"),
    "OTHER AMOUNT": ("account", "security"),
    "OTHER SECURITY": ("account", "amount"),
    "OTHER ACCOUNT": ("security", "amount"),
}
_TRANSACTION_COLUMNS = ("txn_id", *MATCH_KEY)


def _assign_blocking_keys(items: DataFrame) -> DataFrame:
    """Explode dated items to one row per blocking rule (``likeness``), with its key (``block``)."""
    features = F.col("traits")
    blocking_keys = [
        F.when(
            all_not_null(*[f"traits.{name}" for name in feature_names]),
            F.xxhash64(F.lit(rule_name), *[features[name] for name in feature_names]),
        )
        for rule_name, feature_names in BLOCKING_RULES.items()
    ]
    return (
        items.withColumn("traits", F.struct(*alias_columns(**item_feature_hashes())))
        .select("*", F.posexplode(F.array(*blocking_keys)).alias("precedence", "block"))
        .filter(all_not_null("item_date", "block"))
        .withColumn("likeness", F.lit(list(BLOCKING_RULES))[F.col("precedence")])
        .drop("traits")
    )


def _date_bucket(date_col: Column, max_days: int) -> Column:
    """Bucket dates so that a window of ``max_days`` on either side spans at most two buckets."""
    return F.floor(F.unix_date(date_col) / (2 * max_days + 1))


def _build_probes(
    unmatched_txns: DataFrame, matched: DataFrame, max_days: int
) -> DataFrame:
    """Return the blocks and date buckets to search for each transaction, with their match weights."""
    rule_weights = {
        name: sum(F.col("rarity")[feature] for feature in BLOCKING_RULES[name])
        for name in BLOCKING_RULES
    }
    bucket_bounds = [
        _date_bucket(F.date_add("item_date", days), max_days)
        for days in (-max_days, max_days)
    ]
    return (
        _assign_blocking_keys(with_rarity(unmatched_txns, matched))
        .withColumn("shared_bits", build_map(rule_weights)[F.col("likeness")])
        .withColumn("period", F.explode(F.sequence(*bucket_bounds)))
        .drop("rarity")
    )


def _top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str, top: int
) -> DataFrame:
    rank_window = Window.partitionBy(*group_cols).orderBy(F.desc(score_col), "gl_id")
    return df.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= top
    )


def _top_candidates(
    postings: DataFrame, probes: DataFrame, top: int, max_days: int
) -> DataFrame:
    """Return the ``top`` postings per block and day for each transaction type probing that block."""
    group_cols = ("block", "period", "kind", "entry_date")
    text_bits = F.col("wording")[F.col("kind")]
    candidate_struct = F.struct(
        *alias_columns(wording_bits=text_bits, gl_amount=F.col("amount"))
    )
    candidates = (
        _assign_blocking_keys(postings)
        .withColumn("period", _date_bucket(F.col("item_date"), max_days))
        .withColumnsRenamed({"item_id": "gl_id", "item_date": "entry_date"})
        .join(probes.select("block", "period", "kind").distinct(), ["block", "period"])
        .groupBy(*group_cols, "gl_id")
        .agg(F.max(candidate_struct).alias("offer"))
        .select(*group_cols, "gl_id", "offer.*")
    )
    return _top_n_per_group(candidates, group_cols, "wording_bits", top).drop("place")


def match_suggestions(
    transactions: DataFrame,
    postings: DataFrame,
    top: int = 3,
    max_days: int = 5,
    rules: Sequence[ClearingRule] = tuple(clearing_rules()),
) -> DataFrame:
    """Return the ``top`` unmatched postings for each unmatched transaction, ranked by score.

    Items cleared by the matching waterfall or by one of the ``rules`` are excluded.
    Candidate postings must be dated within ``max_days`` and satisfy one of ``BLOCKING_RULES``.
    A transaction with no candidates gets one row with null suggestion columns.
    """
    items = materialize(
        match_waterfall(build_ledger_items(transactions, postings, with_text=True))
    )
    matched = items.filter(F.col("rule") == ONE_TO_ONE)
    is_unmatched = F.col("rule") == UNMATCHED
    clearing_results = clear_unmatched_items(
        items.filter(is_unmatched).drop("turn", "rule"), rules
    )
    unmatched = materialize(clearing_results.filter(is_unmatched))
    unmatched_txns = materialize(
        unmatched.filter(is_transaction())
        .groupBy(F.col("item_id").alias("txn_id"), *MATCH_KEY)
        .agg(F.min(normalize_transaction_type()).alias("kind"))
    )
    probes = materialize(_build_probes(unmatched_txns, matched, max_days))
    unmatched_postings = with_text_evidence(
        unmatched.filter(is_posting()).select("item_id", *MATCH_KEY, "text"), matched
    )

    lag_bits = build_map(
        {
            lag: F.lit(bits)
            for lag, bits in fit_lag_distribution(items, max_days).items()
        }
    )
    block_bits = F.round(F.col("shared_bits") + lag_bits[F.col("lag_days")], 4)
    score = F.round(block_bits + F.col("wording_bits"), 4).alias("score")
    match_struct = F.struct(
        score, -F.col("precedence"), "likeness", "lag_days", "gl_amount"
    )
    scored = (
        probes.join(
            _top_candidates(unmatched_postings, probes, top, max_days),
            ["block", "period", "kind"],
        )
        .withColumn("lag_days", F.datediff("entry_date", "item_date"))
        .filter(F.abs("lag_days") <= max_days)
        .groupBy(*_TRANSACTION_COLUMNS, "gl_id")
        .agg(F.max(match_struct).alias("best"))
        .select(*_TRANSACTION_COLUMNS, "gl_id", "best.*")
    )
    ranked = _top_n_per_group(scored, _TRANSACTION_COLUMNS, "score", top)
    return join_null_safe(unmatched_txns, ranked, _TRANSACTION_COLUMNS, "left").select(
        *_TRANSACTION_COLUMNS,
        "place",
        "gl_id",
        "gl_amount",
        "lag_days",
        "likeness",
        "score",
    )
