"""Match weights for transaction-posting pairs, learned from exact matches.

Weights are in bits. ``matched`` contains the items that the waterfall matched one-to-one,
including their ``text`` and ``turn`` columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero, to_cents
from tieout.functions.frames import build_map, alias_columns, all_not_null
from tieout.functions.words import distinct_words
from tieout.operators.ledger_items import (
    MATCH_KEY,
    TRANSACTION_TYPES,
    is_posting,
    is_transaction,
)
from tieout.sources.scratch import materialize

_OTHER_TYPE = "OTHER"
_NORMALIZED_TYPES = (*TRANSACTION_TYPES, _OTHER_TYPE)


def normalize_transaction_type() -> Column:
    """Trim and uppercase the transaction type, mapping unknown types to ``OTHER``."""
    normalized = F.upper(F.trim("text"))
    return F.when(normalized.isin(*TRANSACTION_TYPES), normalized).otherwise(
        _OTHER_TYPE
    )


def item_feature_hashes() -> dict[str, Column]:
    """Return a hash of each feature used to compare items, or null where the value is missing.

    ``digits`` ignores the amount's sign and decimal point. ``size`` is a log-scale bucket about
    10% wide.
    """
    amount = F.col("amount")
    cents = to_cents(F.abs(amount))
    features = {
        "account": F.col("account_id"),
        "security": F.col("security_id"),
        "amount": amount,
        "digits": F.btrim(cents.cast("string"), F.lit("0")),
        "size": (F.signum(amount) * F.log1p(cents) * 10).cast("int"),
    }
    return {
        name: F.when(value.isNotNull(), F.xxhash64(value))
        for name, value in features.items()
    }


def with_rarity(transactions: DataFrame, matched: DataFrame) -> DataFrame:
    """Add a ``rarity`` struct with the surprisal of each feature value among matched transactions.

    The probability of an unseen value is estimated from how often that feature's values repeat, so
    an unseen exact amount carries far more weight than an unseen account.
    """
    hashes = item_feature_hashes()
    feature_values = F.posexplode(F.array(*hashes.values())).alias("trait", "value")
    value_counts = materialize(
        matched.filter(is_transaction())
        .select(feature_values)
        .groupBy("trait", "value")
        .count()
    )
    count = F.col("count")
    feature_stats = value_counts.groupBy("trait").agg(
        *alias_columns(
            n_examples=F.sum(count), n_repeats=F.sum(count.cast("double") * (count - 1))
        )
    )
    n_examples = or_zero("n_examples") + 2
    pseudo_count = F.least((or_zero("n_repeats") + 1) / n_examples, F.lit(1.0))
    surprisal = F.log2(n_examples / (or_zero(count) + pseudo_count))
    rarity = {
        name: F.max(F.when(F.col("trait") == i, surprisal))
        for i, name in enumerate(hashes)
    }
    # Safe to broadcast: there is one row for each of the five features.
    return (
        transactions.select("*", feature_values)
        .join(value_counts, ["trait", "value"], "left")
        .join(F.broadcast(feature_stats), "trait", "left")
        .groupBy(transactions.columns)
        .agg(F.struct(*alias_columns(**rarity)).alias("rarity"))
    )


def fit_lag_distribution(items: DataFrame, max_days: int) -> dict[int, float]:
    """Estimate the log2 probability of each posting lag in days.

    Only transaction-posting pairs that are unique by account, security and amount are used.
    """
    txn_date, posting_date = (
        F.max(F.when(side, F.col("item_date")))
        for side in (is_transaction(), is_posting())
    )
    lags = range(-max_days, max_days + 1)
    probabilities = [
        (F.count_if(F.col("lag") == lag) + 1) / (F.count("*") + len(lags))
        for lag in lags
    ]
    log_probabilities = (
        items.filter(all_not_null(*MATCH_KEY))
        .groupBy(F.xxhash64("account_id", "security_id", "amount"))
        .agg(
            *alias_columns(n_items=F.count("*"), lag=F.datediff(posting_date, txn_date))
        )
        .filter((F.col("n_items") == 2) & (F.abs("lag") <= max_days))
        .agg(*[F.log2(probability) for probability in probabilities])
    )
    return dict(zip(lags, log_probabilities.first()))


def _compute_word_lifts(matched: DataFrame) -> DataFrame:
    """Compute each word's log2 lift for each transaction type, relative to the type's prior."""
    pair_key = F.xxhash64(*MATCH_KEY, "turn").alias("pair")
    txn_types = matched.filter(is_transaction()).select(
        pair_key, normalize_transaction_type().alias("kind")
    )
    texts = matched.filter(is_posting()).select(pair_key, "text")
    examples = materialize(
        txn_types.join(texts, "pair").groupBy("kind", "text").count()
    )

    counts = [
        or_zero(F.sum(F.when(F.col("kind") == txn_type, F.col("count"))))
        for txn_type in _NORMALIZED_TYPES
    ]
    totals = examples.agg(*counts).first()
    priors = [(total + 1) / (sum(totals) + len(_NORMALIZED_TYPES)) for total in totals]
    lifts = [
        F.log2((count / prior + 1) / (F.sum("count") + 1)).alias(txn_type)
        for txn_type, count, prior in zip(_NORMALIZED_TYPES, counts, priors)
    ]
    words = examples.withColumn("word", F.explode(distinct_words(F.col("text"))))
    return words.groupBy("word").agg(*lifts)


def with_text_evidence(postings: DataFrame, matched: DataFrame) -> DataFrame:
    """Replace ``text`` with ``wording``, a map from transaction type to mean log2 word lift."""
    mean_lifts = build_map(
        {
            txn_type: F.round(or_zero(F.avg(txn_type)), 4)
            for txn_type in _NORMALIZED_TYPES
        }
    )
    return (
        postings.withColumns(
            {"word": distinct_words(F.col("text")), "text": F.xxhash64("text")}
        )
        .withColumn("word", F.explode_outer("word"))
        .join(materialize(_compute_word_lifts(matched)), "word", "left")
        .groupBy(postings.columns)
        .agg(mean_lifts.alias("wording"))
        .drop("text")
    )
