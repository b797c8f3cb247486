"""Anomaly scores for postings relative to their account, used to prioritize journal review.

Each posting is scored on three features. Scores are surprisals in bits, so 10 corresponds to a
probability of about one in a thousand.

The amount is compared only with its own account: the distance of its log magnitude from the account
median, scaled by the account's spread, plus the rarity of its side (debit or credit).
The day of the week and the description are treated as sets of terms. A term's surprisal is the
negative log2 of the fraction of the account's other postings that contain it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero
from tieout.functions.frames import build_map, alias_columns
from tieout.functions.grading import first_match
from tieout.functions.words import distinct_words
from tieout.operators.ledger_items import posted_amount
from tieout.sources.scratch import materialize

# Pseudo-count of ledger-average postings per account, so small accounts do not get inflated scores.
_PRIOR_POSTINGS = 20
# Variance prior: a pseudo-count and a wide standard deviation, in natural-log amount units.
_PRIOR_SIZES, _PRIOR_SPREAD = 2, 1.5
# Spread floor, so a deviation of a few percent is not anomalous even if all amounts are equal.
_MIN_SPREAD = 0.1
# Log amounts are heavy-tailed, so they are modelled with a Student's t-distribution.
_TAIL_DEGREES_OF_FREEDOM = 4
# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def _account_key() -> Column:
    """Return a compact join key for the account; postings with a null account share one key."""
    return F.xxhash64("account_id").alias("account")


def _categorical_features() -> dict[str, Column]:
    return {
        "day": F.dayofweek("entry_date").cast("string"),
        "description": F.col("description"),
    }


def _log_amount() -> Column:
    return F.log1p(F.abs(or_zero("debit")) + F.abs(or_zero("credit")))


def _account_amount_stats(postings: DataFrame) -> DataFrame:
    """Compute each account's log-amount quartiles, posting count and credit count.

    Log amounts are rounded to 0.01 (about 1%), so exact quartiles need at most a few thousand
    counters.
    """
    return postings.groupBy(_account_key()).agg(
        F.percentile(F.round(_log_amount(), 2), [0.25, 0.5, 0.75]).alias("quartiles"),
        *alias_columns(
            n_postings=F.count("*"), n_credits=F.count_if(posted_amount() < 0)
        ),
    )


def _amount_surprisal() -> Column:
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    n_postings = F.col("n_postings")
    n_credits = F.col("n_credits")
    weighted_variance = n_postings * ((q3 - q1) / _NORMAL_IQR) ** 2
    variance = (weighted_variance + _PRIOR_SIZES * _PRIOR_SPREAD**2) / (
        n_postings + _PRIOR_SIZES
    )
    z_squared = (F.col("size") - median) ** 2 / (variance + _MIN_SPREAD**2)
    n_same_side = F.when(F.col("amount") < 0, n_credits).otherwise(
        n_postings - n_credits
    )
    magnitude_surprisal = (
        (_TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * F.log2(1 + z_squared / _TAIL_DEGREES_OF_FREEDOM)
    )
    return F.round(magnitude_surprisal + F.log2(n_postings / n_same_side), 4)


def _term_counts(postings: DataFrame) -> DataFrame:
    """Return a row per account, hashed ``value`` and hashed ``term``, with the value's count."""
    feature, text = F.col("aspect"), F.col("text")
    terms = F.when(feature == "description", distinct_words(text)).otherwise(
        F.array(text)
    )
    return (
        postings.select(
            _account_key(),
            F.explode(build_map(_categorical_features())).alias("aspect", "text"),
        )
        .groupBy("account", feature, text)
        .agg(*alias_columns(count=F.count("*"), value=F.xxhash64(feature, text)))
        .select("account", feature, "value", "count", F.explode(terms).alias("term"))
        .withColumn("term", F.xxhash64(feature, "term"))
    )


def _value_surprisals(term_counts: DataFrame) -> DataFrame:
    """Compute the mean term surprisal for each account and feature value."""

    def sum_counts(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        return materialize(df.groupBy(*keys).agg(F.sum("count").alias(output_col)))

    account_totals = sum_counts(
        term_counts.filter(F.col("aspect") == "day"), "n_account", "account"
    )
    account_term_counts = sum_counts(term_counts, "count", "account", "term")
    ledger_frequency = F.col("n_term") / account_totals.agg(F.sum("n_account")).scalar()
    n_others = F.col("n_account") - 1 + _PRIOR_POSTINGS
    n_others_with_term = F.col("count") - 1 + _PRIOR_POSTINGS * ledger_frequency
    term_surprisals = (
        account_term_counts.join(account_totals, "account")
        .join(sum_counts(account_term_counts, "n_term", "term"), "term")
        .select(
            "account", "term", F.log2(n_others / n_others_with_term).alias("surprise")
        )
    )
    return (
        term_counts.join(term_surprisals, ["account", "term"])
        .groupBy("account", "aspect", "value")
        .agg(F.round(F.avg("surprise"), 4).alias("surprise"))
    )


def posting_anomaly_scores(postings: DataFrame) -> DataFrame:
    """Return each posting's per-feature scores, their sum, and the highest-scoring feature."""
    surprisals = materialize(_value_surprisals(materialize(_term_counts(postings))))
    passthrough_cols = ("gl_id", "entry_date", "account_id")
    value_hashes = {
        f"{name}_value": F.xxhash64(F.lit(name), text)
        for name, text in _categorical_features().items()
    }
    scored = (
        postings.select(
            *passthrough_cols,
            _account_key(),
            *alias_columns(amount=posted_amount(), size=_log_amount(), **value_hashes),
        )
        .join(materialize(_account_amount_stats(postings)), "account")
        .withColumn("amount_score", _amount_surprisal())
    )
    scores = {"AMOUNT": F.col("amount_score")}
    for feature in _categorical_features():
        join_keys = ["account", f"{feature}_value"]
        score_col = f"{feature}_score"
        feature_surprisals = surprisals.filter(F.col("aspect") == feature).select(
            "account", "value", "surprise"
        )
        scored = scored.join(
            feature_surprisals.toDF(*join_keys, score_col), join_keys, "left"
        )
        scores[feature.upper()] = F.col(score_col)

    max_score = F.greatest(*scores.values())
    top_feature = first_match(
        (score == max_score, name) for name, score in scores.items()
    )
    return scored.select(
        *passthrough_cols,
        "amount",
        *scores.values(),
        *alias_columns(
            anomaly_score=F.round(sum(scores.values()), 4), main_aspect=top_feature
        ),
    )
