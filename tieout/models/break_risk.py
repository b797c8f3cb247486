"""Predict which account-days will have a reconciliation break before their postings arrive."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero
from tieout.functions.frames import alias_columns, all_not_null
from tieout.operators.ledger_items import (
    ACCOUNT_DAY_KEY,
    break_contribution,
    is_transaction,
)
from tieout.sources.scratch import materialize

# Smoothing prior: an account with no history is assumed to have one break per ten transactions.
_PRIOR_BREAKS, _PRIOR_TRANSACTIONS = 1, 10


def _build_account_days(items: DataFrame, cutoff: date) -> DataFrame:
    """Return account-days with transactions, with history from earlier days before ``cutoff``."""
    history_window = (
        Window.partitionBy("account_id")
        .orderBy("item_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_broken = F.col("is_broken")
    before_cutoff = F.col("item_date") < cutoff
    clean_txns = F.sum(F.when(before_cutoff & ~is_broken, F.col("n_txns")))
    return (
        items.filter(all_not_null(*ACCOUNT_DAY_KEY))
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            F.count_if(is_transaction()).alias("n_txns"),
            F.bool_or(is_transaction() & F.col("amount").isNull()).alias(
                "lacks_amount"
            ),
            (or_zero(F.sum(break_contribution())) != 0).alias("is_broken"),
        )
        .filter(F.col("n_txns") > 0)
        .withColumns(
            {
                "past_breaks": F.count_if(before_cutoff & is_broken).over(
                    history_window
                ),
                "past_clean_txns": or_zero(clean_txns.over(history_window)),
            }
        )
    )


def _feature_columns() -> list[Column]:
    """Return the model features, assuming each transaction breaks at the account's past rate."""
    log_volume = F.log("n_txns")
    return [
        log_volume,
        log_volume * log_volume,
        F.log(F.col("past_breaks") + _PRIOR_BREAKS),
        F.log(F.col("past_clean_txns") + _PRIOR_TRANSACTIONS),
        F.col("lacks_amount").cast("double"),
    ]


def _fit_risk_model(history: DataFrame) -> Column:
    n_account_days, n_broken = history.agg(
        F.count("*"), F.count_if("is_broken")
    ).first()
    if n_broken in (0, n_account_days):
        return F.lit((n_broken + 1) / (n_account_days + 2))
    features = _feature_columns()
    training_data = history.select(
        *alias_columns(
            features=array_to_vector(F.array(*features)),
            label=F.col("is_broken").cast("int"),
        )
    )
    model = LogisticRegression(regParam=1e-4, tol=1e-5).fit(training_data)
    terms = [
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    ]
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def break_risk_model(items: DataFrame, cutoff: date) -> DataFrame:
    """Return the break probability and actual outcome of each account-day from ``cutoff`` onward.

    A logistic regression is trained on the days before ``cutoff``. Later postings affect only
    ``is_broken``, never ``risk``, so the output also serves as a holdout test without leakage.
    """
    account_days = materialize(_build_account_days(items, cutoff))
    item_date = F.col("item_date")
    risk = _fit_risk_model(account_days.filter(item_date < cutoff))
    return account_days.filter(item_date >= cutoff).select(
        item_date.alias("txn_date"), "account_id", "is_broken", risk.alias("risk")
    )
