"""Test approximate aggregates against exact results, and ML models against held-out data."""

import math
import random
from collections import Counter
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    BUDGET_COLUMNS,
    row_multiset,
    day,
    run_sql,
    values,
    write_tables,
)
from tieout.models.anomalies import posting_anomaly_scores
from tieout.models.break_risk import break_risk_model
from tieout.models.evidence import item_feature_hashes
from tieout.models.segments import account_segments
from tieout.models.spend import spend_forecast
from tieout.models.suggestions import BLOCKING_RULES, match_suggestions
from tieout.operators.estimates import (
    QUANTILES,
    active_counts_approx,
    estimate_price_gap_quantiles,
)
from tieout.operators.ledger_items import is_posting, is_transaction, build_ledger_items
from tieout.operators.price_pairs import build_weighted_price_pairs
from tieout.operators.set_matching import materialize_unmatched_items
from tieout.queries import insights
from tieout.queries.common_sql import LEDGER_ITEMS
from tieout.queries.inputs import RISK_CUTOFF, read_ledger_items
from tieout.queries.ledger_sql import LEDGER_RECON
from tieout.queries.matching import many_to_many_match
from tieout.queries.pricing_sql import PRICE_COMPARISONS
from tieout.schemas import BUDGET, SECURITIES_MASTER, GL_ENTRIES, PRICE, TRANSACTIONS
from tieout.sources.parquet import read_table

BOOKED_ACCOUNT_DAYS_SQL = f"""
    SELECT item_date, account_id, sum(booked) <> sum(posted) FROM {LEDGER_ITEMS}
    WHERE item_date IS NOT NULL AND account_id IS NOT NULL
    GROUP BY ALL HAVING bool_or(side = 'TRANSACTION')
"""


@pytest.fixture(params=["realistic", "odd", "empty"])
def any_dir(request, sample_dir, tmp_path):
    if request.param == "realistic":
        return sample_dir
    return write_tables(
        tmp_path, generate_edge_case_rows() if request.param == "odd" else {}
    )


def assert_quantiles_within_tolerance(row, sorted_values):
    for name, quantile in QUANTILES.items():
        lower_bound = sorted_values[
            max(math.floor((quantile - 0.002) * len(sorted_values)), 1) - 1
        ]
        upper_bound = sorted_values[
            min(
                math.ceil((quantile + 0.002) * len(sorted_values)) + 1,
                len(sorted_values),
            )
            - 1
        ]
        assert (
            float(lower_bound) * (1 - 1e-12)
            <= row[name]
            <= float(upper_bound) * (1 + 1e-12)
        )


def test_price_gap_quantiles_are_within_rank_tolerance(spark, any_dir):
    query = f"""
        SELECT asset_class, list_sort(list(abs(internal_price - vendor_price) * 100 / vendor_price))
        FROM {PRICE_COMPARISONS} WHERE vendor_price > 0 AND internal_price <> vendor_price GROUP BY ALL
    """
    gaps = dict(run_sql(any_dir, query)[1])
    rows = insights.price_gap_quantiles(spark, any_dir).collect()
    assert {row.asset_class: row.n_gaps for row in rows} == {
        key: len(gaps[key]) for key in gaps
    }
    for row in rows:
        assert_quantiles_within_tolerance(row, gaps[row.asset_class])


def test_price_gap_quantiles_use_weights_instead_of_materializing_pairs(spark, make):
    def build_feed(row_counts):
        counts_df = spark.createDataFrame(
            [(*key, n) for key, n in row_counts.items()],
            "security_id string, price long, n long",
        )
        return counts_df.select(
            "security_id",
            F.lit(day(1)).alias("price_date"),
            F.col("price").cast(PRICE).alias("close_price"),
            F.lit("feed").alias("source"),
            F.explode(F.sequence(F.lit(1), "n")),
        )

    rng = random.Random(5)
    vendor_counts = {
        ("A", price): rng.randrange(1, 20_000) for price in range(100, 130)
    }
    internal_counts = {
        ("A", price): rng.randrange(1, 20_000) for price in range(110, 150)
    }
    vendor_counts["B", 100], internal_counts["B", 103] = 1, 2
    weights = Counter()
    for vendor_key, internal_key in product(vendor_counts, internal_counts):
        if vendor_key[0] == internal_key[0] and vendor_key != internal_key:
            weights[abs(internal_key[1] - vendor_key[1]) * 100 / vendor_key[1]] += (
                vendor_counts[vendor_key] * internal_counts[internal_key]
            )

    pairs_df = build_weighted_price_pairs(
        build_feed(vendor_counts), build_feed(internal_counts)
    )
    assert pairs_df.count() == 30 * 40 + 2
    (row,) = estimate_price_gap_quantiles(
        pairs_df, make(SECURITIES_MASTER, "security_id")
    ).collect()
    assert row.n_gaps == weights.total() > 10**10
    for name, quantile in QUANTILES.items():
        n_below = sum(n for gap, n in weights.items() if gap < row[name])
        assert n_below / row.n_gaps <= quantile + 0.001
        assert (n_below + weights[row[name]]) / row.n_gaps >= quantile - 0.001


def test_break_size_quantiles_are_within_rank_tolerance(spark, any_dir):
    query = f"""
        SELECT date_trunc('month', recon_date)::DATE, list_sort(list(abs(break_amount)))
        FROM ({LEDGER_RECON}) WHERE break_amount <> 0 GROUP BY ALL
    """
    sizes_by_month = dict(run_sql(any_dir, query)[1])
    for row in insights.break_size_quantiles(spark, any_dir).collect():
        exact_sizes = sizes_by_month.pop(row.month_start)
        assert (row.n_breaks, row.max_size) == (len(exact_sizes), exact_sizes[-1])
        assert_quantiles_within_tolerance(row, exact_sizes)
    assert not sizes_by_month


def test_small_distinct_counts_are_exact(spark, any_dir):
    query = """
        SELECT ['DAY', '', 'MONTH', 'ALL'][grouping(txn_date, month) + 1],
               coalesce(txn_date, month), count(*), count(DISTINCT account_id),
               count(DISTINCT security_id), count(DISTINCT (account_id, security_id))
        FROM (SELECT *, date_trunc('month', txn_date)::DATE AS month FROM trade_transactions)
        WHERE txn_date IS NOT NULL AND account_id IS NOT NULL AND security_id IS NOT NULL
        GROUP BY ROLLUP (month, txn_date) HAVING count(*) > 0
    """
    estimates_df = insights.active_counts_approx(spark, any_dir)
    assert row_multiset(estimates_df) == Counter(run_sql(any_dir, query)[1])


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    transactions_df = spark.range(300_000).select(
        F.date_add(F.lit(day(1)), (F.col("id") % 2).cast("int")).alias("txn_date"),
        (F.col("id") % 100_000).cast("string").alias("account_id"),
        (F.col("id") % 3).cast("string").alias("security_id"),
    )
    columns = "level period_start n_accounts n_securities n_holdings"
    estimates = row_multiset(active_counts_approx(transactions_df), columns)
    for level, _, *counts in estimates:
        exact_counts = [50_000, 3, 150_000] if level == "DAY" else [100_000, 3, 300_000]
        assert counts == pytest.approx(exact_counts, rel=0.03)
    duplicated_df = transactions_df.union(transactions_df).repartition(5)
    assert row_multiset(active_counts_approx(duplicated_df), columns) == estimates


def test_break_risk_scores_every_holdout_account_day(spark, any_dir):
    scored_df = insights.break_risk_model(spark, any_dir)
    holdout_rows = [
        row
        for row in run_sql(any_dir, BOOKED_ACCOUNT_DAYS_SQL)[1]
        if row[0] >= RISK_CUTOFF
    ]
    assert row_multiset(scored_df, "txn_date account_id is_broken") == Counter(
        holdout_rows
    )
    assert all(0 <= risk <= 1 for risk in values(scored_df, "risk"))


def test_break_risk_ranks_holdout_breaks_without_data_leakage(spark, sample_dir):
    items_df = read_ledger_items(spark, sample_dir)
    scored_pdf = (
        break_risk_model(items_df, RISK_CUTOFF)
        .orderBy("txn_date", "account_id")
        .toPandas()
    )
    labels = scored_pdf.is_broken.to_numpy()
    risk = scored_pdf.risk.to_numpy()
    assert (risk[labels, None] > risk[None, ~labels]).mean() >= 0.7
    account_days = run_sql(sample_dir, BOOKED_ACCOUNT_DAYS_SQL)[1]
    base_rate = np.mean(
        [
            is_broken
            for item_date, _, is_broken in account_days
            if item_date < RISK_CUTOFF
        ]
    )
    assert np.mean((risk - labels) ** 2) < 0.95 * np.mean((base_rate - labels) ** 2)

    no_future_postings_df = items_df.where(
        is_transaction() | (F.col("item_date") < RISK_CUTOFF)
    )
    rescored_df = break_risk_model(no_future_postings_df, RISK_CUTOFF).orderBy(
        "txn_date", "account_id"
    )
    assert values(rescored_df, "risk") == pytest.approx(list(risk), abs=1e-6)


def test_forecast_covers_every_holdout_budget_line(spark, any_dir):
    query = """
        SELECT month, department, category, sum(budget_amount),
               if(bool_and(actual_amount IS NOT NULL), sum(actual_amount), NULL)
        FROM budget_vs_actuals
        WHERE budget_amount > 0 AND department IS NOT NULL AND category IS NOT NULL
          AND month IN ('Jan-25', 'Feb-25', 'Mar-25', 'Apr-25', 'Jan-99')
        GROUP BY ALL
    """
    forecast_df = insights.spend_forecast(spark, any_dir)
    assert row_multiset(forecast_df.drop("forecast")) == Counter(
        run_sql(any_dir, query)[1]
    )
    assert all(math.isfinite(value) for value in values(forecast_df, "forecast"))


def test_forecast_outperforms_budget_on_holdout_months(spark, sample_dir):
    forecast_df = insights.spend_forecast(spark, sample_dir)
    error_exprs = [
        F.sum(F.abs(F.col("actual") - F.col(prediction_col)))
        for prediction_col in ("forecast", "budget")
    ]
    model_error, budget_error = forecast_df.agg(*error_exprs).first()
    assert model_error < 0.75 * float(budget_error)


def test_forecast_trains_on_prior_years_only(make):
    def run_forecast(holdout_actual):
        rows = [
            (f"{month}-24", "Ops", "Rent", 100, 120)
            for month in ("Jan", "Feb", "Mar", "Apr")
        ]
        rows += [
            ("Jan-25", "Ops", "Rent", 200, holdout_actual),
            ("Jan-25", "New", "New", 50, 0),
        ]
        return dict(
            values(
                spend_forecast(make(BUDGET, BUDGET_COLUMNS, *rows), 2025),
                "department forecast",
            )
        )

    assert (
        run_forecast(1)
        == run_forecast(None)
        == {"Ops": pytest.approx(240, rel=0.02), "New": 50}
    )


def test_segments_are_compact(spark, sample_dir):
    accounts_pdf = insights.account_segments(spark, sample_dir).toPandas()
    features = [
        np.log(accounts_pdf.n_txns),
        np.log1p(accounts_pdf.mean_size),
        accounts_pdf.outflow_share,
    ]
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features]
    )
    labels = accounts_pdf.segment.to_numpy()
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()


def test_every_account_is_assigned_a_segment(spark, any_dir):
    query = """
        SELECT account_id, count(*) FROM trade_transactions
        WHERE account_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
    """
    accounts_df = insights.account_segments(spark, any_dir)
    assert row_multiset(accounts_df, "account_id n_txns") == Counter(
        run_sql(any_dir, query)[1]
    )
    assert set(values(accounts_df, "segment")) <= set(range(5))


def test_identical_accounts_share_one_segment(make):
    rows = [(account, amount) for account in "XYZ" for amount in (-1, 3)]
    segments_df = account_segments(make(TRANSACTIONS, "account_id amount", *rows))
    assert row_multiset(segments_df.drop("account_id")) == {(2, 2.0, 0.5, 0): 3}


def test_every_posting_has_an_anomaly_score(spark, any_dir):
    scored_df = insights.posting_anomaly_scores(spark, any_dir)
    assert row_multiset(scored_df, "gl_id") == row_multiset(
        read_table(spark, any_dir, GL_ENTRIES), "gl_id"
    )
    assert all(0 <= score < math.inf for score in values(scored_df, "anomaly_score"))


def test_anomaly_score_uses_per_account_baseline(make):
    monday, sunday = 3, 9
    rows = [(n, monday, "small", 50, f"Purchase {n}") for n in range(100, 200)]
    rows += [(n, sunday, "large", 10**6, "Manual journal") for n in range(200, 300)]
    rows += [
        (1, monday, "small", 10**6, "Purchase"),
        (2, sunday, "small", 50, "Purchase"),
        (3, monday, "small", 50, "Manual journal"),
    ]
    postings_df = make(
        GL_ENTRIES, "gl_id entry_date account_id debit description", *rows
    )
    ranked_rows = (
        posting_anomaly_scores(postings_df)
        .orderBy(F.desc("anomaly_score"), "gl_id")
        .collect()
    )
    assert [row.gl_id for row in ranked_rows[:3]] == [1, 2, 3]
    assert [row.main_aspect for row in ranked_rows[:3]] == [
        "AMOUNT",
        "DAY",
        "DESCRIPTION",
    ]
    assert ranked_rows[1].day_score == pytest.approx(
        -math.log2(20 * 101 / 203 / 122), abs=1e-4
    )


def test_amount_score_reflects_distance_and_side_and_ignores_other_accounts(make):
    account_rows = [(n, "X", 50, 0) for n in range(4, 104)] + [
        (1, "X", 10**6, 0),
        (2, "X", 100, 0),
    ]
    account_rows += [(3, "X", 0, 50)]

    def compute_scores(*other_rows):
        postings_df = make(
            GL_ENTRIES, "gl_id account_id debit credit", *account_rows, *other_rows
        )
        scored_df = (
            posting_anomaly_scores(postings_df).where("gl_id <= 4").orderBy("gl_id")
        )
        return values(scored_df, "anomaly_score")

    million_score, hundred_score, credit_score, typical_score = baseline_scores = (
        compute_scores()
    )
    assert (
        million_score > hundred_score > typical_score
        and credit_score > typical_score + 6
    )
    assert (
        compute_scores(*[(n, "Y", 10**6, 0) for n in range(200, 400)])
        == baseline_scores
    )


def test_suggestions_match_corrupted_postings(make):
    rng = random.Random(2)
    descriptions = {"BUY": "Purchase via broker", "DIVIDEND": "Income received"}
    corruptions = [
        lambda row: row | {"entry_date": row["entry_date"] + 3},
        lambda row: row | {"debit": -row["debit"]},
        lambda row: row | {"debit": row["debit"] * 10},
        lambda row: row | {"debit": row["debit"] + Decimal("0.01")},
        lambda row: row | {"account_id": "suspense"},
        lambda row: row | {"security_id": None, "entry_date": row["entry_date"] + 1},
    ]
    txn_rows, gl_rows = [], []
    for item_id in range(1200):
        shared_fields = (
            item_id,
            rng.randint(1, 20),
            rng.choice("XYZ"),
            rng.choice("ABCDE"),
        )
        txn_type = rng.choice(list(descriptions))
        amount = Decimal(rng.randint(100, 10**7)) / 100
        txn_rows.append((*shared_fields, amount, txn_type))
        posting = dict(
            zip(GL_ENTRIES.columns, (*shared_fields, amount, 0, descriptions[txn_type]))
        )
        gl_rows.append(
            (corruptions[item_id % 6](posting) if item_id < 180 else posting).values()
        )
    ledger_dfs = (
        make(
            TRANSACTIONS,
            "txn_id txn_date account_id security_id amount txn_type",
            *txn_rows,
        ),
        make(GL_ENTRIES, " ".join(GL_ENTRIES.columns), *gl_rows),
    )
    suggestions_df = match_suggestions(*ledger_dfs, top=2, rules=())
    top_matches = dict(values(suggestions_df.where("place = 1"), "txn_id gl_id"))
    assert (
        len(top_matches) == 180
        and sum(txn_id == gl_id for txn_id, gl_id in top_matches.items()) >= 178
    )
    # The default rules match late postings, with or without a security_id, before suggestions run.
    unmatched_ids = {item_id for item_id in range(180) if item_id % 6 not in (0, 5)}
    assert set(values(match_suggestions(*ledger_dfs), "txn_id")) == unmatched_ids


def test_per_block_pruning_preserves_top_suggestions(make):
    rows = generate_edge_case_rows()
    ledger_dfs = [
        make(t, " ".join(t.columns), *rows[t.name]) for t in (TRANSACTIONS, GL_ENTRIES)
    ]
    all_suggestions_df = match_suggestions(*ledger_dfs, top=10_000, rules=())
    assert all_suggestions_df.agg(F.max("place")).first()[0] > 20
    top_suggestions_df = match_suggestions(*ledger_dfs, top=2, rules=())
    assert row_multiset(top_suggestions_df) == row_multiset(
        all_suggestions_df.where("ifnull(place, 1) <= 2")
    )

    unmatched_df = (
        materialize_unmatched_items(build_ledger_items(*ledger_dfs))
        .withColumns(item_feature_hashes())
        .dropna(subset="item_date")
    )
    txn_rows, gl_rows = (
        unmatched_df.where(side_filter).collect()
        for side_filter in (is_transaction(), is_posting())
    )
    expected_pairs = {
        (txn.item_id, gl.item_id)
        for txn, gl in product(txn_rows, gl_rows)
        for blocking_keys in BLOCKING_RULES.values()
        if abs(txn.item_date - gl.item_date).days <= 5
        and all(
            txn[name] is not None and txn[name] == gl[name] for name in blocking_keys
        )
    }
    assert (
        set(values(all_suggestions_df.dropna(subset="gl_id"), "txn_id gl_id"))
        == expected_pairs
    )


def test_description_breaks_ties_between_candidate_postings(make):
    descriptions = {"BUY": "Purchase", "DIVIDEND": "Income"}
    training_rows = [
        (n, 1, "X", "A", n, txn_type)
        for n, txn_type in enumerate(list(descriptions) * 10, 10)
    ]
    columns = "txn_id txn_date account_id security_id amount txn_type"
    txn_rows = [
        *training_rows,
        (1, 5, "X", "A", 7, "DIVIDEND"),
        (2, 5, "Y", "B", 1, "BUY"),
    ]
    gl_rows = [(*row[:5], descriptions[row[5]]) for row in training_rows]
    gl_rows += [(1, 6, "X", "A", 7, "Purchase"), (2, 6, "X", "A", 7, "Income")]
    suggestions_df = match_suggestions(
        make(TRANSACTIONS, columns, *txn_rows),
        make(
            GL_ENTRIES,
            "gl_id entry_date account_id security_id debit description",
            *gl_rows,
        ),
        rules=(),
    )
    assert set(values(suggestions_df, "txn_id place gl_id")) == {
        (1, 1, 2),
        (1, 2, 1),
        (2, None, None),
    }


def test_suggestions_cover_every_unmatched_transaction(spark, any_dir):
    unmatched_items = values(
        many_to_many_match(spark, any_dir).where("rule = 'UNMATCHED'"), "side item_id"
    )
    unmatched_txn_ids = {
        item_id for side, item_id in unmatched_items if side == "TRANSACTION"
    }
    unmatched_gl_ids = {item_id for side, item_id in unmatched_items if side == "GL"}
    rows = insights.match_suggestions(spark, any_dir).collect()
    assert {row.txn_id for row in rows} == unmatched_txn_ids
    assert {row.gl_id for row in rows} <= unmatched_gl_ids | {None}
