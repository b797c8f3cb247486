"""Property-based tests for invariants that must hold between results for any input."""

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.support import (
    GL,
    BUDGET_COLUMNS,
    PRICE,
    TXN_COLUMNS,
    row_multiset,
    build_table,
    values,
)
from tieout.operators import budget, ledger, matching, price_checks
from tieout.operators.ledger_items import build_ledger_items
from tieout.operators.price_pairs import join_price_feeds
from tieout.schemas import (
    BUDGET,
    INTERNAL,
    SECURITIES_MASTER,
    GL_ENTRIES,
    TRANSACTIONS,
    VENDOR,
)

# Each example runs Spark jobs, so limit the number of examples and disable shrinking.
quick_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)

days = st.sampled_from([1, 2, None])
names = st.sampled_from(["A", "B", None])
amounts = st.sampled_from([5, -5, 10, 0, None])
months = st.sampled_from(["Jan-25", "Feb-25", "Dec-25"])
closes = st.dictionaries(
    st.tuples(st.integers(1, 5), st.sampled_from("AB")),
    st.decimals(-9, 999, places=4),
    min_size=3,
)
booked = st.lists(
    st.tuples(st.integers(1, 9), days, names, names, amounts), min_size=20
)
posted = st.lists(
    st.tuples(st.integers(1, 9), days, names, names, amounts, amounts), min_size=20
)


def build_price_feed(spark, table, prices):
    return build_table(
        spark, table, PRICE, *[(*key, price) for key, price in prices.items()]
    )


def build_ledger_tables(spark, txn_rows, gl_rows):
    return (
        build_table(spark, TRANSACTIONS, TXN_COLUMNS, *txn_rows),
        build_table(spark, GL_ENTRIES, GL, *gl_rows),
    )


@quick_settings
@given(closes)
def test_identical_feeds_have_no_price_exceptions(spark, prices):
    pairs_df = join_price_feeds(
        build_price_feed(spark, VENDOR, prices),
        build_price_feed(spark, INTERNAL, prices),
    )
    detail_df = price_checks.price_detail(
        pairs_df, build_table(spark, SECURITIES_MASTER)
    )
    assert row_multiset(detail_df, "severity") == {"OK": len(prices)}


@quick_settings
@given(closes, closes)
def test_coverage_has_one_row_per_key_of_either_feed(
    spark, vendor_prices, internal_prices
):
    pairs_df = join_price_feeds(
        build_price_feed(spark, VENDOR, vendor_prices),
        build_price_feed(spark, INTERNAL, internal_prices),
    )
    assert price_checks.price_coverage(pairs_df).count() == len(
        vendor_prices | internal_prices
    )


@quick_settings
@given(booked, posted)
def test_cells_from_raw_rows_equal_cells_from_daily_totals(spark, txn_rows, gl_rows):
    transactions_df, postings_df = build_ledger_tables(spark, txn_rows, gl_rows)
    from_totals_df = ledger.build_cells_from_totals(
        ledger.txn_daily_totals(transactions_df), ledger.gl_daily_totals(postings_df)
    )
    assert row_multiset(
        ledger.build_ledger_cells(transactions_df, postings_df)
    ) == row_multiset(from_totals_df)


@quick_settings
@given(booked, posted)
def test_match_waterfall_balances_per_rule_and_is_order_independent(
    spark, txn_rows, gl_rows
):
    matches_df = matching.match_waterfall(
        build_ledger_items(*build_ledger_tables(spark, txn_rows, gl_rows))
    )
    pivoted = (
        matches_df.filter("rule <> 'UNMATCHED'")
        .groupBy("rule")
        .pivot("side", ["TRANSACTION", "GL"])
    )
    assert all(
        txn_total == gl_total
        for _, txn_total, gl_total in pivoted.sum("amount").collect()
    )

    reversed_df = build_ledger_items(
        *build_ledger_tables(spark, txn_rows[::-1], gl_rows[::-1])
    ).repartition(3)
    assert row_multiset(matching.match_waterfall(reversed_df)) == row_multiset(
        matches_df
    )


@quick_settings
@given(st.lists(st.tuples(months, st.integers(-99, 99)), min_size=5))
def test_last_ytd_row_equals_annual_total(spark, actuals):
    rows = [(month, "Ops", "Rent", 0, amount) for month, amount in actuals]
    ytd_df = budget.budget_ytd(
        build_table(spark, BUDGET, BUDGET_COLUMNS, *rows), ordered=True
    )
    assert values(ytd_df, "ytd_actual")[-1] == sum(amount for _, amount in actuals)
