"""Tests for price checks at threshold boundaries and on edge cases."""

import random
from datetime import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import PRICE, row_multiset, day, values
from tieout.limits import PriceLimits
from tieout.operators import price_checks as checks
from tieout.operators import price_history, price_loads, valuation
from tieout.operators.price_pairs import join_price_feeds, count_price_pairs
from tieout.schemas import INTERNAL, SECURITIES_MASTER, TRANSACTIONS, VENDOR

PRICE_LOAD_COLUMNS = f"{PRICE} loaded_at"


@pytest.fixture
def master(make):
    return make(SECURITIES_MASTER, "security_id security_name", ("A", "Alpha"))


def make_daily_closes(make, table, *prices, security="A"):
    """Build one price row per day, starting on the first of the month; ``...`` skips a day."""
    rows = [
        (n, security, price) for n, price in enumerate(prices, 1) if price is not ...
    ]
    return make(table, PRICE, *rows)


def make_price_pairs(make, vendor_prices, internal_prices, security="A"):
    return join_price_feeds(
        make_daily_closes(make, VENDOR, *vendor_prices, security=security),
        make_daily_closes(make, INTERNAL, *internal_prices, security=security),
    )


def test_difference_at_threshold_gets_lower_severity(make, master):
    pairs = make_price_pairs(make, [100] * 5, [101, 105, 110, "110.0001", None])
    detail = checks.price_detail(pairs, master, ordered=True)
    assert values(detail, "price_date severity") == [
        (day(5), "MISSING PRICE"),
        (day(4), "CRITICAL"),
        (day(3), "HIGH"),
        (day(2), "MEDIUM"),
        (day(1), "OK"),
    ]


def test_signed_severity_ignores_negative_differences(make, master):
    pairs = make_price_pairs(make, [100], [50])
    assert values(checks.price_detail(pairs, master), "pct_diff severity") == [
        (-50, "CRITICAL")
    ]
    assert values(checks.price_detail(pairs, master, signed=True), "severity") == ["OK"]


def test_only_daily_summary_compares_unrounded_differences(make, master):
    pairs = make_price_pairs(make, [1000], ["1010.0004"])
    assert values(checks.price_daily_summary(pairs), "price_discrepancies") == [1]
    assert values(checks.price_detail(pairs, master), "severity") == ["OK"]
    assert checks.price_exceptions(pairs, master).isEmpty()


def test_price_exceptions_exclude_zero_and_negative_vendor_prices(make, master):
    pairs = make_price_pairs(make, [0, -100], [1, 100])
    assert checks.price_exceptions(pairs, master).isEmpty()
    detail = checks.price_detail(pairs, master)
    assert set(values(detail, "pct_diff severity")) == {
        (None, "OK"),
        (-200, "CRITICAL"),
    }


def test_distinguishes_missing_row_from_null_price(make, master):
    pairs = make_price_pairs(
        make, [100, ..., None, None, 100], [None, None, 100, None, 7]
    )
    assert values(checks.price_coverage(pairs, ordered=True), "status") == [
        "MISSING IN INTERNAL",
        "MISSING IN VENDOR",
        "MISSING IN VENDOR",
        "MISSING IN INTERNAL",
        "MATCHED",
    ]
    missing = checks.missing_prices(pairs, master, ordered=True)
    assert values(missing, "price_date") == [day(1), day(4)]


def test_unknown_securities_get_severity_but_are_not_escalated(make, master):
    pairs = make_price_pairs(make, [100], [200], security="a")
    detail = checks.price_detail(pairs, master)
    assert values(detail, "security_name severity") == [(None, "CRITICAL")]
    assert checks.price_exceptions(pairs, master).isEmpty()


def test_price_exceptions_use_custom_limits_and_sort_most_severe_first(make, master):
    limits = PriceLimits(
        medium_pct=Decimal("0.1"), high_pct=Decimal("0.5"), critical_pct=2
    )
    pairs = make_price_pairs(make, [100] * 4, ["100.1", "100.2", 97, 101])
    assert values(
        checks.price_exceptions(pairs, master, limits, ordered=True), "severity"
    ) == [
        "CRITICAL — ESCALATE IMMEDIATELY",
        "HIGH — REVIEW TODAY",
        "MEDIUM — INVESTIGATE",
    ]


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize(
    "limits", [PriceLimits(), PriceLimits(Decimal("0.33333"), 2.5, 150)]
)
def test_aggregated_pair_counts_equal_joined_pairs_at_every_threshold(make, limits):
    quotes = [Decimal(quote) for quote in ("20000", "-20000", "333.3333", "0.0007")]
    internal_prices = {
        round(
            quote * (1 + sign * (Decimal(str(limit)) + Decimal(step) / 100_000) / 100),
            4,
        )
        + tick
        for quote in quotes
        for limit in (limits.medium_pct, limits.high_pct, limits.critical_pct)
        for sign in (-1, 1)
        for step in range(-10, 11)
        for tick in (Decimal("-0.0001"), 0, Decimal("0.0001"))
    }
    vendor = make(
        VENDOR, PRICE, *[(1, "A", price) for price in [*quotes, *quotes[:2], 0, None]]
    )
    internal = make(
        INTERNAL, PRICE, *[(1, "A", price) for price in [*internal_prices, None, None]]
    )
    pair_counts = count_price_pairs(vendor, internal, limits)
    pairs = join_price_feeds(vendor, internal)

    def summarize(pairs_df):
        severity_dfs = [
            checks.with_severity(pairs_df, limits, signed=signed)
            for signed in (False, True)
        ]
        severity_counts = [
            row_multiset(df.groupBy("severity").agg(F.sum("n_pairs")))
            for df in severity_dfs
        ]
        return severity_counts, row_multiset(
            checks.price_daily_summary(pairs_df, limits)
        )

    assert summarize(pair_counts) == summarize(pairs)
    assert pair_counts.count() < 100 < pairs.count() / 10


def test_checks_trillion_duplicate_pairs_without_join_explosion(spark, make, master):
    def make_skewed_feed(table, *other_prices):
        duplicate_row = [F.lit(day(1)), F.lit("A"), F.lit(Decimal(100)), F.lit(None)]
        other_df = make(table, PRICE, *[(1, "A", price) for price in other_prices])
        return other_df.union(spark.range(10**6).select(duplicate_row))

    vendor = make_skewed_feed(VENDOR)
    internal = make_skewed_feed(INTERNAL, 200, None)
    pairs = join_price_feeds(vendor, internal)
    assert checks.price_exceptions(pairs, master).count() == 10**6
    assert checks.missing_prices(pairs, master).count() == 10**6
    summary = checks.price_daily_summary(count_price_pairs(vendor, internal))
    assert values(summary, "total_securities critical_issues") == [
        (10**12 + 2 * 10**6, 10**6)
    ]


def test_price_moves_span_date_gaps_and_sort_largest_first(make, master):
    vendor = make_daily_closes(
        make, VENDOR, 100, ..., ..., 106, "111.3", 50, 0, 10, None, 99
    )
    moves = checks.price_moves(vendor, master, ordered=True)
    assert values(moves, "price_date day_over_day_chg_pct flag") == [
        (day(7), -100, "CRITICAL MOVE — VERIFY SOURCE"),
        (day(6), Decimal("-55.08"), "CRITICAL MOVE — VERIFY SOURCE"),
        (day(4), 6, "LARGE MOVE — REVIEW"),
    ]


@pytest.mark.parametrize("limit", [Decimal("0.2"), Decimal(5)])
def test_price_moves_with_many_restatements_equal_naive_reference(make, master, limit):
    rng = random.Random(3)
    prices = [Decimal(rng.randint(-900, 3000)) / 100 for _ in range(900)]
    rows = sorted((rng.randint(1, 3), price) for price in prices)
    expected = [
        (day(day_number), prev_price, price)
        for (_, prev_price), (day_number, price) in zip(rows, rows[1:])
        if prev_price and abs(price - prev_price) * 100 > limit * abs(prev_price)
    ]
    vendor = make(
        VENDOR, PRICE, *[(day_number, "A", price) for day_number, price in rows]
    )
    moves = checks.price_moves(vendor, master, PriceLimits(large_move_pct=limit))
    assert sorted(values(moves, "price_date prev_close current_price")) == sorted(
        expected
    )


def test_stale_price_run_spans_days_without_close(make):
    vendor = make_daily_closes(make, VENDOR, 5, 5, None, 5, 6, 6, 5, ..., 5, 5)
    assert set(
        values(price_history.stale_prices(vendor), "first_date last_date is_open")
    ) == {
        (day(1), day(4), False),
        (day(7), day(10), True),
    }


def test_gaps_count_only_days_on_which_the_feed_ran(make):
    vendor = make_daily_closes(make, VENDOR, 1, ..., ..., ..., 2).union(
        make_daily_closes(make, VENDOR, 9, 9, ..., None, 9, 9, security=None)
    )
    assert values(price_history.find_vendor_feed_gaps(vendor)) == [
        ("A", day(2), day(4), 2, 1, 2)
    ]


def test_classifies_error_causes_in_precedence_order(make):
    vendor = make_daily_closes(make, VENDOR, 50, 100, 100, 100, 100)
    internal = make_daily_closes(make, INTERNAL, 50, 50, 50, 1020, "1020.0001")
    causes = price_history.classify_price_errors(vendor, internal).orderBy("price_date")
    assert values(causes, "cause") == [
        "PRIOR CLOSE",
        "HALVED OR DOUBLED",
        "DECIMAL SHIFT",
        "OTHER",
    ]


def test_timeliness_uses_earliest_load(make):
    internal = make(
        INTERNAL,
        PRICE_LOAD_COLUMNS,
        (1, "on the dot", 1, "2025-03-01 17:30:00"),
        (1, "on the dot", 2, "2025-03-04 09:00:00"),
        (1, "just late", 1, "2025-03-01 17:30:01.9"),
        (1, "undated", 1, None),
    )
    timeliness = price_loads.compute_price_load_timeliness(
        internal, deadline=time(17, 30)
    )
    assert values(timeliness) == [(day(1), 3, 1, 1, 1, 1)]


def test_trades_are_checked_against_latest_prior_close(make):
    trades = [
        (1, 0, "BUY", 100),
        (2, 2, "BUY", 105),
        (3, 2, "SELL", 94),
        (4, 30, "BUY", 100),
    ]
    columns = "txn_id txn_date txn_type price security_id"
    transactions = make(TRANSACTIONS, columns, *[(*trade, "A") for trade in trades])
    flagged_df = valuation.off_market_trades(
        transactions, make_daily_closes(make, VENDOR, 100, 0, 200)
    )
    assert sorted(values(flagged_df, "txn_id close_date finding")) == [
        (1, None, "NO CLOSE"),
        (3, day(1), "OFF MARKET"),
        (4, day(3), "OFF MARKET"),
    ]


def test_exposure_uses_running_position_across_months(make):
    trades = [(-80, "BUY", 10), (2, "SELL", 10), (3, "SELL", 4)]
    columns = "txn_date txn_type quantity account_id security_id"
    transactions = make(
        TRANSACTIONS, columns, *[(*trade, "X", "A") for trade in trades]
    )
    vendor = make_daily_closes(make, VENDOR, 100, 100, 100)
    internal = make_daily_closes(make, INTERNAL, 103, 103, 103)
    exposure = valuation.compute_mispricing_exposure(transactions, vendor, internal)
    assert sorted(values(exposure)) == [
        (day(1), "X", 1, 30, 30),
        (day(3), "X", 1, -12, 12),
    ]
