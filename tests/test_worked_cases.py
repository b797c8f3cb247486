"""Small query tests with hand-calculated expected results. The malformed files are synthetic."""

import math
from collections import Counter
from datetime import datetime

import pytest

from tests.support import (
    GL,
    BUDGET_COLUMNS,
    PRICE,
    TXN_COLUMNS,
    row_multiset,
    day,
    make_feed_file_row,
    values,
    write_tables,
)
from tieout.queries import (
    budget,
    insights,
    ledger,
    loading,
    matching,
    pricing,
    reporting,
)
from tieout.schemas import (
    BUDGET,
    FEED_FILES,
    INTERNAL,
    SECURITIES_MASTER,
    GL_ENTRIES,
    TRANSACTIONS,
    VENDOR,
)

# Table and column order for each kind of test row. Omitted trailing values default to null.
TABLE_SPECS = {
    "master": (SECURITIES_MASTER, "security_id asset_class"),
    "vendor": (VENDOR, f"{PRICE} source"),
    "internal": (INTERNAL, f"{PRICE} loaded_at"),
    "booked": (TRANSACTIONS, TXN_COLUMNS),
    "posted": (GL_ENTRIES, GL),
    "lines": (BUDGET, BUDGET_COLUMNS),
    "files": (FEED_FILES, " ".join(FEED_FILES.columns)),
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **inputs):
        tables = {}
        for name, rows in inputs.items():
            table, columns = TABLE_SPECS[name]
            records = [dict(zip(columns.split(), row)) for row in rows]
            tables[table.name] = [
                tuple(map(record.get, table.columns)) for record in records
            ]
        return query(spark, write_tables(tmp_path, tables))

    return run_query


def assert_rows(df, *expected):
    assert row_multiset(df) == Counter(expected)


def test_key_violations(run):
    vendor = [(1, "A", 5), (1, "A", 5), (1, "A", 6), (1, "a", 5), (None, "B", 5)]
    assert_rows(
        run(loading.key_violations, vendor=vendor, booked=[(7, 1), (7, 1), (8, 1)]),
        ("vendor_prices", day(1), "A", None, 3, 2),
        ("vendor_prices", None, "B", None, 1, 1),
        ("trade_transactions", None, None, 7, 2, 1),
    )


def test_unknown_securities(run):
    prices = [(1, "AB"), (2, "ab "), (3, None), (None, "Z")]
    assert_rows(
        run(
            loading.unknown_securities,
            master=[("AB",)],
            vendor=prices,
            posted=[(1, 9, "X", "ab ")],
        ),
        ("ab ", 1, 0, 0, 1, day(2), day(9), "AB"),
        ("Z", 1, 0, 0, 0, None, None, None),
    )


def test_price_row_checks(run):
    vendor = [(1, "A", 5), (1, None, 0), (2, "A", None)]
    internal = [(2, "A", 5, "2025-03-01 23:59:59"), (2, "B", 5, "2025-03-02 00:00:00")]
    assert_rows(
        run(loading.price_row_checks, vendor=vendor, internal=internal),
        ("VENDOR", day(1), None, 0, "MISSING KEY"),
        ("VENDOR", day(1), None, 0, "NOT POSITIVE"),
        ("VENDOR", day(2), "A", None, "NO PRICE"),
        ("INTERNAL", day(2), "A", 5, "LOADED EARLY"),
    )


def test_budget_row_checks(run):
    lines = [("Jan-25", "Ops", "Rent", 0, 0), ("JAN-25", "Ops", "Rent", -1, 1)]
    assert_rows(
        run(
            loading.budget_row_checks,
            lines=[*lines, ("Feb-25", "Ops", "Rent", None, 3)],
        ),
        ("JAN-25", "Ops", -1, 1, "Rent", "UNREADABLE MONTH"),
        ("JAN-25", "Ops", -1, 1, "Rent", "NEGATIVE BUDGET"),
        ("Feb-25", "Ops", None, 3, "Rent", "MISSING FIELD"),
        ("Feb-25", "Ops", None, 3, "Rent", "UNBUDGETED SPEND"),
    )


def test_header_check(run):
    headers = [
        '\ufeff"price_date",security_id,close_price,source\r\n',
        "",
        "price_date,Security_id,close_price",
        "price_date,security_id,close_price,source,note",
        "security_id,price_date,close_price,source",
    ]
    files = [
        (n, VENDOR.file_name, "2025-03-24", header) for n, header in enumerate(headers)
    ]
    result_df = run(
        loading.header_check,
        files=[*files, (5, "prices.csv", "2025-03-24", headers[0])],
    )
    assert_rows(
        result_df.drop("file_name"),
        (1, "NO HEADER", "price_date,security_id,close_price,source"),
        (2, "MISSING COLUMNS", "security_id,source"),
        (3, "EXTRA COLUMNS", None),
        (4, "WRONG ORDER", None),
        (5, "UNKNOWN FILE", None),
    )


def test_rejected_values(run):
    lines = [
        "2025-03-24,A,,",
        "",
        '2025-02-30,A,"1,5",x',
        "2025-03-24,A,1.00001,x",
        'a"b,c,d,e',
    ]
    assert_rows(
        run(loading.rejected_values, files=[make_feed_file_row(1, VENDOR, *lines)]),
        (1, 4, "price_date", "2025-02-30", "BAD VALUE"),
        (1, 4, "close_price", "1,5", "BAD VALUE"),
        (1, 5, "close_price", "1.00001", "BAD VALUE"),
        (1, 6, "*", 'a"b,c,d,e', "BAD LINE"),
    )


def test_daily_control_scorecard(run):
    vendor = [(1, "A", 100), (1, "B", 100), (8, "A", 100)]
    internal = [(1, "A", 102)]
    booked = [(1, 7, "X", "A", 5), (2, 7, "Y", "A", 3)]
    posted = [(1, 7, "Y", "A", 3, 0)]
    tables = {
        "vendor": vendor,
        "internal": internal,
        "booked": booked,
        "posted": posted,
    }
    assert_rows(
        run(reporting.daily_control_scorecard, **tables),
        (day(1), 2, 2, 0, 0, 0, 2, 0),
        (day(7), 0, 0, 2, 1, 5, 2, 1),
        (day(8), 1, 1, 0, 0, 0, 1, 1),
    )


def test_price_quality_rollup(run):
    vendor = [(1, "A", 100, "feed"), (2, "A", 100, "feed"), (1, "Z", 100, "feed")]
    internal = [(1, "A", 110), (2, "A", 89)]
    assert_rows(
        run(
            pricing.price_quality_rollup,
            master=[("A", "Bond")],
            vendor=vendor,
            internal=internal,
        ),
        ("BOTH", "Bond", "feed", 2, 0, 2, 1),
        ("BOTH", None, "feed", 1, 1, 0, 0),
        ("ASSET CLASS", "Bond", None, 2, 0, 2, 1),
        ("ASSET CLASS", None, None, 1, 1, 0, 0),
        ("SOURCE", None, "feed", 3, 1, 2, 1),
        ("ALL", None, None, 3, 1, 2, 1),
    )


def test_price_restatements(run):
    loaded_at = datetime(2025, 3, 1, 18)
    restated = [
        (1, "A", 9, None),
        (1, "A", 7, loaded_at),
        (1, "A", 7, loaded_at),
        (1, "A", 6, loaded_at),
    ]
    assert_rows(
        run(
            pricing.price_restatements,
            internal=[*restated, (1, "B", 5, None), (1, "B", 5, loaded_at)],
        ),
        (day(1), "A", 3, 9, None, 7, loaded_at, -2),
    )


def test_price_issue_streaks(run):
    vendor = [(n, "A", 100) for n in (1, 2, 5, 6, 7, 8, 9, 10, 11, 12)]
    internal = [(2, "A", 102), (6, "A", 101), (9, "A", 100), (12, "A", 50)]
    assert_rows(
        run(pricing.price_issue_streaks, vendor=vendor, internal=internal),
        ("A", day(1), day(5), 3, 2, False),
        ("A", day(10), day(12), 3, 2, True),
    )


def test_price_rolling_outliers(run):
    # Twenty returns alternating between 25% and -20% have a mean of 2.5, and each deviates by 22.5.
    alternating_prices = [
        (n, security_id, (100, 125)[n % 2]) for n in range(21) for security_id in "AB"
    ]
    result_df = run(
        pricing.price_rolling_outliers,
        vendor=[*alternating_prices, (21, "A", 200), (21, "B", 190)],
    )
    expected_volatility = 22.5 * math.sqrt(20 / 19)
    ((*key, return_pct, volatility, z_score),) = values(result_df)
    assert key == [day(21), "A"]
    assert (return_pct, volatility, z_score) == pytest.approx(
        (100, expected_volatility, 97.5 / expected_volatility)
    )


def test_price_market_model(run):
    # A's price alternates and B's is constant, so the market return is half of A's return.
    vendor = [
        row for n in range(21) for row in ((n, "A", (100, 105)[n % 2]), (n, "B", 100))
    ]
    volatile_row, constant_row = sorted(
        values(run(insights.price_market_model, vendor=vendor))
    )
    assert volatile_row[1:] == pytest.approx((20, 0, 2, 0), abs=1e-6)
    assert constant_row[1:] == pytest.approx((20, 0, 0, 0), abs=1e-6)


def test_break_drilldown(run):
    booked = [
        (1, 1, "X", "A", 5),
        (2, 1, "X", "B", 9),
        (3, 1, "X", "C", 4),
        (4, 1, "Y", "A", 3),
    ]
    posted = [
        (1, 1, "X", None, 5, 0),
        (2, 1, "X", "C", 4, None),
        (3, 1, "Y", "B", 3, 0),
    ]
    assert_rows(
        run(ledger.break_drilldown, booked=booked, posted=posted),
        (day(1), "X", 1, "B", 9, 0, 9, 9),
        (day(1), "X", 2, None, 0, 5, -5, 9),
        (day(1), "X", 3, "A", 5, 0, 5, 9),
    )


def test_duplicate_items(run):
    booked = [
        (4, 1, "X", "A", 5),
        (4, 1, "X", "A", 5),
        (3, 1, "X", "A", 5),
        (9, 1, "X", "A", -5),
    ]
    posted = [
        (1, 1, "X", "A", 5, 0),
        (7, None, "X", None, 3, 1),
        (8, None, "X", None, 2, None),
    ]
    assert_rows(
        run(matching.duplicate_items, booked=booked, posted=posted),
        ("TRANSACTION", day(1), "X", "A", 5, 3, 2, 3),
        ("GL", None, "X", None, 2, 2, 2, 7),
    )


def test_posting_error_causes(run):
    booked = [
        (txn_id, 1, "X", security_id, 5) for txn_id, security_id in enumerate("ABCDE")
    ]
    posted = [
        (6, "X", "A", 5),
        (1, "Y", "B", 5),
        (1, "X", "C", -5),
        (1, "X", "D", 4),
        (7, "X", "E", 5),
    ]
    result_df = run(
        matching.posting_error_causes,
        booked=booked,
        posted=[(9, *row) for row in posted],
    )
    causes = [
        "POSTED LATE",
        "WRONG ACCOUNT",
        "WRONG SIDE",
        "OTHER AMOUNT",
        "NO CANDIDATE",
    ]
    assert_rows(result_df.select("txn_id", "cause"), *enumerate(causes))


def test_heavy_break_accounts(run):
    txn_counts = {"X": 301, "Y": 3, "Z": 1, None: 50}
    booked = [
        (n, 1, account, "A", 5)
        for account, txn_count in txn_counts.items()
        for n in range(txn_count)
    ]
    result_df = run(
        matching.heavy_break_accounts, booked=booked, posted=[(1, 1, "X", "A", 5)] * 5
    )
    assert_rows(result_df, ("X", 296, 300), ("Y", 3, 300))


def test_budget_subtotals(run):
    lines = [("Dec-24", "Ops", "Rent", 10, 8), ("Jan-25", "Ops", "Rent", 10, None)]
    lines += [("Feb-25", "Ops", None, 1, 4), ("FEB-25", "Ops", "Rent", 99, 99)]
    assert_rows(
        run(budget.budget_subtotals, lines=lines),
        ("CATEGORY", 2024, "Ops", "Rent", 10, 8, -2, None),
        ("DEPARTMENT", 2024, "Ops", None, 10, 8, -2, None),
        ("YEAR", 2024, None, None, 10, 8, -2, None),
        ("CATEGORY", 2025, "Ops", "Rent", 10, 0, -10, 8),
        ("CATEGORY", 2025, "Ops", None, 1, 4, 3, None),
        ("DEPARTMENT", 2025, "Ops", None, 11, 4, -7, 8),
        ("YEAR", 2025, None, None, 11, 4, -7, 8),
    )
