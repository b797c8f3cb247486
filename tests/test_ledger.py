"""Test ledger reconciliation boundary conditions and break analysis."""

from decimal import Decimal

from tests.support import GL, TXN_COLUMNS, day, values
from tieout.limits import LedgerLimits
from tieout.operators import breaks, ledger
from tieout.operators.audit import audit_sample
from tieout.operators.ledger_items import build_ledger_items
from tieout.schemas import GL_ENTRIES, TRANSACTIONS


def make_ledger_with_gaps(make, gaps):
    """Return one account's transaction and GL DataFrames, with transactions higher by ``gaps[day]``."""
    return (
        make(
            TRANSACTIONS,
            TXN_COLUMNS,
            *[(n, n, "X", "A", gap) for n, gap in gaps.items()]
        ),
        make(GL_ENTRIES, GL, *[(n, n, "X", "A", 0, 0) for n in gaps]),
    )


def test_break_status_at_threshold_boundaries(make):
    cells_df = ledger.build_ledger_cells(
        *make_ledger_with_gaps(make, {1: 0, 2: "0.01", 3: -10000, 4: "10000.01"})
    )
    assert values(
        ledger.ledger_report(cells_df, ordered=True), "recon_date status"
    ) == [
        (day(4), "CRITICAL BREAK"),
        (day(3), "BREAK"),
        (day(2), "BREAK"),
        (day(1), "RECONCILED"),
    ]
    aging_df = ledger.break_aging(cells_df, day(20), ordered=True)
    assert values(aging_df, "recon_date") == [day(3), day(4)]


def test_custom_limits_override_status_thresholds(make):
    cells_df = ledger.build_ledger_cells(
        *make_ledger_with_gaps(make, {1: "0.99", 2: 1, 3: 51})
    )
    limits = LedgerLimits(tolerance=Decimal(1), critical_amount=Decimal(50))
    assert values(
        ledger.ledger_recon(cells_df, limits, ordered=True), "recon_status"
    ) == [
        "RECONCILED",
        "BREAK — INVESTIGATE",
        "CRITICAL BREAK",
    ]
    summary_df = ledger.break_summary(cells_df, limits, ordered=True)
    assert values(summary_df, "total_break_amount") == [0, 1, 51]


def test_one_sided_cell_handling_differs_by_report(make):
    transactions_df = make(
        TRANSACTIONS, TXN_COLUMNS, (1, 1, "X", "A", 5), (2, 1, "X", "A", -5)
    )
    cells_df = ledger.build_ledger_cells(
        transactions_df, make(GL_ENTRIES, GL, (1, 2, "X", "A", 7, 0))
    )
    assert values(
        ledger.ledger_recon(cells_df, ordered=True), "break_amount recon_status"
    ) == [
        (None, "NO GL ENTRIES FOUND"),
        (None, "NO TRANSACTIONS FOUND"),
    ]
    assert values(
        ledger.ledger_report(cells_df, ordered=True), "break_amount status"
    ) == [
        (-7, "NO TRANSACTIONS"),
        (0, "NO GL ENTRY"),
    ]
    summary_df = ledger.break_summary(cells_df, ordered=True)
    assert values(summary_df, "reconciled breaks total_break_amount") == [
        (1, 0, 0),
        (0, 1, 7),
    ]
    assert ledger.break_aging(cells_df, day(20)).isEmpty()
    assert values(ledger.compute_account_balances(cells_df)) == [("X", 0, 7, -7, 2)]


def test_all_null_credits_are_reported_as_missing_gl_entry(make):
    transactions_df = make(TRANSACTIONS, TXN_COLUMNS, (1, 1, "X", "A", 5))
    cells_df = ledger.build_ledger_cells(
        transactions_df, make(GL_ENTRIES, GL, (1, 1, "X", "A", 5, None))
    )
    assert values(ledger.ledger_report(cells_df), "gl_flow status") == [
        (None, "NO GL ENTRY")
    ]


def test_null_account_ids_do_not_join(make):
    transactions_df = make(
        TRANSACTIONS, TXN_COLUMNS, (1, 1, None, "A", 2), (2, 1, None, "A", 3)
    )
    cells_df = ledger.build_ledger_cells(
        transactions_df, make(GL_ENTRIES, GL, (1, 1, None, "A", 5, 0))
    )
    assert set(values(cells_df, "txn_flow gl_flow")) == {(5, None), (None, 5)}


def test_aging_status_at_threshold_boundaries(make):
    cells_df = ledger.build_ledger_cells(
        *make_ledger_with_gaps(make, {20 - age: 1 for age in (-1, 2, 3, 5, 6)})
    )
    aging_df = ledger.break_aging(cells_df, day(20), ordered=True)
    assert values(aging_df, "days_outstanding aging_status") == [
        (6, "AGED — ESCALATE"),
        (5, "AGING — PRIORITY"),
        (3, "AGING — PRIORITY"),
        (2, "RECENT"),
        (-1, "RECENT"),
    ]


def test_break_episode_ends_only_when_cumulative_difference_is_zero(make):
    items_df = build_ledger_items(
        *make_ledger_with_gaps(make, {1: 5, 2: -12, 3: 0, 4: 7, 5: 0, 40: 3})
    )
    assert sorted(values(breaks.break_episodes(items_df))) == [
        ("X", day(1), day(4), 5, 7, 3),
        ("X", day(40), None, 3, 3, None),
    ]


def test_rollforward_carries_difference_across_inactive_months(make):
    items_df = build_ledger_items(*make_ledger_with_gaps(make, {-80: 5, 1: -2, 2: 0}))
    rollforward_df = breaks.month_end_rollforward(items_df).orderBy("month_start")
    assert values(rollforward_df, "opening_difference closing_difference") == [
        (0, 5),
        (5, 3),
    ]
    assert values(rollforward_df, "break_days") == [1, 1]


def test_offsetting_accounts_are_clustered_transitively(make):
    gaps = [
        (1, "c", 5),
        (1, "b", -5),
        (2, "b", 8),
        (2, "a", -8),
        (3, "y", 2),
        (3, "z", -2),
    ]
    gaps += [(4, "cent", "0.01"), (4, "a", "-0.01"), (5, "same sign", 9), (5, "a", 9)]
    transactions_df = make(
        TRANSACTIONS,
        TXN_COLUMNS,
        *[(1, n, account, "A", gap) for n, account, gap in gaps]
    )
    clusters_df = breaks.misposting_clusters(
        build_ledger_items(transactions_df, make(GL_ENTRIES))
    )
    assert sorted(values(clusters_df)) == [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
        ("y", "y", 2, 1),
        ("z", "y", 2, 1),
    ]


def test_audit_sample_selects_posting_whose_cumulative_weight_reaches_sample_point(
    make,
):
    weights = {-(2**62): 5, -1: 0, 0: "9.99", 2**23: "0.01", 2**45: 25, 2**62: 4}
    postings_df = make(GL_ENTRIES, "gl_id debit", *weights.items(), (2**45, 1))
    sample_df = audit_sample(postings_df, interval=Decimal(10), start=Decimal(5))
    assert sorted(values(sample_df, "gl_id cumulative_weight n_hits")) == [
        (-(2**62), 5, 1),
        (2**23, 15, 1),
        (2**45, 40, 2),
    ]
