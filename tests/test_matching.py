"""Tests for item matching, using naive reference implementations and seeded cases."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import pytest

from tests.odd_tables import generate_edge_case_rows
from tests.support import GL, TXN_COLUMNS, row_multiset, day, values
from tieout.functions.frames import union_by_name
from tieout.models.suggestions import match_suggestions
from tieout.operators import matching, set_matching, staged_clearing
from tieout.operators.clearing_rules import Item, clear_account, clearing_rules
from tieout.operators.ledger_items import ITEM_COLUMNS, build_ledger_items
from tieout.operators.matching import UNMATCHED
from tieout.operators.nearest_matching import match_items_nearest
from tieout.operators.open_items import (
    clear_items,
    compute_open_item_aging,
    find_reversal_pairs,
)
from tieout.operators.set_matching import clear_unmatched_items, match_many_to_many
from tieout.operators.staged_clearing import clear_in_stages
from tieout.scaling.groups import ROWS_PER_TASK_SETTING
from tieout.schemas import GL_ENTRIES, TRANSACTIONS
from tieout.sources.parquet import read_tables
from tieout.sources.scratch import materialize


@pytest.fixture(params=["realistic", "odd", "empty"])
def sides(request, spark, make, sample_dir):
    if request.param == "realistic":
        return read_tables(spark, sample_dir, TRANSACTIONS, GL_ENTRIES)
    rows = generate_edge_case_rows() if request.param == "odd" else {}
    return [
        make(t, " ".join(t.columns), *rows.get(t.name, []))
        for t in (TRANSACTIONS, GL_ENTRIES)
    ]


def make_ledger_items(make, txn_rows, gl_rows, account="X"):
    """Build ledger items for one account from ``(id, day, security, amount)`` tuples."""
    return build_ledger_items(
        make(
            TRANSACTIONS,
            TXN_COLUMNS,
            *[(*item[:2], account, *item[2:]) for item in txn_rows],
        ),
        make(GL_ENTRIES, GL, *[(*item[:2], account, *item[2:], 0) for item in gl_rows]),
    )


def test_items_with_same_match_key_pair_in_id_order(make):
    txn_rows = [(9, 1, "A", 5), (3, 1, "A", 5), (7, 1, "A", 5), (1, 1, None, 5)]
    gl_rows = [(20, 1, "A", 5), (10, 1, "A", 5), (2, 1, None, 5)]
    pairs = matching.match_items(make_ledger_items(make, txn_rows, gl_rows))
    assert set(values(pairs, "txn_id gl_id status")) == {
        (3, 10, "MATCHED"),
        (7, 20, "MATCHED"),
        (9, None, "TRANSACTION ONLY"),
        (1, None, "TRANSACTION ONLY"),
        (None, 2, "GL ONLY"),
    }


@pytest.mark.usefixtures("either_plan")
def test_each_waterfall_pass_processes_only_unmatched_items(make):
    txn_rows = [
        (1, 1, "A", 5),
        (2, 1, "A", 9),
        (3, 1, "B", 2),
        (4, 1, "C", 4),
        (5, 1, "C", None),
    ]
    gl_rows = [
        (11, 1, "A", 5),
        (12, 1, "A", 6),
        (13, 1, "A", 3),
        (14, 1, None, 6),
        (15, 2, "A", 0),
    ]
    ids_by_rule = defaultdict(set)
    for item in matching.match_waterfall(
        make_ledger_items(make, txn_rows, gl_rows)
    ).collect():
        ids_by_rule[item.rule].add(item.item_id)
    assert ids_by_rule == {
        "ONE TO ONE": {1, 11},
        "SECURITY TOTAL": {2, 12, 13},
        "DAY TOTAL": {3, 4, 14},
        "UNMATCHED": {5, 15},
    }


def naive_nearest_matches(transactions, postings):
    def collect_unambiguous_rows(df):
        rows = set(df.collect())
        id_counts = Counter(row[0] for row in rows)
        return [row for row in rows if id_counts[row[0]] == 1 and row[1] is not None]

    gl_by_key = defaultdict(list)
    for gl in collect_unambiguous_rows(postings):
        gl_by_key[
            gl.account_id, gl.security_id, (gl.debit or 0) - (gl.credit or 0)
        ].append(gl)
    candidates = [
        (txn.txn_id, gl.gl_id, *key, (gl.entry_date - txn.txn_date).days)
        for txn in collect_unambiguous_rows(transactions)
        if None not in (key := (txn.account_id, txn.security_id, txn.amount))
        for gl in gl_by_key[key]
    ]
    matches = []
    matched_txn_ids = set()
    matched_gl_ids = set()
    for pair in sorted(candidates, key=lambda pair: (abs(pair[-1]), pair[0], pair[1])):
        if (
            abs(pair[-1]) <= 5
            and pair[0] not in matched_txn_ids
            and pair[1] not in matched_gl_ids
        ):
            matches.append(pair)
            matched_txn_ids.add(pair[0])
            matched_gl_ids.add(pair[1])
    return Counter(matches)


def test_nearest_matching_equals_naive_reference(sides):
    assert row_multiset(match_items_nearest(*sides)) == naive_nearest_matches(*sides)


def test_nearest_matching_is_exact_for_oversized_groups(make, configure):
    configure(ROWS_PER_TASK_SETTING, 45)
    rng = random.Random(5)
    txn_rows = [(n, rng.choice([1, 3, 5, 7, 8, 13]), "X", "A", 5) for n in range(70)]
    gl_rows = [(n, rng.choice([2, 4, 6, 8, 10, 18]), "X", "A", 5, 0) for n in range(70)]
    txn_rows += [(100, 1, "Y", "A", 5), (101, 2, "Y", "A", 5)]
    gl_rows += [(100, 4, "Y", "A", 5, 0)]
    sides = make(TRANSACTIONS, TXN_COLUMNS, *txn_rows), make(GL_ENTRIES, GL, *gl_rows)
    assert row_multiset(match_items_nearest(*sides)) == naive_nearest_matches(*sides)


# Maps each rule to transactions and postings that only it can clear. Items with ID 0 are noise.
SEEDED_MATCH_CASES = {
    "LATE": ([(1, 1, "A", 7), (0, 1, "A", 50)], [(2, 6, "A", 7), (0, 8, "A", 50)]),
    "SPLIT POSTING": (
        [(1, 1, "A", 7), (0, 1, "A", 50)],
        [(2, 3, "A", 3), (3, 3, "A", 4)],
    ),
    "PART OF DAY": (
        [(1, 1, "A", 700)],
        [(2, 3, "A", 300), (3, 3, "A", 400), (0, 3, "A", 55)],
    ),
    "SECURITY DAYS": (
        [(1, 1, "A", 10), (0, 2, "A", 99), (2, 3, "A", 25)],
        [(3, 2, "A", 15), (4, 5, "A", 20), (0, 5, "B", 1)],
    ),
    "OTHER SECURITY": (
        [(1, 1, "A", 7), (0, 1, "B", 50)],
        [(2, 1, "a", 7), (0, 1, "A", 9)],
    ),
    "NET POSTING": (
        [(1, 1, "A", 3), (2, 1, "B", 4)],
        [(3, 2, None, 7), (0, 2, None, 50)],
    ),
    "ACCOUNT DAYS": (
        [(1, 1, "A", 3), (2, 2, "B", 9), (0, 3, "A", 99)],
        [(3, 4, None, 7), (4, 6, "C", 5)],
    ),
}


def test_finds_seeded_match_sets_among_noise(make):
    items = union_by_name(
        make_ledger_items(make, *case, account=rule)
        for rule, case in SEEDED_MATCH_CASES.items()
    )
    result = match_many_to_many(items).collect()
    for rule, (txn_rows, gl_rows) in SEEDED_MATCH_CASES.items():
        rows = [row for row in result if row.account_id == rule]
        assert len(rows) == len(txn_rows + gl_rows)
        assert {(row.rule, row.match_id) for row in rows if not row.item_id} == {
            (UNMATCHED, None)
        }
        assert {row.rule for row in rows if row.item_id} == {rule}
        assert len({row.match_id for row in rows if row.item_id}) == 1


def test_match_sets_balance_and_each_unmatched_item_appears_once(sides):
    items = build_ledger_items(*sides)
    columns = " ".join(ITEM_COLUMNS)
    result = match_many_to_many(items)
    unmatched_df = matching.match_waterfall(items).filter("rule = 'UNMATCHED'")
    assert row_multiset(result, columns) == row_multiset(unmatched_df, columns)

    matches = defaultdict(list)
    for row in result.filter("match_id IS NOT NULL").collect():
        matches[row.match_id].append(row)
    for members in matches.values():
        txn_amounts, gl_amounts = (
            [m.amount for m in members if m.side == s] for s in ("TRANSACTION", "GL")
        )
        dates = [member.item_date for member in members]
        assert txn_amounts and gl_amounts and sum(txn_amounts) == sum(gl_amounts)
        assert (max(dates) - min(dates)).days <= 5
        assert len({(member.account_id, member.rule) for member in members}) == 1
    assert (
        naive_find_splits(result.filter("rule = 'UNMATCHED'").drop("match_id").dropna())
        == []
    )


def naive_find_splits(open_items):
    """Find items equal to the sum of two to four opposite-side items from a single nearby day."""
    amounts_by_holding = defaultdict(lambda: defaultdict(list))
    for row in open_items.collect():
        amounts_by_holding[row.account_id, row.security_id][
            row.side, row.item_date
        ].append(row.amount)
    return [
        (holding, target)
        for holding, daily_amounts in amounts_by_holding.items()
        for (side, date), targets in daily_amounts.items()
        for (other_side, other_date), parts in daily_amounts.items()
        if side != other_side and abs(date - other_date).days <= 5
        for target in targets
        if any(
            sum(subset) == target
            for size in (2, 3, 4)
            for subset in combinations(parts, size)
        )
    ]


def test_part_of_day_rule_clears_transaction_subset_in_large_group(make):
    noise_rows = [(0, 1, "A", 10_007 * n * n) for n in range(1, 150)]
    txn_rows = [
        (1, 1, "A", 300),
        (2, 1, "A", 400),
        (3, 1, "A", -9),
        (4, 1, "A", 2),
        *noise_rows,
    ]
    cleared = match_many_to_many(
        make_ledger_items(make, txn_rows, [(5, 2, "A", 693), (0, 2, "A", 55)])
    )
    assert row_multiset(cleared, "item_id rule") == {(0, UNMATCHED): 150} | {
        (item_id, "PART OF DAY"): 1 for item_id in range(1, 6)
    }


def test_oversized_account_clearing_equals_single_task_result(make, configure):
    rng = random.Random(3)

    def generate_rows(amounts):
        keys = [
            (rng.randint(1, 60), rng.randint(1, 25), rng.choice([*"AAB", None]))
            for _ in range(60)
        ]
        return [(*key, rng.choice(amounts)) for key in keys]

    txn_rows = generate_rows(range(-9, 40))
    gl_rows = generate_rows(range(-9, 15))
    txn_rows += [(7, 40, "C", 9)] * 20
    gl_rows += [(7, 41, "C", 3)] * 50
    for offset, case in enumerate(SEEDED_MATCH_CASES.values(), 3):
        for side_rows, seeded_rows in zip((txn_rows, gl_rows), case):
            side_rows += [
                (item_id, day_number + 20 * offset, *rest)
                for item_id, day_number, *rest in seeded_rows
            ]
    items = union_by_name(
        [
            make_ledger_items(make, txn_rows, gl_rows),
            make_ledger_items(make, *SEEDED_MATCH_CASES["LATE"], "Y"),
        ]
    )
    single_task_result = row_multiset(clear_unmatched_items(items, clearing_rules()))
    configure(ROWS_PER_TASK_SETTING, 100)
    assert (
        row_multiset(clear_unmatched_items(items, clearing_rules()))
        == single_task_result
    )
    assert {row[-2] for row in single_task_result} == {
        UNMATCHED,
        "REVERSED",
        *SEEDED_MATCH_CASES,
    }


@pytest.fixture
def staged(monkeypatch):
    """Record the securities that use staged clearing (one plan per rule) for per-security rules."""
    securities = set()

    def spy_clear_in_stages(items, rules):
        if any(rule.by_security for rule in rules):
            securities.update(values(items, "security_id"))
        return clear_in_stages(items, rules)

    monkeypatch.setattr(set_matching, "clear_in_stages", spy_clear_in_stages)
    return securities


def make_many_small_holdings(make):
    """Build one account with 30 securities, each with a split posting and an unmatched posting."""
    txn_rows = [(n, 1, f"S{n}", 700) for n in range(30)]
    gl_rows = [(n, 3, f"S{n}", amount) for n in range(30) for amount in (300, 400, 55)]
    return make_ledger_items(make, txn_rows, gl_rows)


def test_large_account_uses_staged_clearing_only_for_large_holdings(
    make, configure, staged
):
    txn_rows = [(7, 200, "A", 9)] * 20
    gl_rows = [(7, 201, "A", 3)] * 50
    gl_rows += [(8, 220, "A", 6), (9, 228, "A", -6)]
    for offset, case in enumerate(SEEDED_MATCH_CASES.values(), 1):
        for side_rows, seeded_rows in zip((txn_rows, gl_rows), case):
            side_rows += [
                (item_id, day_number + 20 * offset, *rest)
                for item_id, day_number, *rest in seeded_rows
            ]
    items = union_by_name(
        [make_many_small_holdings(make), make_ledger_items(make, txn_rows, gl_rows)]
    )
    single_task_result = row_multiset(match_many_to_many(items))
    configure(ROWS_PER_TASK_SETTING, 50)
    assert row_multiset(match_many_to_many(items)) == single_task_result
    assert staged == {"A"}


def test_suggestions_for_large_account_skip_staged_clearing(make, configure, staged):
    txn_rows = [(n, 1, "X", f"S{n}", 700) for n in range(30)]
    gl_rows = [(100 + n, 2, "X", f"S{n}", 70, 0) for n in range(30)]
    configure(ROWS_PER_TASK_SETTING, 50)
    suggestions = match_suggestions(
        make(TRANSACTIONS, TXN_COLUMNS, *txn_rows), make(GL_ENTRIES, GL, *gl_rows)
    )
    assert row_multiset(suggestions, "txn_id place gl_id") == {
        (n, 1, 100 + n): 1 for n in range(30)
    }
    assert not staged


def test_aging_for_large_account_skips_staged_clearing(make, configure, staged):
    configure(ROWS_PER_TASK_SETTING, 50)
    aging_df = compute_open_item_aging(make_many_small_holdings(make), day(20))
    assert values(aging_df) == [("X", "AGED — ESCALATE", 0, 30, -1650, 1650, day(3))]
    assert not staged


def test_large_holding_search_distributes_days_across_tasks(
    make, configure, monkeypatch
):
    task_counts = []

    def spy_materialize(df):
        materialized_df = materialize(df)
        if "uses" in df.columns:
            task_counts.append(len(materialized_df.inputFiles()))
        return materialized_df

    monkeypatch.setattr(staged_clearing, "materialize", spy_materialize)
    configure(ROWS_PER_TASK_SETTING, 50)
    txn_rows = [(n, 20 * n, "A", 700) for n in range(1, 16)]
    gl_rows = [
        (n, 20 * n + 1, "A", amount) for n in range(1, 16) for amount in (300, 400, 55)
    ]
    rules = [rule for rule in clearing_rules() if rule.name == "PART OF DAY"]
    cleared = clear_unmatched_items(make_ledger_items(make, txn_rows, gl_rows), rules)
    assert row_multiset(cleared, "rule") == {"PART OF DAY": 45, UNMATCHED: 15}
    assert min(task_counts) > 1


def test_items_outside_match_window_are_only_checked_for_reversals():
    items = [
        Item(1, "TRANSACTION", 1, "A", 7),
        Item(2, "GL", 7, "A", 7),
        Item(3, "GL", 8, "A", 4),
        Item(4, "GL", 18, "A", -4),
    ]
    with patch("tieout.operators.clearing_rules._parts_of_lots") as mock_search:
        assert clear_account(items, clearing_rules()) == {
            3: ("REVERSED", 3),
            4: ("REVERSED", 3),
        }
    mock_search.assert_not_called()


def test_reversal_cancels_duplicate_instead_of_matched_posting(make):
    gl_rows = [
        (1, 1, "A", 5),
        (2, 1, "A", 5),
        (3, 4, "A", -5),
        (4, 5, "A", -5),
        (5, 16, "A", 5),
    ]
    pairs = find_reversal_pairs(make_ledger_items(make, [(9, 1, "A", 5)], gl_rows))
    assert values(pairs) == [("X", "A", 5, 2, day(1), 3, day(4))]


def test_late_postings_are_not_reversals_and_reversals_are_not_aged(make):
    txn_rows = [(1, 1, "A", 100), (2, 2, "A", -100)]
    late_rows = [(1, 2, "A", 100), (2, 3, "A", -100)]
    net_rows = [(3, 1, None, 8), (4, 9, None, -8)]
    duplicate_id_rows = [
        (5, 1, "B", 6),
        (5, 1, "B", 6),
        (6, 2, "B", -6),
        (6, 4, "B", -6),
    ]
    items = make_ledger_items(make, txn_rows, late_rows + net_rows + duplicate_id_rows)
    assert row_multiset(
        find_reversal_pairs(items), "security_id debit_id credit_id credit_date"
    ) == {
        (None, 3, 4, day(9)): 1,
        ("B", 5, 6, day(2)): 1,
        ("B", 5, 6, day(4)): 1,
    }
    assert compute_open_item_aging(items, day(20)).isEmpty()


def pop_nearest_pairs(left_rows, right_rows, max_days):
    """Yield nearest-date pairs by brute force, removing the paired rows from both lists."""
    candidates = [
        (abs(a.item_date - b.item_date).days, a[1:3], b[1:3], a, b)
        for a in left_rows
        for b in right_rows
    ]
    for days, *_, left, right in sorted(
        candidates, key=lambda candidate: candidate[:3]
    ):
        if days <= max_days and left in left_rows and right in right_rows:
            left_rows.remove(left)
            right_rows.remove(right)
            yield left, right


def test_reversals_equal_naive_reference(sides):
    items = build_ledger_items(*sides)
    rows_by_key = defaultdict(lambda: ([], []))
    unmatched_df = (
        matching.match_waterfall(items)
        .filter("rule = 'UNMATCHED'")
        .select(*ITEM_COLUMNS)
    )
    for row in unmatched_df.dropna(
        subset=["item_date", "account_id", "amount"]
    ).collect():
        rows_by_key[row.account_id, row.security_id, row.amount][
            row.side == "GL"
        ].append(row)

    late_pairs = [
        pair
        for key, group in rows_by_key.items()
        if key[1] is not None
        for pair in pop_nearest_pairs(*group, 5)
    ]
    expected = Counter(
        (account, security, amount, *debit[1:3], *credit[1:3])
        for (account, security, amount), (_, debits) in list(rows_by_key.items())
        if amount > 0
        for debit, credit in pop_nearest_pairs(
            debits, rows_by_key[account, security, -amount][1], 10
        )
    )
    assert row_multiset(find_reversal_pairs(items)) == expected
    rule_counts = row_multiset(match_many_to_many(items), "rule")
    assert (rule_counts["LATE"], rule_counts["REVERSED"]) == (
        2 * len(late_pairs),
        2 * expected.total(),
    )


def test_every_item_is_cleared_or_aged(make):
    txn_rows = [
        (1, 1, "A", 5),
        (2, 1, "B", 7),
        (3, 1, "C", 9),
        (4, 17, "D", 1),
        (5, None, "D", 1),
    ]
    gl_rows = [(1, 1, "A", 5), (2, 2, "B", 7), (3, 3, "C", 4), (3, 3, "C", 5)]
    gl_rows += [(6, 1, "E", 2), (6, 9, "E", -2)]
    result = clear_items(make_ledger_items(make, txn_rows, gl_rows), day(20))
    assert row_multiset(result, "item_id rule set_rule aging_status") == {
        (1, "ONE TO ONE", None, None): 2,
        (2, "LATE", None, None): 2,
        (3, "LEFTOVER", "SPLIT POSTING", None): 3,
        (4, "LEFTOVER", None, "AGING — PRIORITY"): 1,
        (5, "LEFTOVER", None, "UNDATED"): 1,
        (6, "REVERSED", None, None): 2,
    }
    links = set(values(result, "item_id pair_id set_id"))
    assert sorted(
        (n, bool(pair_id), bool(set_id))
        for n, pair_id, set_id in links
        if pair_id or set_id
    ) == [
        (2, True, False),
        (3, False, True),
        (6, True, False),
    ]


def test_aging_includes_only_uncleared_items(make):
    txn_rows = [(1, 1, "A", 5), (2, 1, "A", 7), (3, 19, "A", -2), (4, None, "A", 1)]
    aging_df = compute_open_item_aging(
        make_ledger_items(make, txn_rows, [(1, 3, "A", 5), (2, 9, "B", 3)]), day(20)
    )
    assert set(values(aging_df.drop("account_id"))) == {
        ("AGED — ESCALATE", 1, 1, 4, 10, day(1)),
        ("RECENT", 1, 0, -2, 2, day(19)),
        ("UNDATED", 1, 0, 1, 1, None),
    }


def test_open_items_sum_to_net_difference_per_account(sides):
    items = build_ledger_items(*sides)
    residuals = defaultdict(int)
    for side, account, amount in values(items, "side account_id amount"):
        residuals[account] += (amount or 0) * (1 if side == "TRANSACTION" else -1)
    for account, net_amount in values(
        compute_open_item_aging(items, day(20)), "account_id net_amount"
    ):
        residuals[account] -= net_amount
    assert not any(residuals.values())
