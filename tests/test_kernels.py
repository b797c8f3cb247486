"""Test the sequential kernels against brute-force reference implementations."""

from collections import Counter
from fractions import Fraction
from itertools import combinations, product
from statistics import mean, pvariance
from unittest.mock import patch

from hypothesis import given, settings
from hypothesis import strategies as st

from tieout.functions.kernels import (
    match_daily_totals,
    clip_outliers,
    pair_by_distance,
    extract_split_matches,
)

thorough_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
dated_items = st.dictionaries(st.integers(0, 60), st.integers(0, 12), max_size=15)
small_amounts = st.lists(st.integers(-5, 12) | st.integers(20, 45), max_size=12)
daily_totals = st.dictionaries(st.integers(0, 12), st.integers(-4, 9), max_size=6)


@thorough_settings
@given(
    st.lists(st.integers(-3, 3), min_size=1, max_size=60),
    st.lists(st.integers(), max_size=4),
)
def test_clip_outliers_matches_exact_arithmetic(typical_values, extreme_values):
    inliers, n_passes = [
        Fraction(value) for value in typical_values + extreme_values
    ], 0
    while outliers := {
        x for x in inliers if (x - mean(inliers)) ** 2 > 9 * pvariance(inliers)
    }:
        inliers, n_passes = [x for x in inliers if x not in outliers], n_passes + 1
    assert clip_outliers(typical_values + extreme_values, 3) == (
        len(inliers),
        min(inliers),
        max(inliers),
        n_passes,
    )


def test_clip_outliers_keeps_value_at_exactly_three_sigma():
    assert clip_outliers([0] * 9 + [10], 3) == (10, 0, 10, 0)
    assert clip_outliers([0] * 10 + [10], 3) == (10, 0, 0, 1)


@thorough_settings
@given(dated_items, dated_items)
def test_pair_by_distance_matches_greedy_reference(txn_days, gl_days):
    expected = {}
    candidates = [
        (abs(txn_days[t] - gl_days[g]), t, g) for t, g in product(txn_days, gl_days)
    ]
    for distance, txn_id, gl_id in sorted(candidates):
        if distance <= 5 and txn_id not in expected and gl_id not in expected.values():
            expected[txn_id] = gl_id
    pairs = pair_by_distance(txn_days.items(), gl_days.items(), range(6))
    assert sorted(pairs) == sorted(
        (t, txn_days[t], g, gl_days[g]) for t, g in expected.items()
    )


@thorough_settings
@given(daily_totals, daily_totals)
def test_daily_total_matches_are_valid_and_maximal(txn_totals, gl_totals):
    def is_valid_match(txn_days, gl_days):
        days = txn_days + gl_days
        totals = sum(txn_totals[d] for d in txn_days), sum(
            gl_totals[d] for d in gl_days
        )
        return max(days) - min(days) <= 3 and totals[0] == totals[1] != 0

    unmatched_by_side = set(txn_totals), set(gl_totals)
    for match in match_daily_totals(txn_totals, gl_totals, 3):
        assert is_valid_match(*match)
        for unmatched_days, matched_days in zip(unmatched_by_side, match):
            assert unmatched_days >= set(matched_days)
            unmatched_days -= set(matched_days)
    subsets = [
        [s for n in range(1, 5) for s in combinations(unmatched_days, n)]
        for unmatched_days in unmatched_by_side
    ]
    assert not any(is_valid_match(*match) for match in product(*subsets))


def test_small_input_without_split_matches_skips_building_sum_arrays():
    with patch("tieout.functions.kernels._sorted_sums") as mock_sorted_sums:
        assert not list(
            extract_split_matches(Counter([70, 95]), Counter([3, 10, 21, 50, 90]))
        )
    mock_sorted_sums.assert_not_called()


@thorough_settings
@given(small_amounts, small_amounts, st.sampled_from([1, 25, 10**6]))
def test_split_matches_are_valid_and_maximal(txn_amounts, gl_amounts, batch_size):
    unmatched_by_side = (Counter(txn_amounts), Counter(gl_amounts))
    matched_by_side = ([], [])
    with patch("tieout.functions.kernels._PAIRS_AT_ONCE", batch_size):
        splits = list(extract_split_matches(*unmatched_by_side))
    for *amount_counts, n_matches in splits:
        sides = [list(counts.elements()) for counts in amount_counts]
        assert sum(sides[0]) == sum(sides[1]) and sorted(map(len, sides)) in (
            [1, 2],
            [1, 3],
            [1, 4],
        )
        for matched, side_amounts in zip(matched_by_side, sides):
            matched += side_amounts * n_matches
    for input_amounts, matched, unmatched in zip(
        (txn_amounts, gl_amounts), matched_by_side, unmatched_by_side
    ):
        assert sorted([*matched, *unmatched.elements()]) == sorted(input_amounts)
    for targets, parts in (unmatched_by_side, unmatched_by_side[::-1]):
        subset_sums = {
            sum(subset)
            for size in (2, 3, 4)
            for subset in combinations(parts.elements(), size)
        }
        assert not subset_sums & set(targets.elements())
