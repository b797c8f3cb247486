"""Sequential algorithms that cannot be written as column expressions.

Each runs inside a vectorised UDF on one small group that Spark has already formed.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_SIZES = (2, 3, 4)
_PAIRS_AT_ONCE = 2_000_000
# Up to this many combinations, a brute-force check is faster than building the NumPy arrays.
_SMALL_SEARCH_THRESHOLD = 500

_SubsetSums = tuple[np.ndarray, np.ndarray]


def clip_outliers(values: Sequence[int], num_stddevs: int) -> tuple[int, int, int, int]:
    """Iteratively drop values over ``num_stddevs`` population standard deviations from the mean.

    Returns the count, minimum and maximum of the remaining values, and the number of passes that
    dropped any. The comparison is squared and scaled by the count to use exact integer arithmetic.
    """
    n_passes = 0
    while True:
        count, total = len(values), sum(values)
        bound = num_stddevs**2 * (
            count * sum(value * value for value in values) - total**2
        )
        inliers = [value for value in values if (count * value - total) ** 2 <= bound]
        if len(inliers) == count:
            return count, min(inliers), max(inliers), n_passes
        values = inliers
        n_passes += 1


def pair_by_distance(
    transactions: Iterable[tuple[int, int]],
    postings: Iterable[tuple[int, int]],
    distances: Sequence[int],
) -> Iterator[tuple[int, int, int, int]]:
    """Greedily match ``(id, day)`` items by distance in days, transaction id, then posting id.

    Yields ``(txn_id, txn_day, posting_id, posting_day)`` for each match.
    """
    postings_by_day = defaultdict(list)
    for posting_id, day in sorted(postings, reverse=True):
        postings_by_day[day].append(posting_id)
    unmatched = sorted(transactions)
    for distance in distances:
        still_unmatched = []
        for txn_id, day in unmatched:
            candidate_days = [
                d for d in (day - distance, day + distance) if postings_by_day.get(d)
            ]
            if candidate_days:
                posting_day = min(candidate_days, key=lambda d: postings_by_day[d][-1])
                yield txn_id, day, postings_by_day[posting_day].pop(), posting_day
            else:
                still_unmatched.append((txn_id, day))
        unmatched = still_unmatched


def lags_nearest_first(max_days: int) -> list[int]:
    """Return the allowed posting lags in days, ordered by magnitude: 0, 1, -1, 2, -2 and so on."""
    return sorted(range(max_days, -max_days - 1, -1), key=abs)


def extract_split_matches(
    booked: Counter, posted: Counter
) -> Iterator[tuple[Counter, Counter, int]]:
    """Extract all matches where one amount equals the sum of two to four on the other side.

    Both inputs count items by amount, so duplicates add no cost, and are decremented in place.
    Yields the booked amounts, the posted amounts and the number of occurrences of each match.
    Smaller matches take priority, then those with a single transaction, then lower amounts.
    """
    max_items = max(booked.total(), posted.total())
    for size in SPLIT_SIZES:
        if size > max_items:
            break
        yield from _find_splits(booked, posted, size)
        for single, parts, n_matches in _find_splits(posted, booked, size):
            yield parts, single, n_matches


def _find_splits(
    singles: Counter, parts: Counter, size: int
) -> Iterator[tuple[Counter, Counter, int]]:
    """Match single amounts to sums of ``size`` parts with a meet-in-the-middle search."""
    n_combinations = comb(parts.total(), size)
    if n_combinations == 0:
        return
    if n_combinations <= _SMALL_SEARCH_THRESHOLD:
        totals = map(sum, combinations(parts.elements(), size))
        if not any(map(singles.get, totals)):
            return
    amounts = np.array(sorted(+parts))
    targets = [
        amount
        for amount in sorted(+singles)
        if size * amounts[0] <= amount <= size * amounts[-1]
    ]
    for lower in _sorted_sums(amounts, size // 2) if targets else ():
        for upper in _sorted_sums(amounts, size - size // 2):
            for target in filter(singles.get, targets):
                for subset in _find_subsets_with_sum(target, lower, upper, parts):
                    n_available = min(
                        parts[amount] // n for amount, n in subset.items()
                    )
                    if n_matches := min(singles[target], n_available):
                        singles[target] -= n_matches
                        parts.subtract(
                            {amount: n * n_matches for amount, n in subset.items()}
                        )
                        yield Counter([target]), subset, n_matches
                    if not singles[target]:
                        break


def _sorted_sums(amounts: np.ndarray, size: int) -> Iterator[_SubsetSums]:
    """Yield all combinations of one or two amounts in bounded batches, each sorted by sum."""
    if size == 1:
        yield amounts, amounts[:, None]
        return
    step = max(1, _PAIRS_AT_ONCE // len(amounts))
    for start in range(0, len(amounts), step):
        first, second = np.triu_indices(
            min(step, len(amounts) - start), start, len(amounts)
        )
        pairs = np.column_stack([amounts[start + first], amounts[second]])
        sums = pairs[:, 0] + pairs[:, 1]
        order = sums.argsort(kind="stable")
        yield sums[order], pairs[order]


def _find_subsets_with_sum(
    target: int, lower: _SubsetSums, upper: _SubsetSums, remaining: Counter
) -> Iterator[Counter]:
    (low_sums, low_subsets), (high_sums, high_subsets) = lower, upper
    start, end = low_sums.searchsorted(
        [target - high_sums[-1], target - high_sums[0] + 1]
    )
    complements = target - low_sums[start:end]
    positions = high_sums.searchsorted(complements)
    for hit in np.flatnonzero(high_sums[positions] == complements):
        low = low_subsets[start + hit].tolist()
        if all(map(remaining.get, low)):
            candidates = high_subsets[
                positions[hit] : high_sums.searchsorted(complements[hit], "right")
            ].tolist()
            yield from (
                Counter(low + high)
                for high in candidates
                if all(map(remaining.get, high))
            )


def match_daily_totals(
    booked: dict[int, int], posted: dict[int, int], max_days: int
) -> Iterator[tuple[tuple[int, ...], tuple[int, ...]]]:
    """Find sets of booked days and posted days with equal, non-zero totals.

    All days in a match are within ``max_days`` of each other, and no day is used twice. Matches
    with a shorter date span take priority, then those with fewer days, until none remain.
    """
    booked, posted = dict(booked), dict(posted)
    # Removing days never creates a match, so prune start days that have none in the widest window.
    start_days = [
        start_day
        for start_day in sorted(booked.keys() | posted.keys())
        if _has_equal_subset_sum(
            booked, posted, range(start_day, start_day + max_days + 1)
        )
    ]
    for span in range(max_days + 1):
        for start_day in [day for day in start_days if day in booked or day in posted]:
            days = range(start_day, start_day + span + 1)
            if days[-1] not in booked and days[-1] not in posted:
                continue
            while match := _find_smallest_match(booked, posted, days):
                for totals, matched_days in zip((booked, posted), match):
                    for day in matched_days:
                        del totals[day]
                yield match


def _has_equal_subset_sum(
    booked: dict[int, int], posted: dict[int, int], days: range
) -> bool:
    sums = [[0], [0]]
    for side_sums, totals in zip(sums, (booked, posted)):
        for total in filter(None, map(totals.get, days)):
            side_sums += [partial_sum + total for partial_sum in side_sums]
    return any(set(sums[0]).intersection(sums[1]))


def _find_smallest_match(
    booked: dict[int, int], posted: dict[int, int], days: range
) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
    booked_sets = _index_subsets_by_total(booked, days)
    posted_sets = _index_subsets_by_total(posted, days)
    common_totals = (booked_sets.keys() & posted_sets.keys()) - {0}
    matches = [(booked_sets[total], posted_sets[total]) for total in common_totals]
    return min(
        matches, key=lambda match: (len(match[0]) + len(match[1]), match), default=None
    )


def _index_subsets_by_total(
    totals: dict[int, int], days: range
) -> dict[int, tuple[int, ...]]:
    active_days = [day for day in days if day in totals]
    smallest_by_total: dict[int, tuple[int, ...]] = {}
    for size in range(1, len(active_days) + 1):
        for subset in combinations(active_days, size):
            smallest_by_total.setdefault(sum(totals[day] for day in subset), subset)
    return smallest_by_total
