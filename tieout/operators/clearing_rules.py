"""Clearing rules for unmatched items, and the logic that applies them to an account in one task.

A lot is all of one side's unmatched items on one day, within a security or the whole account.
Among a few dozen arbitrary amounts, some subset sums nearly always agree by chance, and such a
false positive would hide a real break. Match sets therefore mirror how postings are created:
from single items, from up to four items of a security's lot, and from whole lots of any size.
"""

import sys
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark import cloudpickle

from tieout.functions.kernels import (
    match_daily_totals,
    lags_nearest_first,
    pair_by_distance,
    extract_split_matches,
)
from tieout.operators.ledger_items import POSTING, TRANSACTION

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LATE, REVERSED = "LATE", "REVERSED"
SIDES = (TRANSACTION, POSTING)

# Matching methods, in order: two lots with equal totals; two offsetting postings; one item against
# part of a lot; any lots from both sides whose totals balance.
PAIR = "pair"
CANCEL = "cancel"
SPLIT = "split"
BALANCE = "balance"


class ClearingRule(NamedTuple):
    """A rule for clearing items. On the sides listed in ``single``, each item is its own lot."""

    name: str
    method: str
    by_security: bool
    max_days: int
    single: tuple[str, ...] = ()

    @property
    def scope(self) -> list[str]:
        """The key columns shared by all items in a match set."""
        return ["account_id", "security_id"] if self.by_security else ["account_id"]


class Item(NamedTuple):
    """An unmatched item. ``number`` is unique within its account and assigned in ID order."""

    number: int
    side: str
    day: int
    security_id: str | None
    cents: int


def clearing_rules(max_days: int = 5, reversal_days: int = 10) -> list[ClearingRule]:
    """Return the clearing rules in execution order, from most to least specific.

    ``LATE``
        one transaction and one posting for the same security
    ``REVERSED``
        a debit and a credit for the same security, or both with none, within ``reversal_days``
    ``SPLIT POSTING``
        one transaction and one day's postings for the same security
    ``PART OF DAY``
        one item and two to four items from the other side, for the same security and on one day
    ``SECURITY DAYS``
        transactions and postings from any combination of days, for the same security
    ``OTHER SECURITY``
        one transaction and one posting with a missing or different security
    ``NET POSTING``
        one day's transactions and one posting
    ``ACCOUNT DAYS``
        transactions and postings from any combination of days, across the account

    Each rule matches the closest dates first and repeats until no matches remain. Every extra day
    doubles the search space and the number of false positives, so keep ``max_days`` small.
    """
    return [
        ClearingRule(LATE, PAIR, True, max_days, single=SIDES),
        ClearingRule(REVERSED, CANCEL, True, reversal_days),
        ClearingRule("SPLIT POSTING", PAIR, True, max_days, single=(TRANSACTION,)),
        ClearingRule("PART OF DAY", SPLIT, True, max_days),
        ClearingRule("SECURITY DAYS", BALANCE, True, max_days),
        ClearingRule("OTHER SECURITY", PAIR, False, max_days, single=SIDES),
        ClearingRule("NET POSTING", PAIR, False, max_days, single=(POSTING,)),
        ClearingRule("ACCOUNT DAYS", BALANCE, False, max_days),
    ]


def clear_account(
    items: Sequence[Item], rules: Sequence[ClearingRule]
) -> dict[int, tuple[str, int]]:
    """Map each cleared item's number to its rule name and the lowest number in its match set."""
    cleared = {}
    for by_security, rule_group in groupby(rules, lambda rule: rule.by_security):
        scope_rules = list(rule_group)
        max_days = max(
            (rule.max_days for rule in scope_rules if rule.method != CANCEL), default=0
        )
        remaining = sorted(item for item in items if item.number not in cleared)
        items_by_scope = (
            _group_by(remaining, lambda item: item.security_id)
            if by_security
            else {"": remaining}
        )
        for security_id, scope_items in items_by_scope.items():
            if len(scope_items) > 1:
                match_candidates = (
                    []
                    if security_id is None
                    else _filter_match_candidates(scope_items, max_days)
                )
                cleared.update(_clear_scope(scope_items, match_candidates, scope_rules))
    return cleared


def _clear_scope(
    items: list[Item], match_candidates: list[Item], rules: Sequence[ClearingRule]
) -> dict[int, tuple[str, int]]:
    """Apply ``rules`` to a scope. Reversals use all items; two-sided rules use ``match_candidates``."""
    matchers = {
        PAIR: _match_equal_lots,
        CANCEL: _match_reversals,
        SPLIT: _parts_of_lots,
        BALANCE: _match_balanced_days,
    }
    cleared = {}
    for rule in rules:
        candidates = items if rule.method == CANCEL else match_candidates
        remaining = [item for item in candidates if item.number not in cleared]
        for members in (
            matchers[rule.method](remaining, rule) if len(remaining) > 1 else ()
        ):
            numbers = [member.number for member in members]
            cleared.update(dict.fromkeys(numbers, (rule.name, min(numbers))))
    return cleared


def _filter_match_candidates(items: list[Item], max_days: int) -> list[Item]:
    """Keep items within ``max_days`` of an item on the other side. Lots are never split."""
    days_per_side = [
        {item.day for item in items if item.side == side} for side in SIDES
    ]
    if not all(days_per_side):
        return []
    isolated_days = {
        side: {
            day
            for day in side_days
            if other_days.isdisjoint(range(day - max_days, day + max_days + 1))
        }
        for side, side_days, other_days in zip(
            SIDES, days_per_side, reversed(days_per_side)
        )
    }
    return [item for item in items if item.day not in isolated_days[item.side]]


def _group_by(
    items: Iterable[Item], key: Callable[[Item], Hashable]
) -> dict[Hashable, list[Item]]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def _sum_cents(lot: list[Item]) -> int:
    return sum(item.cents for item in lot)


def _pair_nearest_lots(
    lots_by_amount: dict[int, tuple[list, list]], max_days: int
) -> Iterator[list[Item]]:
    """Pair each amount's two lists of lots by nearest date. A lot's ID is its first item's number."""
    for sides in filter(all, lots_by_amount.values()):
        lots_by_id = {lot[0].number: lot for side in sides for lot in side}
        dated_ids = [[(lot[0].number, lot[0].day) for lot in side] for side in sides]
        for left_id, _, right_id, _ in pair_by_distance(
            *dated_ids, range(max_days + 1)
        ):
            yield lots_by_id[left_id] + lots_by_id[right_id]


def _match_equal_lots(items: list[Item], rule: ClearingRule) -> Iterator[list[Item]]:
    def get_lot_key(item: Item) -> Hashable:
        return item.number if item.side in rule.single else (item.side, item.day)

    lots_by_total = defaultdict(lambda: ([], []))
    for lot in _group_by(items, get_lot_key).values():
        lots_by_total[_sum_cents(lot)][lot[0].side == POSTING].append(lot)
    return _pair_nearest_lots(lots_by_total, rule.max_days)


def _match_reversals(items: list[Item], rule: ClearingRule) -> Iterator[list[Item]]:
    lots_by_abs_amount = defaultdict(lambda: ([], []))
    for item in items:
        if item.side == POSTING and item.cents:
            lots_by_abs_amount[abs(item.cents)][item.cents < 0].append([item])
    return _pair_nearest_lots(lots_by_abs_amount, rule.max_days)


def _parts_of_lots(items: list[Item], rule: ClearingRule) -> Iterator[list[Item]]:
    items_by_key = _group_by(items, lambda item: (item.side, item.day, item.cents))
    lots = defaultdict(Counter)
    for (side, day, cents), group in items_by_key.items():
        lots[side, day][cents] = len(group)
    queues = {key: iter(group) for key, group in items_by_key.items()}
    txn_days = [day for side, day in lots if side == TRANSACTION]
    for lag in lags_nearest_first(rule.max_days):
        for day in txn_days:
            if (POSTING, day + lag) not in lots:
                continue
            lot_keys = ((TRANSACTION, day), (POSTING, day + lag))
            for *amounts, n_matches in extract_split_matches(
                *(lots[lot_key] for lot_key in lot_keys)
            ):
                keys = [
                    (*lot_key, amount)
                    for lot_key, counts in zip(lot_keys, amounts)
                    for amount in counts.elements()
                ]
                yield from (
                    [next(queues[key]) for key in keys] for _ in range(n_matches)
                )


def _match_balanced_days(items: list[Item], rule: ClearingRule) -> Iterator[list[Item]]:
    lots = _group_by(items, lambda item: (item.side, item.day))
    totals = [
        {
            day: _sum_cents(lots[lot_side, day])
            for lot_side, day in lots
            if lot_side == side
        }
        for side in SIDES
    ]
    for match in match_daily_totals(*totals, rule.max_days) if all(totals) else ():
        yield [
            item
            for side, days in zip(SIDES, match)
            for day in days
            for item in lots[side, day]
        ]
