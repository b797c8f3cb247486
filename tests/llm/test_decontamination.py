"""Tests for benchmark decontamination, using the full edit-distance matrix as the reference."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, get_physical_plan, generate_text
from tests.support import row_multiset
from tieout.llm.decontamination import find_best_match, drop_contaminated, find_leaks

BENCHMARK_SCHEMA = "item_id long, text string"


def naive_best_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != symbol),
                    previous[row + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def apply_random_edits(words, n_edits, rng):
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = ["other"] * rng.randint(0, 1)
    return words


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=90),
    st.lists(st.integers(0, 4), max_size=90),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match(pattern, text) == naive_best_match(pattern, text)


@pytest.mark.parametrize("block_chars", [10**6, 300])
def test_finds_exactly_the_matches_within_max_edit_distance(
    frame, numbered, block_chars
):
    rng = random.Random(5)
    items = [
        rng.choices("abcdef", k=size) for size in (3, 5, 9, 10, 14, 25, 40, 70, 130)
    ]
    texts = [
        rng.choices("abcdef", k=rng.choice([0, 12]))
        + apply_random_edits(item, rng.randint(0, len(item) // 2), rng)
        + rng.choices("abcdef", k=rng.choice([0, 12]))
        for item in items * 8
    ]
    expected = Counter(
        (doc_id, item_id, len(item), *match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (match := naive_best_match(item, text))[0] <= len(item) // 5
    )
    docs = numbered(map(" ".join, texts))
    benchmark = frame(BENCHMARK_SCHEMA, *enumerate(map(" ".join, items)))
    assert (
        row_multiset(find_leaks(docs, benchmark, block_chars=block_chars)) == expected
    )
    clean_ids = set(range(len(texts))) - {leak[0] for leak in expected}
    assert row_multiset(
        drop_contaminated(docs, benchmark, block_chars=block_chars), "doc_id"
    ) == Counter(clean_ids)
    assert clean_ids and any(leak[3] > 5 for leak in expected)


def test_finds_leaks_regardless_of_case_punctuation_and_position(frame, numbered):
    item = generate_text(1, 30, "cc")
    cjk_item = "日本の首都はどこですか答えは東京です"
    texts = [
        item.upper().replace(" ", " ***\n"),
        f"{generate_text(2, 200_000)} {item}",
        f"問{cjk_item}ね",
    ]
    leaks = find_leaks(
        numbered([*texts, generate_text(3, 500, "cc")]),
        frame(BENCHMARK_SCHEMA, (7, item), (8, cjk_item)),
    )
    assert sorted(row_multiset(leaks)) == [
        (0, 7, 30, 0, 30),
        (1, 7, 30, 0, 200_030),
        (2, 8, 18, 0, 19),
    ]
    assert (
        "Exchange" not in get_physical_plan(leaks)
        and get_physical_plan(leaks).count("ArrowEvalPython") == 1
    )


def test_handles_nulls_duplicates_and_column_name_collisions(frame):
    item = generate_text(1, 20)
    benchmark = frame(
        BENCHMARK_SCHEMA,
        (None, item),
        (1, item),
        (1, item),
        (2, None),
        (3, ""),
        (4, "?!"),
    )
    clean_rows = [(5, text, "own", 0) for text in EDGE_CASE_TEXTS] * 2
    schema = "doc_id long, text string, item_id string, leaked int"
    docs = frame(schema, *clean_rows, *[(None, item, None, 1)] * 2)
    assert row_multiset(find_leaks(docs, benchmark), "doc_id item_id") == {
        (None, None): 2,
        (None, 1): 4,
    }
    assert row_multiset(drop_contaminated(docs, benchmark, block_chars=200)) == Counter(
        clean_rows
    )


def test_handles_empty_input(frame, numbered):
    assert find_leaks(numbered([]), frame(BENCHMARK_SCHEMA, (1, "a"))).collect() == []
    assert find_leaks(numbered(["a"]), frame(BENCHMARK_SCHEMA)).collect() == []
    assert (
        drop_contaminated(numbered(["a", None]), frame(BENCHMARK_SCHEMA)).count() == 2
    )
