"""Tests for SimHash deduplication, using brute-force pairwise comparison as the reference."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.naive import (
    naive_close_pairs,
    naive_fingerprint,
    naive_connected_components,
)
from tests.llm.support import EDGE_CASE_TEXTS, get_physical_plan, generate_text
from tests.support import row_multiset, values
from tieout.llm import pivots, simhash
from tieout.llm.simhash import SimHashSettings


def signed(number):
    return number - (number >> 63 << 64)


def generate_fingerprints():
    """Generate random fingerprints, a dense cluster and a chain of near duplicates.

    Some steps in the chain flip four bits, one more than the Hamming distance threshold of three.
    """
    rng = random.Random(9)

    def flip_bits(fingerprint, n_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    fingerprints += [flip_bits(fingerprints[5], rng.randint(1, 4)) for _ in range(300)]
    for _ in range(200):
        fingerprints.append(
            flip_bits(fingerprints[-1], rng.choice([1, 2, 3, 3, 3, 3, 4]))
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize(("max_bits", "n_pivots"), [(0, 25), (3, 1), (3, 25), (7, 8)])
def test_pivot_pruning_keeps_all_close_pairs(max_bits, n_pivots):
    fingerprints = generate_fingerprints()
    cells = np.arange(len(fingerprints)) % 2
    batches = pivots.find_close_pairs(
        cells, np.array(fingerprints, np.uint64), max_bits, n_pivots
    )
    actual = [tuple(sorted(pair)) for batch in batches for pair in zip(*batch)]
    expected = {
        (a, b)
        for a, b in naive_close_pairs(fingerprints, max_bits)
        if cells[a] == cells[b]
    }
    assert sorted(actual) == sorted(expected)


def test_pivot_pruning_discards_nearly_all_distant_pairs():
    fingerprints = np.random.default_rng(10).integers(0, 2**64, 100_000, np.uint64)
    distances = pivots.compute_pivot_distances(fingerprints, SimHashSettings.n_pivots)
    assert np.count_nonzero(np.abs(np.diff(distances)).max(axis=0) <= 3) < 5


def test_splitting_oversized_cells_preserves_connected_components(frame, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 25)
    fingerprints = generate_fingerprints()
    nodes = list(map(signed, fingerprints))
    fingerprints_df = frame("fingerprint long", *zip(nodes))
    edges = values(
        simhash.fingerprint_links(fingerprints_df, SimHashSettings(cell_rows=40))
    )
    expected = [(nodes[a], nodes[b]) for a, b in naive_close_pairs(fingerprints, 3)]
    assert naive_connected_components(nodes, edges) == naive_connected_components(
        nodes, expected
    )


def test_near_duplicate_groups_match_brute_force(numbered):
    originals = [generate_text(seed, 400) for seed in range(6)]
    texts = [
        f"{text} {generate_text(n, n % 12, 'bb')}"
        for text in originals
        for n in range(20)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "A\vB",
        "a b",
        "É",
        "é",
        "one two three four",
        "ab cd " * 200_000,
    ]
    fingerprints = list(map(naive_fingerprint, texts))
    groups = naive_connected_components(
        range(len(texts)), naive_close_pairs(fingerprints, 3)
    )
    actual = simhash.near_duplicate_groups(
        numbered(texts), SimHashSettings(cell_rows=30)
    )
    assert sorted(values(actual)) == [
        (i, signed(fingerprints[i]), groups[i]) for i in range(len(texts))
    ]
    assert any(fingerprints[i] != fingerprints[group] for i, group in groups.items())


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(frame):
    a, b, c, d = (generate_text(seed, 50) for seed in range(4))
    expected = [
        (2, a, "x", 1),
        (2, b, None, 2),
        (None, c, "y", 3),
        (None, d, "z", 4),
        (5, None, "", 5),
    ]
    duplicates = [(3, a.upper(), "", 0), (None, a, "", 0), (6, " ", "", 0), *expected]
    docs = frame(
        "doc_id long, text string, identity string, fingerprint int",
        *duplicates,
        *expected,
    )
    assert row_multiset(simhash.drop_near_duplicates(docs)) == Counter(expected)
    groups = row_multiset(simhash.near_duplicate_groups(docs), "doc_id component_id")
    assert groups == {
        (2, 2): 4,
        (3, 2): 1,
        (None, 2): 1,
        (None, None): 4,
        (5, 5): 2,
        (6, 5): 1,
    }


def test_deduplication_shuffles_texts_and_keys_once_each(numbered, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(simhash.drop_near_duplicates(numbered(["a", "b"])))
    assert plan.count("Exchange hashpartitioning(identity") == 2


def test_handles_empty_input(numbered):
    assert simhash.near_duplicate_groups(numbered([])).collect() == []
