"""Similarity search over 64-bit fingerprints using pivot-based pruning. Runs on executors.

By the triangle inequality, the difference between two fingerprints' distances to a pivot is a
lower bound on their distance to each other. Distances to a fixed set of pivots are precomputed,
and a pair is pruned without a direct comparison if any of these bounds exceeds the threshold.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
from xxhash import xxh64_intdigest

_PIVOTS_PER_STEP = 4


def compute_pivot_distances(fingerprints: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return a Hamming distance matrix with one row per pivot and one column per fingerprint."""
    pivots = [np.uint64(xxh64_intdigest(b"pivot", seed)) for seed in range(n_pivots)]
    return np.array(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in pivots], np.int8
    )


def find_close_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int, n_pivots: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of same-cell index pairs with a Hamming distance of at most ``max_distance``.

    Rows are sorted by cell and distance to the first pivot, so a row's candidates directly follow
    it and pairs ruled out by that pivot are never generated. The other pivots prune nearly all the
    rest, and only the remaining candidates are compared exactly. No batch is longer than the input.
    """
    distances = compute_pivot_distances(fingerprints, n_pivots)
    order = np.lexsort((distances[0], cells))
    cells = cells[order]
    distances = distances.take(order, axis=1)
    rows = np.arange(len(order))
    for offset in count(1):
        rows = rows[rows + offset < len(order)]
        in_range = distances[0][rows + offset] - distances[0][rows] <= max_distance
        rows = rows[in_range & (cells[rows + offset] == cells[rows])]
        if not len(rows):
            return
        candidates = rows
        for start in range(1, n_pivots, _PIVOTS_PER_STEP):
            chunk = distances[start : start + _PIVOTS_PER_STEP]
            lower_bounds = np.abs(
                chunk.take(candidates + offset, axis=1) - chunk.take(candidates, axis=1)
            )
            candidates = candidates[lower_bounds.max(axis=0) <= max_distance]
        left = order[candidates]
        right = order[candidates + offset]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_match], right[is_match]


def find_component_roots(
    n_rows: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest index in each row's connected component, using union-find."""
    roots = np.arange(n_rows)
    for left, right in pairs:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots
