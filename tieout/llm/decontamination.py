"""Benchmark decontamination using approximate word-level matching.

An item may differ from a passage by an edit budget of ``k`` word insertions, deletions or
substitutions. By the pigeonhole principle, if the item is split into ``k + 1`` pieces, at least
one appears in the passage exactly. Documents are searched for exact pieces, and a window around
each hit is verified with the bit-parallel edit distance of Myers (1999). No passage within the
budget is missed.

Words are runs of letters and digits, compared by 64-bit hash, ignoring case, punctuation and
whitespace. In scripts without spaces, each character is a word. Null texts and texts without
words never match, on either side. An item so short that its edit budget is zero must match exactly.

The search does not shuffle the corpus. The benchmark is broadcast in blocks of bounded size,
with one corpus scan per block.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tieout.functions.frames import union_by_name
from tieout.llm.expressions import coalesce_empty, unique_column_name
from tieout.llm.folding import fold, build_case_folding_table

DEFAULT_ERROR_RATE = 0.2
DEFAULT_BLOCK_CHARS = 32_000_000

# Scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Chinese characters.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]"
)
_FIRST_UNSPACED_CODE_POINT = 0x0E00
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEAK_FIELDS = ("item_id", "item_words", "distance", "end_word")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = DEFAULT_ERROR_RATE,
    block_chars: int = DEFAULT_BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document and benchmark item found in its text.

    Each row has ``doc_id`` and ``item_id`` (which may be null or duplicated), the item's word
    count in ``item_words``, the minimum edit ``distance``, and ``end_word``, the end offset in
    words of the first passage at that distance. The edit budget is ``error_rate`` times the item's
    word count, rounded down. Other columns are ignored, and empty input returns no rows.
    """
    searches = _build_block_searches(benchmark, error_rate, block_chars)
    return union_by_name(docs.select("doc_id", F.inline(leaks)) for leaks in searches)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = DEFAULT_ERROR_RATE,
    block_chars: int = DEFAULT_BLOCK_CHARS,
) -> DataFrame:
    """Drop documents in which ``find_leaks`` finds a match, leaving other rows unchanged."""
    *other_searches, last_search = _build_block_searches(
        benchmark, error_rate, block_chars
    )
    clean_df = docs.filter(F.size(last_search) == 0)
    if not other_searches:
        return clean_df
    # Chained filters would hold all blocks in one task's memory, so scan separately for the rest.
    digest = F.sha2(coalesce_empty("text"), 256)
    digest_col = unique_column_name(docs, "leaked")
    leaked_df = union_by_name(
        docs.filter(F.size(leaks) > 0).select(digest.alias(digest_col))
        for leaks in other_searches
    )
    return clean_df.join(leaked_df.distinct(), digest == F.col(digest_col), "left_anti")


def find_best_match(pattern: Sequence[int], text: Iterable[int]) -> tuple[int, int]:
    """Return the minimum edit distance of ``pattern`` to any substring, and its first end offset.

    Uses Myers' algorithm: each column of the distance matrix is stored as two bit vectors that
    mark its positive and negative vertical deltas.
    """
    symbol_masks: dict[int, int] = defaultdict(int)
    for index, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << index
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) >> 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_bit) - bool(horiz_neg & last_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class _PieceIndex(NamedTuple):
    """Index of one block of benchmark items, with their pieces sorted by hash.

    ``maybe_piece`` is a bitmap prefilter on the low hash bits that avoids most binary searches.
    """

    item_ids: list[int | None]
    item_words: list[np.ndarray]
    budgets: list[int]
    piece_lengths: set[int]
    piece_hashes: np.ndarray
    piece_places: np.ndarray
    maybe_piece: np.ndarray


def _build_block_searches(
    benchmark: DataFrame, error_rate: float, block_chars: int
) -> list[Column]:
    """Build one expression per benchmark block that finds its items in the ``text`` column."""
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and under 1")
    sc = benchmark.sparkSession.sparkContext
    folding_table = build_case_folding_table(keep_digits=True)
    broadcast_table = sc.broadcast(folding_table)
    result_type = pa.list_(pa.struct(dict.fromkeys(_LEAK_FIELDS, pa.int64())))

    def build_search(items: list[tuple[int | None, str]]) -> Column:
        broadcast_index = sc.broadcast(tuple(_index(items, error_rate, folding_table)))

        @F.arrow_udf(
            f"array<struct<{','.join(f'{name}:bigint' for name in _LEAK_FIELDS)}>>"
        )
        def pigeonhole_search(texts: pa.Array) -> pa.Array:
            index = _PieceIndex(*broadcast_index.value)
            hashed_texts = (
                _hash_words(text.as_py(), broadcast_table.value) for text in texts
            )
            return pa.array(
                [list(_find_text_leaks(words, index)) for words in hashed_texts],
                result_type,
            )

        return pigeonhole_search(coalesce_empty("text"))

    return [build_search(items) for items in _blocks(benchmark, block_chars)]


def _blocks(
    benchmark: DataFrame, block_chars: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield the items in at least one block. Only a single-item block can exceed ``block_chars``."""
    block, n_chars = [], 0
    items_df = benchmark.select(
        F.col("item_id").cast("long"), coalesce_empty("text").alias("text")
    )
    for item_id, text in items_df.filter(F.col("text") != "").toLocalIterator():
        if block and n_chars + len(text) > block_chars:
            yield block
            block, n_chars = [], 0
        block.append((item_id, text))
        n_chars += len(text)
    yield block


def _hash_words(text: str, folding_table: np.ndarray) -> np.ndarray:
    code_points = fold(text, folding_table)
    folded = code_points.tobytes().decode("utf-32-le")
    if code_points.max() >= _FIRST_UNSPACED_CODE_POINT:
        folded = _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", folded)
    return np.fromiter(map(xxh3_64_intdigest, folded.encode().split()), np.uint64)


def _hash_ngrams(
    words: np.ndarray, lengths: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each requested length with the hashes of all word n-grams of that length."""
    hashes = words
    for length in range(1, max(lengths, default=0) + 1):
        if length in lengths:
            yield length, hashes
        hashes = hashes[:-1] * _HASH_MULTIPLIER + words[length:]


def _index(
    items: list[tuple[int | None, str]], error_rate: float, folding_table: np.ndarray
) -> _PieceIndex:
    item_words = [_hash_words(text, folding_table) for _, text in items]
    budgets = [int(len(words) * error_rate + 1e-9) for words in item_words]
    lengths, hashes, locations = set(), [], []
    for item_idx, (words, budget) in enumerate(zip(item_words, budgets)):
        boundaries = [len(words) * i // (budget + 1) for i in range(budget + 2)]
        pieces = [
            (start, end - start) for start, end in pairwise(boundaries) if end > start
        ]
        ngram_hashes = dict(_hash_ngrams(words, {length for _, length in pieces}))
        lengths.update(ngram_hashes)
        hashes += [ngram_hashes[length][start] for start, length in pieces]
        locations += [(item_idx, start) for start, _ in pieces]

    hashes = np.array(hashes, np.uint64)
    locations = np.array(locations, np.int32).reshape(-1, 2)
    prefilter = np.zeros(16 << len(hashes).bit_length(), bool)
    prefilter[hashes.view(np.int64) & (len(prefilter) - 1)] = True
    order = hashes.argsort()
    ids = [item_id for item_id, _ in items]
    return _PieceIndex(
        ids, item_words, budgets, lengths, hashes[order], locations[order], prefilter
    )


def _find_piece_hits(words: np.ndarray, index: _PieceIndex) -> dict[int, set[int]]:
    """Map each item with an exact piece match to its candidate start offsets in the text."""
    starts = defaultdict(set)
    for _, hashes in _hash_ngrams(words, index.piece_lengths):
        low_bits = hashes.view(np.int64) & (len(index.maybe_piece) - 1)
        candidates = index.maybe_piece.take(low_bits).nonzero()[0]
        lower_bounds = index.piece_hashes.searchsorted(hashes[candidates], "left")
        upper_bounds = index.piece_hashes.searchsorted(hashes[candidates], "right")
        for hit in (lower_bounds < upper_bounds).nonzero()[0]:
            for item_idx, offset in index.piece_places[
                lower_bounds[hit] : upper_bounds[hit]
            ].tolist():
                starts[item_idx].add(int(candidates[hit]) - offset)
    return starts


def _find_text_leaks(
    words: np.ndarray, index: _PieceIndex
) -> Iterator[tuple[int | None, int, int, int]]:
    """Verify candidate hits, merging windows so each word is checked at most once per item."""
    for item_idx, starts in sorted(_find_piece_hits(words, index).items()):
        pattern, budget = index.item_words[item_idx].tolist(), index.budgets[item_idx]
        windows: list[list[int]] = []
        for start in sorted(starts):
            window_start, end = max(start - budget, 0), start + len(pattern) + budget
            if windows and window_start <= windows[-1][1]:
                windows[-1][1] = end
            else:
                windows.append([window_start, end])
        matches = [
            (find_best_match(pattern, words[window_start:end].tolist()), window_start)
            for window_start, end in windows
        ]
        distance, end = min(
            (distance, window_start + end) for (distance, end), window_start in matches
        )
        if distance <= budget:
            yield index.item_ids[item_idx], len(pattern), distance, end
