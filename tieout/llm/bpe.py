"""Byte-level BPE encoding using forced boundaries, and decoding.

Every merge produces a vocabulary token, so if two bytes are never adjacent within any token, no
merge can join them and the boundary between them is known up front. Words are split at all such
boundaries, the fragments are merged independently, and their ids are concatenated. This allows
each merge step to be vectorised across thousands of fragments.

Vocabularies are ``tokenizers`` JSON files. The file's normalizer and pre-tokenizer are applied
first, so the ids match that library's output with ``add_special_tokens=False`` and no truncation
or padding. Encoding is a narrow transformation: there is no shuffle, and duplicate rows, nulls in
other columns and empty DataFrames need no special handling.
"""

import heapq
import json
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder
from tokenizers.pre_tokenizers import ByteLevel

from tieout.llm.expressions import coalesce_empty
from tieout.llm.pieces import (
    build_id_lists,
    sizes_to_offsets,
    ids_to_bytes,
    read_tokenizer,
    slice_by_size,
    build_worker_encoder,
)

_NO_MERGE = np.iinfo(np.int32).max
# Longer fragments would need too many vectorised merge steps, so they fall back to a heap.
_MAX_JOINT_SYMBOLS = 64
_DECODE_BATCH_IDS = 2**20


def encode_documents(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Tokenize ``text_col`` into ``token_ids``, replacing any existing column of that name.

    Null or empty text yields no ids, and there is no length limit. Special token strings encode
    to their token ids. Raises ``ValueError`` unless the file defines a plain byte-level BPE.
    """
    encode = _build_encoder(docs.sparkSession, tokenizer_file)

    @F.arrow_udf("array<int>")
    def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return chain.from_iterable(map(encode, batches))

    return docs.withColumn("token_ids", bpe_encode(coalesce_empty(text_col)))


def decode_documents(
    df: DataFrame, tokenizer_file: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode ``ids_col`` into ``decoded``, replacing any existing column of that name.

    Special tokens are preserved. Null and out-of-vocabulary ids are skipped, and a null array
    decodes to null. If the tokenizer defines no decoder, tokens are joined with spaces.
    """
    decode = _build_decoder(df.sparkSession, tokenizer_file)

    @F.arrow_udf("string")
    def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from map(
                decode,
                slice_by_size(id_lists, np.diff(id_lists.offsets), _DECODE_BATCH_IDS),
            )

    return df.withColumn("decoded", bpe_decode(F.col(ids_col).cast("array<int>")))


def round_trip(
    spark: SparkSession, tokenizer_file: str, text_col: str = "text"
) -> Column:
    """Encode and decode in one pass, to inspect the tokenization and any information loss.

    Returns a struct of ``ids``, packed as little-endian 32-bit integers, and ``decoded``.
    Using a single UDF requires one Python worker per task instead of two.
    """
    encode = _build_encoder(spark, tokenizer_file)
    decode = _build_decoder(spark, tokenizer_file)

    @F.arrow_udf("ids binary, decoded string")
    def bpe_round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in chain.from_iterable(map(encode, batches)):
            yield pa.StructArray.from_arrays(
                [ids_to_bytes(ids), decode(ids)], ["ids", "decoded"]
            )

    return bpe_round_trip(coalesce_empty(text_col))


def _build_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[pa.Array], Iterator[pa.Array]]:
    definition = read_tokenizer(tokenizer_file)
    _validate_byte_level_bpe(json.loads(definition))
    return build_worker_encoder(spark, definition, ForcedBoundaryBpe)


def _build_decoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[pa.Array], pa.Array]:
    tokenizer = Tokenizer.from_str(read_tokenizer(tokenizer_file))
    tokens_by_id = map(
        tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)
    )
    broadcast_state = spark.sparkContext.broadcast(
        (pa.array(tokens_by_id), tokenizer.decoder)
    )
    return lambda id_lists: _decode(id_lists, *broadcast_state.value)


class ForcedBoundaryBpe:
    """BPE encoder built on each worker from a tokenizer's JSON definition.

    A symbol is the id of a single byte. If the vocabulary has an end-of-word suffix, a word's
    last byte maps to a separate symbol, which yields more forced boundaries.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        vocabulary = model["vocab"]
        word_suffix = model["end_of_word_suffix"] or ""
        preprocessor = Tokenizer.from_str(
            json.dumps(
                config
                | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
            )
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if config["normalizer"] else str
        )
        self._split_words = preprocessor.pre_tokenizer.pre_tokenize_str
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_patterns = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._split_added = re.compile(f"({'|'.join(added_patterns) or '(?!)'})").split

        alphabet = ByteLevel.alphabet()
        self._inner, self._final = np.zeros((2, ord(max(alphabet)) + 1), np.int32)
        for byte in alphabet:
            self._inner[ord(byte)] = vocabulary[byte]
            self._final[ord(byte)] = vocabulary[byte + word_suffix]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in model["merges"]
        ]
        self._merges = _MergeTable(merges)
        n_ids = max([*vocabulary.values(), *self._added.values()]) + 1
        self._symbol_number, self._joinable = _build_intra_token_pair_table(
            merges, n_ids
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token ids for each text."""
        symbols, is_fragment_start, text_offsets = self.fragments(texts)
        ids, positions = self._merges.apply(symbols, is_fragment_start)
        return build_id_lists(np.searchsorted(positions, text_offsets), ids)

    def fragments(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the flattened symbols, a mask of fragment starts, and the text offsets."""
        words, added_ids, text_word_offsets = self._words(texts)
        word_offsets = sizes_to_offsets(list(map(len, words)))
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self._inner[code_points]
        last_positions = word_offsets[1:] - 1
        symbols[last_positions] = self._final[code_points[last_positions]]
        symbols[word_offsets[list(added_ids)]] = list(added_ids.values())

        symbol_indices = self._symbol_number[symbols]
        is_fragment_start = np.ones(len(symbols), bool)
        is_fragment_start[1:] = ~self._joinable[symbol_indices[:-1], symbol_indices[1:]]
        is_fragment_start[word_offsets[:-1]] = True
        return symbols, is_fragment_start, word_offsets[text_word_offsets]

    def _words(self, texts: list[str]) -> tuple[list[str], dict[int, int], list[int]]:
        """Pre-tokenize into words of one character per byte. Added tokens become one-byte placeholders."""
        words, added_ids, text_word_offsets = [], {}, [0]
        for text in texts:
            for part in self._split_added(text):
                if part in self._added:
                    added_ids[len(words)] = self._added[part]
                    words.append("?")
                elif part:
                    words += [
                        word for word, _ in self._split_words(self._normalize(part))
                    ]
            text_word_offsets.append(len(words))
        return words, added_ids, text_word_offsets


class _MergeTable:
    """Applies BPE merges within fragments, lowest rank first, breaking ties from the left."""

    def __init__(self, merges: list[tuple[int, int, int]]) -> None:
        self._rank_of = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._product = np.array([merged_id for _, _, merged_id in merges], np.int32)
        pairs = np.array([*self._rank_of, np.iinfo(np.int64).max])
        ranks = np.array([*self._rank_of.values(), _NO_MERGE])
        order = pairs.argsort()
        self._pairs = pairs[order]
        self._ranks = ranks[order]

    def apply(
        self, symbols: np.ndarray, is_fragment_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge all fragments and return the tokens and the position of each one's first symbol."""
        offsets = np.flatnonzero(is_fragment_start)
        lengths = np.diff(offsets, append=len(symbols))
        tokens = symbols.copy()
        for length in np.unique(lengths[lengths > 1]):
            indices = offsets[lengths == length][:, None] + np.arange(length)
            if length <= _MAX_JOINT_SYMBOLS:
                tokens[indices] = self._merge_jointly(symbols[indices])
            else:
                tokens[indices] = [
                    self._merge_by_heap(fragment.tolist())
                    for fragment in symbols[indices]
                ]
        positions = np.flatnonzero(tokens >= 0)
        return tokens[positions], positions

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._ranks[indices], _NO_MERGE
        )

    def _merge_jointly(self, fragments: np.ndarray) -> np.ndarray:
        """Merge equal-length fragments, one merge per row per step. Removed symbols become -1."""
        # Pad with a sentinel column of -1, which separates the rows once flattened.
        grid = np.pad(fragments, ((0, 0), (0, 1)), constant_values=-1)
        tokens, width = grid.reshape(-1), grid.shape[1]
        prev_pos = np.arange(-1, grid.size - 1)
        next_pos = np.arange(1, grid.size + 1)
        ranks = self._rank(tokens, np.roll(tokens, -1))
        active_rows = np.arange(len(grid))
        while len(active_rows):
            pos = active_rows * width + ranks.reshape(grid.shape)[active_rows].argmin(
                axis=1
            )
            mergeable = ranks[pos] != _NO_MERGE
            active_rows = active_rows[mergeable]
            pos = pos[mergeable]
            previous, removed = prev_pos[pos], next_pos[pos]
            following = next_pos[removed]
            tokens[pos], tokens[removed] = self._product[ranks[pos]], -1
            next_pos[pos], prev_pos[following] = following, pos
            ranks[removed] = _NO_MERGE
            ranks[previous] = self._rank(tokens[previous], tokens[pos])
            ranks[pos] = self._rank(tokens[pos], tokens[following])
        return grid[:, :-1]

    def _merge_by_heap(self, fragment: list[int]) -> list[int]:
        """Merge one fragment of any length in ``O(n log n)`` time. Removed symbols become -1."""
        tokens = [*fragment, -1]
        prev_pos = list(range(-1, len(fragment)))
        next_pos = [*range(1, len(tokens)), 0]

        def get_rank(pos: int) -> int | None:
            return self._rank_of.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        heap = [
            (rank, pos)
            for pos in range(len(fragment))
            if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != get_rank(pos):
                continue
            removed = next_pos[pos]
            tokens[pos], tokens[removed] = int(self._product[rank]), -1
            next_pos[pos], prev_pos[next_pos[removed]] = next_pos[removed], pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_rank(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return tokens[:-1]


def _build_intra_token_pair_table(
    merges: list[tuple[int, int, int]], n_ids: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a compact index per symbol, and a matrix of the pairs adjacent within some token.

    Every adjacent pair within a token is the join point of one of the merges that built it.
    """
    left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
    first_symbol = np.arange(n_ids)
    last_symbol = np.arange(n_ids)
    first_symbol[merged], last_symbol[merged] = left, right
    for pointers in (first_symbol, last_symbol):
        while (pointers != pointers[pointers]).any():
            pointers[:] = pointers[pointers]
    join_symbols = np.union1d(last_symbol[left], first_symbol[right])
    symbol_index = np.zeros(n_ids, np.intp)
    symbol_index[join_symbols] = 1 + np.arange(len(join_symbols))
    joinable = np.zeros((len(join_symbols) + 1,) * 2, bool)
    joinable[symbol_index[last_symbol[left]], symbol_index[first_symbol[right]]] = True
    return symbol_index, joinable


def _decode(
    id_lists: pa.ListArray, tokens_by_id: pa.Array, decoder: Decoder | None
) -> pa.Array:
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens_by_id)))
    flat_tokens = tokens_by_id.take(pc.if_else(in_range, ids, None))
    valid_offsets = sizes_to_offsets(
        flat_tokens.is_valid().to_numpy(zero_copy_only=False)
    )
    offsets = valid_offsets[
        sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    token_lists = pa.LargeListArray.from_arrays(
        offsets, flat_tokens.drop_null(), mask=id_lists.is_null()
    )
    if decoder is None:
        return pc.binary_join(token_lists, " ")
    texts = [
        decoder.decode(tokens.as_py()) if tokens.is_valid else None
        for tokens in token_lists
    ]
    return pa.array(texts, pa.string())


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    suffixes = ("", model.get("end_of_word_suffix") or "")
    if (
        model["type"] != "BPE"
        or '"ByteLevel"' not in json.dumps(config["pre_tokenizer"])
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        or any(
            byte + suffix not in model["vocab"]
            for byte in ByteLevel.alphabet()
            for suffix in suffixes
        )
    ):
        raise ValueError(
            "the tokenizer is not a plain byte-level BPE that covers every byte"
        )
