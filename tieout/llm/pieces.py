"""Cached tokenization that encodes each distinct piece of text once. Runs on executors.

Word-based tokenizers never produce a token that spans a word boundary, and most words in a corpus
are repeats. Texts are therefore split at word boundaries, and only cache misses are tokenized.
"""

import os
from collections.abc import Callable, Iterator
from itertools import compress, count, islice, pairwise, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID_LIST_TYPE = pa.list_(pa.int32())

_MAX_TOKENIZER_BYTES = 128 * 2**20
_BATCH_BYTES = 2 * 2**20
_CACHE_BYTES = 128 * 2**20
# Python memory overhead per cache entry, excluding its characters and token ids.
_ENTRY_BYTES = 110
_NEW_PIECES_AT_ONCE = 20_000
_PIECES_PER_TEXT = 250
_PROBE_TEXT = "It's  a test, of 12 345 cuts.\n\nOf the  é . Two,.. <b>x</b> \t\u00a0 e\u0301 . \n end "


def read_tokenizer(path: str) -> str:
    """Return a tokenizer's JSON with truncation and padding disabled.

    Raises ``ValueError`` if the file is too large to broadcast.
    """
    if Path(path).stat().st_size > _MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} has over {_MAX_TOKENIZER_BYTES} bytes")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer.to_str()


def can_split_between_words(tokenizer: Tokenizer) -> bool:
    """Check whether a probe text containing the added tokens encodes the same whole and split."""
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    probe = _PROBE_TEXT + "".join(f"a{token}. b  {token}  c" for token in added_tokens)

    def encode(texts: list[str]) -> pa.Array:
        ids = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
        return pa.array(ids, ID_LIST_TYPE)

    return next(PieceEncoder(encode).encode(pa.array([probe]))) == encode([probe])


def slice_by_size(
    values: pa.Array, sizes: np.ndarray, max_size: int
) -> Iterator[pa.Array]:
    """Return consecutive slices of about ``max_size`` each. A single value is never split."""
    slice_ids = (np.cumsum(sizes) - sizes) // max_size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    return (values[start:end] for start, end in pairwise(boundaries))


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def build_id_lists(offsets: np.ndarray, ids: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat token ids."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
    )


def ids_to_bytes(id_lists: pa.Array) -> pa.Array:
    """Serialize each list of token ids as little-endian 32-bit integers."""
    byte_offsets = 4 * np.asarray(id_lists.offsets, np.int64)
    ids = np.asarray(id_lists.values, "<i4")
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers).cast(
        pa.binary()
    )


class PieceEncoder:
    """Encodes texts through a size-bounded cache, calling ``encode_fn`` on cache misses.

    If ``split_words`` is false, each text is treated as a single piece.
    """

    def __init__(
        self, encode_fn: Callable[[list[str]], pa.Array], split_words: bool = True
    ) -> None:
        self._encode_new = encode_fn
        self._cut = split_words
        self._known: dict[str, int] = {}
        self._known_ids = pa.array([], ID_LIST_TYPE)
        self._n_chars = 0

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield each text's token ids in batches of a few MB of text. Texts must not be null."""
        for batch in slice_by_size(
            texts, pc.binary_length(texts).to_numpy(), _BATCH_BYTES
        ):
            pieces, first_piece_indices = self._pieces(batch.cast(pa.large_string()))
            ids = self._look_up(pieces)
            yield build_id_lists(
                ids.offsets.to_numpy()[first_piece_indices], ids.values
            )
        # Arrow's pool retains freed memory, which an idle worker would withhold from other workers.
        pa.default_memory_pool().release_unused()

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        _, offset_buffer, data_buffer = texts.buffers()
        text_offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        data = np.frombuffer(data_buffer or b"", np.uint8)[
            text_offsets[0] : text_offsets[-1]
        ]
        text_offsets = text_offsets - text_offsets[0]
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cut:
            is_boundary[1:-1] = _is_word_boundary(data[:-1], data[1:])
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = pa.LargeStringArray.from_buffers(
            len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
        )
        return pieces, np.searchsorted(piece_offsets, text_offsets)

    def _look_up(self, pieces: pa.Array) -> pa.ListArray:
        self._make_room()
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._known.get, distinct_pieces, repeat(-1)), np.int64
        )
        misses = distinct_pieces[cache_indices < 0].tolist()
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
        starts = range(0, len(misses), _NEW_PIECES_AT_ONCE)
        new_ids = [
            self._encode_new(misses[start : start + _NEW_PIECES_AT_ONCE])
            for start in starts
        ]

        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        self._known.update(zip(misses, count(len(self._known))))
        self._n_chars += sum(map(len, misses))
        return self._known_ids.take(cache_indices).take(dict_encoded.indices)

    def _cached_bytes(self) -> int:
        return len(self._known) * _ENTRY_BYTES + self._n_chars + self._known_ids.nbytes

    def _make_room(self) -> None:
        """Evict the newer half of a full cache, since frequent pieces tend to be cached early."""
        while self._known and self._cached_bytes() > _CACHE_BYTES:
            self._known = dict(islice(self._known.items(), len(self._known) // 2))
            self._known_ids = self._known_ids[: len(self._known)]
            self._n_chars = sum(map(len, self._known))


def build_worker_encoder(
    spark: SparkSession, definition: str, encoder_class: type
) -> Callable[[pa.Array], Iterator[pa.ListArray]]:
    """Return an executor-side ``PieceEncoder.encode`` backed by ``encoder_class(definition)``.

    ``definition`` is the tokenizer's JSON. A Python worker reuses a broadcast value across the
    tasks of a stage. The encoder is stored in that value, so it is built once per worker and its
    cache stays warm.
    """
    split_words = can_split_between_words(Tokenizer.from_str(definition))
    state_broadcast = spark.sparkContext.broadcast({"definition": definition})

    def encode(texts: pa.Array) -> Iterator[pa.ListArray]:
        worker_state = state_broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = PieceEncoder(
                encoder_class(worker_state["definition"]).encode, split_words
            )
        return worker_state["encoder"].encode(texts)

    return encode


class LibraryEncoder:
    """Encodes pieces with the ``tokenizers`` library.

    The overhead of a call is comparable to encoding a word, so pieces are concatenated and encoded
    as one text where the result can be split again. This requires a plain byte-level tokenizer,
    whose token lengths identify the piece boundaries.
    """

    def __init__(self, definition: str) -> None:
        # Spark allocates one core per task, so stop the library from starting a thread per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        self._token_bytes = None
        is_plain_byte_level = tokenizer.normalizer is None and isinstance(
            tokenizer.pre_tokenizer, ByteLevel
        )
        if is_plain_byte_level and can_split_between_words(tokenizer):
            tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
            self._token_bytes = np.array([len(token or "") for token in tokens])

    def encode(self, pieces: list[str]) -> pa.Array:
        """Return the token ids of each piece."""
        if self._token_bytes is None:
            return self._one_by_one(pieces)
        can_concat = np.array(
            [piece[0] == " " and not piece[-1].isspace() for piece in pieces]
        )
        words = list(compress(pieces, can_concat))
        other_pieces = list(compress(pieces, ~can_concat))
        starts = range(0, len(words), _PIECES_PER_TEXT)
        word_ids = [
            self._as_one_text(words[start : start + _PIECES_PER_TEXT])
            for start in starts
        ]
        ids = pa.concat_arrays([self._one_by_one(other_pieces), *word_ids])
        return ids.take(can_concat.argsort(kind="stable").argsort())

    def _one_by_one(self, pieces: list[str]) -> pa.Array:
        encode = self._tokenizer.encode
        return pa.array(
            [encode(piece, add_special_tokens=False).ids for piece in pieces],
            ID_LIST_TYPE,
        )

    def _as_one_text(self, pieces: list[str]) -> pa.Array:
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["".join(pieces)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32)
        token_offsets = sizes_to_offsets(self._token_bytes.take(ids, mode="clip"))
        piece_offsets = sizes_to_offsets([len(piece.encode()) for piece in pieces])
        id_offsets = token_offsets.searchsorted(piece_offsets)
        if (
            id_offsets[-1] != len(ids)
            or (token_offsets[id_offsets] != piece_offsets).any()
        ):
            return self._one_by_one(pieces)
        return build_id_lists(id_offsets, ids)


def _is_word_boundary(byte: np.ndarray, next_byte: np.ndarray) -> np.ndarray:
    """Detect a visible character before a space, or an ASCII letter before a full stop or comma.

    Outside ASCII, only two-byte UTF-8 characters from U+00C0 onwards are treated as visible.
    """
    is_visible = (byte > ord(" ")) & (byte <= ord("~"))
    is_visible[1:] |= (byte[:-1] >= 0xC3) & (byte[:-1] <= 0xDF)
    is_letter = ((byte | 0x20) >= ord("a")) & ((byte | 0x20) <= ord("z"))
    next_is_punctuation = (next_byte == ord(".")) | (next_byte == ord(","))
    return is_visible & (next_byte == ord(" ")) | is_letter & next_is_punctuation
