"""Tests for forced-boundary BPE, using the tokenizers library as the reference."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import EDGE_CASE_TEXTS, values_by_doc_id, generate_text
from tieout.llm import bpe, pieces
from tieout.llm.tables import BYTE_BPE, WORD_BPE, tokenizer_path

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t.,'saeé\u0301\u00a0\u2003Σİ1!", "'ll", "<|endoftext|>", "  "]
)
TEXTS = st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8"), max_size=40).map(
    "".join
)


@pytest.fixture(scope="module", params=[WORD_BPE, BYTE_BPE])
def path(request):
    return tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def encoder(path):
    return bpe.ForcedBoundaryBpe(pieces.read_tokenizer(path))


@pytest.fixture(scope="module")
def library_encoder(path):
    return pieces.LibraryEncoder(pieces.read_tokenizer(path))


def expected_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_with_cache(encoder, texts):
    batches = pieces.PieceEncoder(encoder.encode).encode(pa.array(texts, pa.string()))
    return [ids for batch in batches for ids in batch.to_pylist()]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(texts=st.lists(TEXTS, max_size=6))
def test_encoding_matches_library_for_arbitrary_text(encoder, library, texts):
    assert encode_with_cache(encoder, texts) == expected_ids(library, texts)


@settings(max_examples=100, deadline=None, derandomize=True)
@given(texts=st.lists(TEXTS, max_size=20))
def test_concatenating_pieces_preserves_token_ids(library_encoder, library, texts):
    assert encode_with_cache(library_encoder, texts) == expected_ids(library, texts)


def test_splits_at_byte_pairs_absent_from_vocabulary():
    path = tokenizer_path(BYTE_BPE)
    vocab_pairs = {
        pair
        for token in Tokenizer.from_file(path).get_vocab(False)
        for pair in pairwise(token)
    }
    word = "".join(random.Random(4).choices("aeqxzjQXZ", k=500))
    _, starts, _ = bpe.ForcedBoundaryBpe(pieces.read_tokenizer(path)).fragments([word])
    assert starts[1:].tolist() == [pair not in vocab_pairs for pair in pairwise(word)]
    assert 50 < np.count_nonzero(starts) < 450


def test_small_cache_and_batch_sizes_do_not_affect_output(
    encoder, library, monkeypatch
):
    for name, value in {
        "_CACHE_BYTES": 2_000,
        "_BATCH_BYTES": 700,
        "_NEW_PIECES_AT_ONCE": 9,
    }.items():
        monkeypatch.setattr(pieces, name, value)
    texts = [generate_text(seed, 60) for seed in range(30)]
    assert encode_with_cache(encoder, texts) == expected_ids(library, texts)


def test_document_encoding_and_decoding_match_library(numbered, path, library):
    long_word = generate_text(1, 20_000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 100_001,
        long_word,
        " " * 9_000,
        generate_text(2, 10**5, "cc"),
        "x",
        "x",
    ]
    rows = sorted(
        bpe.decode_documents(
            bpe.encode_documents(numbered(texts), path), path
        ).collect()
    )
    expected = expected_ids(library, texts)
    assert [row.token_ids for row in rows] == expected
    assert [row.decoded for row in rows] == library.decode_batch(
        expected, skip_special_tokens=False
    )


def test_decoding_skips_invalid_token_ids(frame, path, library):
    df = frame(
        "doc_id long, token_ids array<int>",
        (0, [64, None, -1, 10**6, 65]),
        (1, None),
        (2, []),
    )
    decoded = values_by_doc_id(bpe.decode_documents(df, path), "decoded")
    assert decoded == [library.decode([64, 65]), None, ""]


def test_handles_column_name_collisions_and_empty_input(frame):
    path = tokenizer_path(BYTE_BPE)
    schema = "doc_id long, text string, token_ids int, decoded int"

    def round_trip(*rows):
        return bpe.decode_documents(
            bpe.encode_documents(frame(schema, *rows), path), path
        ).collect()

    assert list(map(tuple, round_trip((None, "a", 5, None)))) == [
        (None, "a", [64], "a")
    ]
    assert round_trip() == []


def test_texts_are_not_split_when_splitting_would_change_tokens(numbered, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    assert pieces.can_split_between_words(tokenizer)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    expected = expected_ids(tokenizer, EDGE_CASE_TEXTS)
    tokenizer.enable_truncation(3)
    tokenizer.save(path := str(tmp_path / "prefixed.json"))
    assert (
        values_by_doc_id(
            bpe.encode_documents(numbered(EDGE_CASE_TEXTS), path), "token_ids"
        )
        == expected
    )


def test_rejects_unsupported_tokenizer_types(numbered, tmp_path):
    path = tmp_path / "words.json"
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(str(path))
    with pytest.raises(ValueError, match="byte-level BPE"):
        bpe.encode_documents(numbered(["a"]), str(path))
