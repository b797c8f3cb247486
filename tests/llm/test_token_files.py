"""Round-trip tests for bit-packed token files."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import row_multiset, values
from tieout.llm import token_format
from tieout.llm.tables import BYTE_BPE, tokenizer_path
from tieout.llm.token_files import read_manifest, read_token_files, write_token_files


def make_small_token_file():
    """Serialize token IDs 0 to 99 as three documents, with 7 bits per ID and 16 IDs per block."""
    token_lists = pa.array([range(30), [], range(30, 100)], pa.list_(pa.int32()))
    stream = pa.BufferOutputStream()
    token_format.write_token_file(
        stream, [(pa.array([None, 1, 2]), token_lists)], 7, 16
    )
    return stream.getvalue().to_pybytes()


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_matches_little_endian_integer(bits):
    for n_ids in (0, 1, 7, 8, 9, 61):
        ids = np.random.default_rng(n_ids).integers(0, 2**bits, n_ids)
        ids[-1:] = 2**bits - 1
        expected_int = sum(int(token_id) << bits * i for i, token_id in enumerate(ids))
        packed = token_format.pack_ids(ids, bits)
        assert packed == expected_int.to_bytes(-(-n_ids * bits // 8), "little")
        assert token_format.unpack_ids(packed, bits, n_ids).tolist() == ids.tolist()


def test_uses_minimum_bit_width_and_rejects_overflow():
    vocab_sizes = (1, 2, 3, 32_000, 50_257, 65_536, 65_537)
    assert list(map(token_format.bits_per_id, vocab_sizes)) == [1, 1, 2, 15, 16, 16, 17]
    with pytest.raises(ValueError, match="3 bits"):
        token_format.pack_ids(np.array([8]), 3)


def test_reads_arbitrary_token_ranges():
    token_file = token_format.TokenFile(pa.BufferReader(make_small_token_file()))
    assert (token_file.doc_ids.to_pylist(), token_file.edges.tolist()) == (
        [None, 1, 2],
        [0, 30, 30, 100],
    )
    for start in range(0, 101, 4):
        for stop in range(start, 101, 3):
            assert token_file.read(start, stop).tolist() == list(range(start, stop))
    with pytest.raises(IndexError):
        token_file.read(99, 101)


def test_corruption_is_detected_and_isolated_to_its_block():
    # The first byte is corrupted on purpose.
    token_file = token_format.TokenFile(
        pa.BufferReader(b"\xff" + make_small_token_file()[1:])
    )
    assert token_file.read(16, 20).tolist() == [16, 17, 18, 19]
    with pytest.raises(ValueError, match="block 0"):
        token_file.read(15, 20)
    with pytest.raises(ValueError, match="not a complete"):
        token_format.TokenFile(pa.BufferReader(make_small_token_file()[:-1]))


def test_files_match_tokenizer_output_in_doc_id_order(
    spark, frame, configure, tmp_path
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 10**5, "cc"),
        *(generate_text(seed, seed) for seed in range(80)),
    ]
    docs_df = frame("doc_id long, text string", *reversed(list(enumerate(texts, -5))))
    tokenizer_file = tokenizer_path(BYTE_BPE)
    output_dir = str(tmp_path / "with space")
    write_token_files(docs_df, output_dir, tokenizer_file, end_id=2, block_ids=1000)

    encode = Tokenizer.from_file(tokenizer_file).encode
    ids = [[*encode(text or "", add_special_tokens=False).ids, 2] for text in texts]
    expected = list(zip(range(-5, 100), accumulate(map(len, ids), initial=0), ids))
    assert sorted(values(read_token_files(spark, output_dir))) == expected
    assert (
        sorted(values(read_token_files(spark, output_dir, between=(15, 40))))
        == expected[20:46]
    )
    assert (
        read_manifest(spark, output_dir).count()
        == len(list(tmp_path.glob("*/*.bin")))
        > 4
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, tokenizer_file, end_id=2)


def test_edge_case_rows_with_three_bit_vocabulary(spark, frame, tmp_path):
    tokenizer = Tokenizer(
        models.WordLevel({word: token_id for token_id, word in enumerate("?abcd")}, "?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(tokenizer_file := str(tmp_path / "letters.json"))
    schema = "doc_id long, text string, start int, token_ids int, part int"
    rows = [
        (7, "a b,c", 0, 0, 0),
        (None, "d", 1, 1, 1),
        (7, "a b,c", 0, 0, 0),
        (3, *[None] * 4),
    ]
    write_token_files(
        frame(schema, *rows), str(tmp_path / "odd"), tokenizer_file, end_id=5
    )
    stored_df = read_token_files(spark, str(tmp_path / "odd")).orderBy("start")
    assert values(stored_df) == [
        (None, 0, [4, 5]),
        (3, 2, [5]),
        (7, 3, [1, 0, 5]),
        (7, 6, [1, 0, 5]),
    ]
    with pa.OSFile(str(next(tmp_path.glob("odd/*.bin")))) as source:
        assert token_format.TokenFile(source).bits == 3

    write_token_files(frame(schema), str(tmp_path / "empty"), tokenizer_file, end_id=5)
    assert not row_multiset(read_token_files(spark, str(tmp_path / "empty")))
