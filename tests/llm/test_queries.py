"""Tests for the corpus reports on the sample tables, using independently computed results."""

import hashlib
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.naive import (
    naive_close_pairs,
    naive_fingerprint,
    naive_shard,
    naive_connected_components,
)
from tests.support import row_multiset, values
from tieout.llm import queries
from tieout.llm.queries_sql import URL_VERDICTS
from tieout.llm.tables import BYTE_BPE, WORD_BPE, tokenizer_path


@pytest.fixture(scope="module")
def docs(sample_dir):
    return (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def encode_with_library(file_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(file_name))
    return tokenizer, [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_language_predictions_are_accurate_on_held_out_rows(spark, sample_dir, docs):
    rows = sorted(queries.language_predictions(spark, sample_dir).collect())
    held_out = [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs["doc_id"]]
    assert [row.held_out for row in rows] == held_out
    is_correct = [
        row.lang_pred == lang for row, lang in zip(rows, docs["lang"]) if row.held_out
    ]
    assert (
        np.mean(is_correct) >= 0.99 and np.mean([row.rejected for row in rows]) <= 0.005
    )


def test_bpe_round_trip(spark, sample_dir, docs):
    tokenizer, all_ids = encode_with_library(WORD_BPE, docs["text"])
    expected = [
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in zip(docs["doc_id"], all_ids)
    ]
    assert sorted(values(queries.bpe_round_trip(spark, sample_dir))) == expected


def test_benchmark_leaks(spark, sample_dir, docs):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    exact_matches = {
        (doc_id, item["item_id"])
        for doc_id, text in zip(docs["doc_id"], docs["text"])
        for item in items
        if item["text"] in text
    }
    actual = set(values(queries.benchmark_leaks(spark, sample_dir), "doc_id item_id"))
    assert (
        exact_matches
        and exact_matches <= actual
        and len(actual) < 2 * len(exact_matches)
    )


def test_url_verdicts_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = Counter(connection.sql(URL_VERDICTS).fetchall())
    assert row_multiset(queries.url_verdicts(spark, sample_dir)) == expected


def test_packed_token_index(spark, sample_dir, docs):
    ids_with_eos = [
        np.array([*ids, 2], "<u4")
        for ids in encode_with_library(BYTE_BPE, docs["text"])[1]
    ]
    sizes = list(map(len, ids_with_eos))
    expected = list(
        zip(
            docs["doc_id"],
            accumulate(sizes, initial=0),
            sizes,
            map(zlib.crc32, ids_with_eos),
        )
    )
    assert sorted(values(queries.packed_token_index(spark, sample_dir))) == expected


def test_shard_assignments(spark, sample_dir, docs):
    shard_counts, expected = Counter(), []
    for doc_id, data in zip(docs["doc_id"], map(str.encode, docs["text"])):
        shard = naive_shard(doc_id, 8)
        new_shard = naive_shard(doc_id, 9)
        expected.append(
            (
                doc_id,
                len(data) + 1,
                zlib.crc32(data),
                "key",
                shard,
                shard_counts[shard],
                new_shard,
            )
        )
        shard_counts[shard] += 1
    assert sorted(values(queries.shard_assignments(spark, sample_dir))) == expected


def test_simhash_components(spark, sample_dir, docs):
    ids = docs["doc_id"]
    fingerprints = list(map(naive_fingerprint, docs["text"]))
    components = naive_connected_components(
        range(len(ids)), naive_close_pairs(fingerprints, 3)
    )
    expected = [
        (ids[i], f"{fingerprints[i]:016x}", ids[components[i]]) for i in range(len(ids))
    ]
    assert sorted(values(queries.simhash_components(spark, sample_dir))) == expected
