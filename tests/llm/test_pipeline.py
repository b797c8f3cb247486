"""End-to-end tests for the corpus pipeline. All texts and the password are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import SYLLABLES, generate_text
from tests.support import row_multiset
from tieout.llm.tables import WORD_BPE, tokenizer_path
from tieout.sources.scratch import materialize

EXTRA_COLUMNS = (
    "rejected",
    "fingerprint",
    "identity",
    "item_id",
    "original",
    "secrets",
    "token_ids",
)
DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    + ", ".join(f"{name} string" for name in EXTRA_COLUMNS)
)
BENCHMARK_TEXT = generate_text("item", 30)


def make_document(doc_id, text, lang="aa"):
    return doc_id, text, lang, None, text and len(text) or None, *EXTRA_COLUMNS


@pytest.fixture
def data_folder(frame, tmp_path):
    def write_tables(documents, items):
        frame(DOCUMENTS_SCHEMA, *documents).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        frame("item_id long, text string", *items).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_tables


def test_each_stage_affects_only_its_target_rows(spark, data_folder):
    languages = list(SYLLABLES) * 25
    clean_rows = [
        make_document(n, generate_text(n, 30 + n, lang), lang)
        for n, lang in enumerate(languages)
    ]
    long_text = generate_text("long", 100_000)
    clean_rows += [
        make_document(80, long_text),
        make_document(None, generate_text("no id", 60), None),
    ]
    secret_row = make_document(
        90,
        f"{generate_text('before', 40)} password=s3cr3t-value {generate_text('after', 40)}",
    )
    redacted_row = make_document(90, secret_row[1].replace("s3cr3t-value", "<SECRET>"))
    dropped_by_stage = {
        "language_id": [
            make_document(100, None),
            make_document(101, ""),
            make_document(102, "日本語" * 30, None),
        ],
        "simhash_dedup": [
            clean_rows[0],
            make_document(110, clean_rows[3][1]),
            make_document(111, f"{long_text} ka"),
        ],
        "decontamination": [
            make_document(
                120,
                f"{generate_text('host', 50)} {BENCHMARK_TEXT.replace(' ', ' ka ', 2)}",
            )
        ],
    }
    remaining = [
        *clean_rows,
        secret_row,
        *(row for rows in dropped_by_stage.values() for row in rows),
    ]
    data_dir = data_folder(remaining, [(1, BENCHMARK_TEXT), (None, None)])

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, data_dir))
        for row in dropped_by_stage.get(name, []):
            remaining.remove(row)
        if name == "secret_scan":
            remaining[remaining.index(secret_row)] = redacted_row
        assert docs.dtypes == input_dtypes
        assert sorted(row_multiset(docs).elements(), key=str) == sorted(
            remaining, key=str
        ), name

    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    expected = {row[0]: tokenizer.encode(row[1]).ids for row in remaining}
    assert {
        row.doc_id: row.token_ids for row in encode(spark, docs, data_dir).collect()
    } == expected


def test_downstream_stages_accept_null_and_empty_texts(spark, frame, data_folder):
    rows = [
        (None,) * (5 + len(EXTRA_COLUMNS)),
        make_document(1, ""),
        make_document(1, ""),
    ]
    data_dir = data_folder([], [(1, BENCHMARK_TEXT)])
    for _, stage in corpus_pipeline.STAGES[2:]:
        assert (
            len(stage(spark, frame(DOCUMENTS_SCHEMA, *rows), data_dir).collect()) == 3
        )


def test_handles_empty_input(spark, data_folder):
    result = corpus_pipeline.run(spark, data_folder([], []))
    assert result.collect() == [] and {"doc_id", "token_ids", "n_tokens"} <= set(
        result.columns
    )
