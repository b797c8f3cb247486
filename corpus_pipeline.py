"""From raw documents to token ids: filter by language, deduplicate, decontaminate, redact, encode.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous one. Stages pass through extra columns, accept
nulls in any column and duplicate ids, and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.llm import bpe, decontamination, language, secret_scan, simhash
from tieout.llm.expressions import unique_column_name
from tieout.llm.tables import WORD_BPE, read_corpus_table, tokenizer_path
from tieout.session import session_builder
from tieout.sources.scratch import materialize_step


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a model on the ``lang`` labels and drop texts that match no language or have no letters.

    Unlabeled rows are classified like any other. If no row is labeled, every text that contains
    a letter is kept.
    """
    return language.drop_rejected(docs, language.fit_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate exact and near duplicates, keeping the smallest id in each SimHash group."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(shingle_words=3, max_bits=3)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain an item from the ``benchmark`` table. Keep null and empty texts."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars``. Rows without secrets are left unchanged."""
    raw_col = unique_column_name(docs, "original")
    redacted = secret_scan.redact_documents(docs.withColumn(raw_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(raw_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(raw_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty texts yield no tokens."""
    encoded = bpe.encode_documents(docs, tokenizer_path(WORD_BPE))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long")).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized in the shared checkpoint directory, so losing an executor
    recomputes at most part of one stage. Each intermediate output is deleted as soon as the next
    one has been written.
    """

    def run_stage(index: int) -> DataFrame:
        _, stage = STAGES[index]
        if index == 0:
            return stage(spark, read_corpus_table(spark, sf_dir, "documents"), sf_dir)
        return stage(spark, materialize_step(run_stage, index - 1), sf_dir)

    return materialize_step(run_stage, len(STAGES) - 1)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the encoded documents")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
