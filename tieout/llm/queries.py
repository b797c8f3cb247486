"""End-to-end report queries over a directory of corpus tables, each covering a full table.

The reports return counts and digests instead of the operators' texts, ids and spans, so that two
runs can be compared cheaply.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tieout.functions.frames import alias_columns
from tieout.llm import bpe, language, sharding, simhash, token_files, url_filter
from tieout.llm.decontamination import find_leaks
from tieout.llm.expressions import coalesce_empty
from tieout.llm.tables import BYTE_BPE, WORD_BPE, read_corpus_table, tokenizer_path
from tieout.sources.scratch import materialize, create_scratch_folder

END_OF_DOCUMENT_ID = 2
N_SHARDS = 8

# URL filtering rules for the crawl, as (host, path prefix, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 25% ``held_out`` split."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    model = language.fit_language_model(docs.filter(~F.col("held_out")))
    return language.identify_languages(docs, model).drop("text", "lang")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded_df = docs.select(
        "doc_id", bpe.round_trip(spark, tokenizer_path(WORD_BPE)).alias("coded")
    )
    return encoded_df.select(
        "doc_id",
        *alias_columns(
            n_tokens=(F.length("coded.ids") / 4).cast("long"),
            ids_sha256=F.sha2("coded.ids", 256),
            decoded_sha256=F.sha2("coded.decoded", 256),
        ),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match documents to the benchmark items they contain, with up to 20% of words edited."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    hosts, paths, verdicts = zip(*URL_RULES)
    rules = spark.createDataFrame(
        pa.table({"host": hosts, "path": paths, "verdict": verdicts})
    )
    index = url_filter.build_rule_index(rules, create_scratch_folder(spark).path)
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(pages, index).drop("url")


def packed_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed token files, then read them back and summarize each document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = create_scratch_folder(spark).path
    token_files.write_token_files(
        docs, output_dir, tokenizer_path(BYTE_BPE), END_OF_DOCUMENT_ID
    )
    return token_files.read_token_files(spark, output_dir, raw=True).select(
        "doc_id",
        "start",
        *alias_columns(
            n_tokens=(F.length("token_ids") / 4).cast("long"),
            ids_crc32=F.crc32("token_ids"),
        ),
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its ``grown_shard`` after adding one shard.

    ``size`` is the text's length in bytes plus one for a separator. ``law`` is the sharding
    strategy, which is always by key.
    """
    text_bytes = coalesce_empty("text").cast("binary")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        *alias_columns(
            size=F.length(text_bytes).cast("long") + 1, text_crc32=F.crc32(text_bytes)
        ),
    )
    # Range partitioning scans its input twice, so materialize the few columns it needs.
    docs = materialize(docs)
    return sharding.assign_shards(docs, N_SHARDS, ties=["size", "text_crc32"]).select(
        *docs.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.compute_shard("doc_id", N_SHARDS + 1).alias("grown_shard"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))
