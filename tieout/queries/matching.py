"""Queries for item-level matching of transactions to ledger postings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.frames import union_by_name
from tieout.limits import Limits
from tieout.operators import matching, nearest_matching, open_items, set_matching
from tieout.operators.ledger_items import ITEM_COLUMNS
from tieout.plans import reviews
from tieout.queries.inputs import (
    AGING_DATE,
    create_temp_store,
    read_ledger_items,
    create_store_with_tables,
)
from tieout.schemas import GL_ENTRIES, TRANSACTIONS
from tieout.sources.parquet import read_tables


def duplicate_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions or postings that are likely duplicates."""
    return matching.duplicate_items(read_ledger_items(spark, data_dir))


def match_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transactions to postings one-to-one, keeping unmatched items from both sides."""
    return matching.match_items(read_ledger_items(spark, data_dir))


def match_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each item with the matching rule that clears it, leaving true exceptions unmatched."""
    labeled_df = matching.match_waterfall(read_ledger_items(spark, data_dir))
    return labeled_df.select("side", "item_id", "amount", "rule")


def posting_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unmatched transaction by the likely reason it has no matching posting."""
    return matching.posting_error_causes(read_ledger_items(spark, data_dir))


def heavy_break_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that hold at least 1% of all unmatched items."""
    return matching.find_heavy_break_accounts(read_ledger_items(spark, data_dir))


def match_items_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match items dated up to five days apart one-to-one, closest dates first."""
    tables = read_tables(spark, data_dir, TRANSACTIONS, GL_ENTRIES)
    return nearest_matching.match_items_nearest(*tables)


def many_to_many_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the remaining items many-to-many, in sets with nearby dates and equal totals."""
    return set_matching.match_many_to_many(read_ledger_items(spark, data_dir))


def reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched postings that offset each other within ten days and need no follow-up."""
    return open_items.find_reversal_pairs(read_ledger_items(spark, data_dir))


def open_item_aging(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AGING_DATE,
    limits: Limits = Limits(),
) -> DataFrame:
    """Summarize the items still open after all matching, by account and age on ``as_of``."""
    return open_items.compute_open_item_aging(
        read_ledger_items(spark, data_dir), as_of, limits.ledger
    )


def item_clearing_run(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AGING_DATE,
    limits: Limits = Limits(),
) -> DataFrame:
    """Publish cleared and open items, and return each with its rule, set ID or aging status."""
    input_store = create_store_with_tables(spark, data_dir, TRANSACTIONS, GL_ENTRIES)
    result_store = create_temp_store(spark)
    reviews.run_item_clearing(input_store, result_store, as_of, limits.ledger)
    published_df = union_by_name(map(result_store.read, result_store.names))
    return published_df.select(*ITEM_COLUMNS, "rule", "set_id", "aging_status")
