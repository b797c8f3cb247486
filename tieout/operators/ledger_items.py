"""Normalize transactions and ledger postings to one schema so they can be grouped together."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import or_zero, sum_amounts
from tieout.functions.frames import alias_columns
from tieout.schemas import MONEY_DIFFERENCE

TRANSACTION, POSTING = "TRANSACTION", "GL"

# Transaction types recognized by the reconciliation.
BUY = "BUY"
SELL = "SELL"
DIVIDEND = "DIVIDEND"
COUPON = "COUPON"
TRANSACTION_TYPES = (BUY, SELL, DIVIDEND, COUPON)

ACCOUNT_DAY_KEY = ("item_date", "account_id")
MATCH_KEY = (*ACCOUNT_DAY_KEY, "security_id", "amount")
ITEM_COLUMNS = ("side", "item_id", *MATCH_KEY)


def posted_amount() -> Column:
    """Return a posting's debit minus its credit, treating nulls as 0."""
    return (or_zero("debit") - or_zero("credit")).cast(MONEY_DIFFERENCE)


def build_ledger_items(
    transactions: DataFrame, postings: DataFrame, *, with_text: bool = False
) -> DataFrame:
    """Union both tables into one item per input row, with its ``side`` and signed ``amount``.

    If ``with_text`` is set, include the transaction type or posting description as ``text``.
    """
    txn_items = transactions.select(
        *alias_columns(
            side=F.lit(TRANSACTION),
            item_id=F.col("txn_id"),
            item_date=F.col("txn_date"),
        ),
        "account_id",
        "security_id",
        F.col("amount").cast(MONEY_DIFFERENCE),
        F.col("txn_type").alias("text"),
    )
    gl_items = postings.select(
        *alias_columns(
            side=F.lit(POSTING), item_id=F.col("gl_id"), item_date=F.col("entry_date")
        ),
        "account_id",
        "security_id",
        posted_amount().alias("amount"),
        F.col("description").alias("text"),
    )
    items = txn_items.unionByName(gl_items)
    return items if with_text else items.drop("text")


def is_transaction() -> Column:
    """Return whether an item is a transaction."""
    return F.col("side") == TRANSACTION


def is_posting() -> Column:
    """Return whether an item is a ledger posting."""
    return F.col("side") == POSTING


def flow_aggregates() -> list[Column]:
    """Return the ``txn_flow`` and ``gl_flow`` aggregates for items, using 0 for a missing side."""
    return alias_columns(
        txn_flow=or_zero(sum_amounts(F.when(is_transaction(), F.col("amount")))),
        gl_flow=or_zero(sum_amounts(F.when(is_posting(), F.col("amount")))),
    )


def break_contribution() -> Column:
    """Return an item's signed contribution to the break amount (transactions minus postings)."""
    return F.when(is_transaction(), F.col("amount")).otherwise(-F.col("amount"))
