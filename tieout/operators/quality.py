"""Data quality checks on the input tables. ``tables`` maps each table name to its DataFrame."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.functions.amounts import decimal_lit, or_zero
from tieout.functions.frames import alias_columns, all_not_null, union_by_name
from tieout.functions.grading import all_matches
from tieout.functions.periods import month_start
from tieout.operators.ledger_items import SELL, TRANSACTION_TYPES, posted_amount
from tieout.scaling.groups import SkewAwareGroups, compute_num_partitions
from tieout.schemas import (
    BUDGET,
    DATE,
    INPUT_TABLES,
    INTERNAL,
    SECURITIES_MASTER,
    GL_ENTRIES,
    PRICE_KEY,
    TRANSACTIONS,
    VENDOR,
    Table,
)

KEYED_TABLES = tuple(table for table in INPUT_TABLES if table.key)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table, including empty tables, in a single aggregation."""
    tagged_rows = union_by_name(
        df.select(F.lit(index).alias("origin"))
        for index, df in enumerate(tables.values())
    )
    counts = {
        name: F.count_if(F.col("origin") == index) for index, name in enumerate(tables)
    }
    return tagged_rows.agg(*alias_columns(**counts)).unpivot([], None, "tbl", "n_rows")


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row counts and amount totals per input table and business date, to verify a copy."""
    amounts = {
        SECURITIES_MASTER.name: F.lit(0),
        VENDOR.name: F.col("close_price"),
        INTERNAL.name: F.col("close_price"),
        TRANSACTIONS.name: F.col("amount"),
        GL_ENTRIES.name: posted_amount(),
        BUDGET.name: F.col("actual_amount"),
    }

    def compute_table_totals(table: Table) -> DataFrame:
        business_date = (
            F.col(table.date_column) if table.date_column else F.lit(None).cast(DATE)
        )
        total = or_zero(F.sum(amounts[table.name])).cast("decimal(28,4)")
        return (
            tables[table.name]
            .groupBy(*alias_columns(tbl=F.lit(table.name), business_date=business_date))
            .agg(*alias_columns(n_rows=F.count("*"), control_total=total))
        )

    return union_by_name(compute_table_totals(table) for table in INPUT_TABLES)


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find values of each table's declared key that are duplicated or contain a null.

    ``n_versions`` counts the distinct rows per key, so 1 means harmless exact duplicates.
    Each table is repartitioned by key according to its size, and full rows are compared only
    for violating keys. Skewed keys too large for one task are aggregated before the shuffle.
    """

    def find_table_violations(table: Table) -> DataFrame:
        df = tables[table.name]
        regular_df, skewed_df = SkewAwareGroups.measure(df, table.key).split(df)
        repartitioned_df = regular_df.repartition(
            compute_num_partitions(df), *table.key
        )
        counted_df = SkewAwareGroups(table.key).with_totals(
            repartitioned_df, n_rows=F.count("*")
        )
        return union_by_name(
            count_versions(table, subset)
            for subset in (counted_df.filter(violates_key(table)), skewed_df)
        )

    def violates_key(table: Table) -> Column:
        return (F.col("n_rows") > 1) | ~all_not_null(*table.key)

    def count_versions(table: Table, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(table.columns)
            .count()
            .groupBy(*table.key)
            .agg(
                *alias_columns(
                    tbl=F.lit(table.name),
                    n_rows=F.sum("count"),
                    n_versions=F.count("*"),
                )
            )
            .filter(violates_key(table))
            .withColumnsRenamed({"txn_id": "row_id", "gl_id": "row_id"})
        )

    return union_by_name(find_table_violations(table) for table in KEYED_TABLES).select(
        "tbl", "price_date", "security_id", "row_id", "n_rows", "n_versions"
    )


def find_unknown_securities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find referenced security ids missing from the master. Some price checks silently skip these.

    ``likely_id`` is the master id that differs only in case or surrounding spaces, if any.
    """
    feeds = {
        "vendor_rows": VENDOR,
        "internal_rows": INTERNAL,
        "txn_rows": TRANSACTIONS,
        "gl_rows": GL_ENTRIES,
    }
    references = union_by_name(
        tables[table.name].select(
            "security_id",
            F.col(table.date_column).alias("seen"),
            F.lit(True).alias(count_col),
        )
        for count_col, table in feeds.items()
    )
    master = tables[SECURITIES_MASTER.name]
    normalized_id = F.upper(F.trim("security_id")).alias("spelling")
    id_lookup = master.groupBy(normalized_id).agg(
        F.min("security_id").alias("likely_id")
    )
    return (
        references.filter(all_not_null("security_id"))
        .groupBy("security_id")
        .agg(
            *[F.count(count_col).alias(count_col) for count_col in feeds],
            *alias_columns(first_seen=F.min("seen"), last_seen=F.max("seen")),
        )
        .join(master, "security_id", "left_anti")
        .select("*", normalized_id)
        .join(id_lookup, "spelling", "left")
        .drop("spelling")
    )


def check_transactions(
    transactions: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Add ``failed_rules``, listing any booking rules that each transaction violates."""
    amount = F.col("amount")
    txn_type = F.col("txn_type")
    is_known_type = txn_type.isin(*TRANSACTION_TYPES)
    amount_diff = F.abs(F.abs(amount) - F.abs(F.col("quantity") * F.col("price")))
    rules = {
        "MISSING FIELD": ~all_not_null("txn_date", "account_id", "amount"),
        "UNKNOWN TYPE": txn_type.isNull() | ~is_known_type,
        "WRONG SIGN": is_known_type
        & F.when(txn_type == SELL, amount > 0).otherwise(amount < 0),
        "AMOUNT MISMATCH": amount_diff > decimal_lit(tolerance),
    }
    return transactions.withColumn("failed_rules", all_matches(rules))


def check_postings(postings: DataFrame) -> DataFrame:
    """Add ``failed_rules``, listing any ledger rules that each posting violates."""
    debit, credit = F.col("debit"), F.col("credit")
    rules = {
        "MISSING FIELD": ~all_not_null("entry_date", "account_id", "debit", "credit"),
        "WRONG SIGN": (debit < 0) | (credit < 0),
        "BOTH SIDES": (debit != 0) & (credit != 0),
    }
    return postings.withColumn("failed_rules", all_matches(rules))


def validate_price_rows(vendor: DataFrame, internal: DataFrame) -> DataFrame:
    """Return one row per price and failed validation rule.

    The daily checks can miss these prices: no gap is computed against a non-positive vendor
    price, and a row with a null key never joins to another row.
    """
    close = F.col("close_price")
    rules = {
        "MISSING KEY": ~all_not_null(*PRICE_KEY),
        "NO PRICE": close.isNull(),
        "NOT POSITIVE": close <= 0,
        "LOADED EARLY": F.col("loaded_at").cast(DATE) < F.col("price_date"),
    }
    feeds = {"VENDOR": vendor, "INTERNAL": internal}
    prices = union_by_name(
        df.withColumn("feed", F.lit(name)) for name, df in feeds.items()
    )
    return prices.select(
        "feed", *PRICE_KEY, close, F.explode(all_matches(rules)).alias("rule")
    )


def validate_budget_rows(budget: DataFrame) -> DataFrame:
    """Return one row per budget line and failed validation rule.

    This surfaces lines that other reports miss: unbudgeted spend has no variance percentage and
    is never graded, and lines with an unparseable month are excluded from every calendar view.
    """
    budget_amount = F.col("budget_amount")
    rules = {
        "UNREADABLE MONTH": month_start(F.col("month")).isNull(),
        "MISSING FIELD": ~all_not_null("department", "category", "budget_amount"),
        "UNBUDGETED SPEND": (or_zero(budget_amount) == 0)
        & (F.col("actual_amount") > 0),
        "NEGATIVE BUDGET": budget_amount < 0,
    }
    return budget.select("*", F.explode(all_matches(rules)).alias("rule"))
