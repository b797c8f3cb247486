"""Valuation checks: off-market trades and position exposure to incorrect internal prices."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tieout.functions.amounts import decimal_lit, percent_of
from tieout.functions.frames import alias_columns, all_not_null, union_by_name
from tieout.limits import PriceLimits
from tieout.operators.closes import is_mispriced, join_latest_internal_prices
from tieout.operators.ledger_items import BUY, SELL
from tieout.operators.price_checks import price_gap
from tieout.schemas import PRICE_KEY
from tieout.sources.scratch import materialize


def _get_closes_as_of_trades(trades: DataFrame, vendor: DataFrame) -> DataFrame:
    """Return the latest vendor close on or before each date on which a security was traded.

    Trades are aggregated to one row per security and date before the window is applied, which
    keeps the partitions of heavily traded securities small.
    """
    close_price = F.col("close_price")
    quotes = vendor.filter(all_not_null(*PRICE_KEY) & (close_price > 0)).select(
        F.col("price_date").alias("txn_date"), "security_id", close_price
    )
    trade_dates = trades.select("txn_date", "security_id", F.lit(True).alias("traded"))
    window = Window.partitionBy("security_id").orderBy("txn_date")
    return (
        union_by_name([quotes, trade_dates])
        .groupBy("txn_date", "security_id")
        .agg(*alias_columns(close_price=F.max(close_price), traded=F.bool_or("traded")))
        .withColumns(
            {
                "close_date": F.max(
                    F.when(close_price.isNotNull(), F.col("txn_date"))
                ).over(window),
                "vendor_price": F.last(close_price, ignorenulls=True).over(window),
            }
        )
        .filter("traded")
    )


def off_market_trades(
    transactions: DataFrame, vendor: DataFrame, limit_pct: Decimal = Decimal(5)
) -> DataFrame:
    """Return trades priced more than ``limit_pct`` from the latest close, or with no close."""
    trades = transactions.filter(
        F.col("txn_type").isin(BUY, SELL)
        & all_not_null("txn_date", "security_id", "price")
    )
    vendor_price = F.col("vendor_price")
    return (
        trades.join(
            _get_closes_as_of_trades(trades, vendor),
            ["txn_date", "security_id"],
            "left",
        )
        .select(
            "txn_id", "txn_date", "security_id", "price", "close_date", vendor_price
        )
        .withColumn(
            "pct_diff",
            percent_of(F.col("price") - vendor_price, vendor_price, 4).cast(
                "decimal(20,4)"
            ),
        )
        .filter(vendor_price.isNull() | (F.abs("pct_diff") > decimal_lit(limit_pct)))
        .withColumn(
            "finding", F.when(vendor_price.isNull(), "NO CLOSE").otherwise("OFF MARKET")
        )
    )


def _build_position_intervals(transactions: DataFrame) -> DataFrame:
    """Return each non-zero position with its inclusive date range; open ones have a null end."""
    position_key = ["account_id", "security_id"]
    quantity = F.col("quantity").cast("decimal(19,0)")
    signed_quantity = F.when(F.col("txn_type") == BUY, quantity).otherwise(-quantity)
    window = Window.partitionBy(position_key).orderBy("held_from")
    return (
        transactions.filter(F.col("txn_type").isin(BUY, SELL))
        .filter(all_not_null(*position_key, "txn_date", "quantity"))
        .groupBy(*position_key, F.col("txn_date").alias("held_from"))
        .agg(F.sum(signed_quantity).alias("bought"))
        .select(
            *position_key,
            "held_from",
            F.date_sub(F.lead("held_from").over(window), 1).alias("held_to"),
            F.sum("bought").over(window).cast("decimal(24,0)").alias("position"),
        )
        .filter(F.col("position") != 0)
    )


def compute_mispricing_exposure(
    transactions: DataFrame,
    vendor: DataFrame,
    internal: DataFrame,
    limits: PriceLimits = PriceLimits(),
) -> DataFrame:
    """Compute the valuation error caused by incorrect internal prices, per account and date.

    Positions are joined to mispriced dates on security and month. This limits the range join to
    the months in which a position was held, and spreads a widely held security over many tasks.
    """
    mispriced = materialize(
        join_latest_internal_prices(vendor, internal)
        .filter(is_mispriced(limits))
        .select(
            *PRICE_KEY,
            *alias_columns(month=F.trunc("price_date", "month"), gap=price_gap()),
        )
    )
    last_mispriced_date = mispriced.agg(F.max("price_date")).scalar()
    months = F.sequence(
        F.trunc("held_from", "month"), "held_to", F.expr("INTERVAL 1 MONTH")
    )
    valuation_error = F.col("position") * F.col("gap")
    return (
        _build_position_intervals(transactions)
        .withColumn("held_to", F.least("held_to", last_mispriced_date))
        .filter(F.col("held_from") <= F.col("held_to"))
        .withColumn("month", F.explode(months))
        .join(mispriced, ["security_id", "month"])
        .filter(F.col("price_date").between(F.col("held_from"), F.col("held_to")))
        .groupBy("price_date", "account_id")
        .agg(
            F.count("*").alias("n_securities"),
            *alias_columns(
                net_error=F.sum(valuation_error),
                gross_error=F.sum(F.abs(valuation_error)),
            ),
        )
    )
