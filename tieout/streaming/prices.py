"""Streaming price checks that handle out-of-order and arbitrarily late data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.frames import union_by_name
from tieout.limits import PriceLimits
from tieout.operators.closes import join_latest_internal_prices, get_vendor_closes
from tieout.operators.price_checks import OK, move_flag, move_percent, with_severity
from tieout.schemas import PRICE_KEY
from tieout.sources.store import Store, Upsert
from tieout.streaming.sinks import (
    CommitFn,
    ensure_tables,
    start_table_sink,
    start_foreach_batch,
)

PRICE_ALERTS = "price_alerts"
LATEST_MOVES = "latest_moves"


def start_price_alerts(
    vendor: DataFrame,
    internal: DataFrame,
    store: Store,
    limits: PriceLimits = PriceLimits(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``price_alerts`` for vendor closes whose internal price is missing or mismatched.

    A late or corrected price in either feed updates the alert's severity or clears the alert.
    """
    checked_closes = with_severity(
        join_latest_internal_prices(vendor, internal), limits
    )

    def build_alert_upsert(closes: DataFrame) -> Upsert:
        # Most closes pass the check and have no existing alert, so skip writing them.
        existing_alerts = store.read(PRICE_ALERTS).select(
            *PRICE_KEY, F.lit(True).alias("alerted")
        )
        alert_updates = (
            closes.withColumn("cleared", F.col("severity") == OK)
            .join(existing_alerts, list(PRICE_KEY), "left")
            .filter(F.col("alerted") | ~F.col("cleared"))
        )
        return Upsert(
            alert_updates.select(*closes.columns, "cleared"), PRICE_KEY, "cleared"
        )

    return start_table_sink(
        checked_closes, store, PRICE_ALERTS, build_alert_upsert, interval
    )


def _get_latest_price_moves(vendor: DataFrame, limits: PriceLimits) -> DataFrame:
    latest_first_window = Window.partitionBy("security_id").orderBy(
        F.desc("price_date")
    )
    recency_rank = F.col("recency")
    return (
        get_vendor_closes(vendor)
        .withColumn("recency", F.row_number().over(latest_first_window))
        .filter(recency_rank <= 2)
        .select(
            "security_id",
            "price_date",
            F.col("vendor_price").alias("current_price"),
            F.lead("price_date").over(latest_first_window).alias("prev_date"),
            F.lead("vendor_price").over(latest_first_window).alias("prev_close"),
            recency_rank,
        )
        .filter(recency_rank == 1)
        .drop("recency")
        .withColumns({"change_pct": move_percent(), "flag": move_flag(limits)})
    )


def start_latest_moves(
    vendor: DataFrame,
    store: Store,
    limits: PriceLimits = PriceLimits(),
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each security's latest two closes and their price change into ``latest_moves``.

    Older closes can never re-enter the latest two, so the table is the only state the job needs,
    and it stays bounded at one row per security.
    """

    def process_batch(batch: DataFrame, commit: CommitFn) -> None:
        stored_moves = store.read(
            LATEST_MOVES, keys=batch.select("security_id").distinct()
        )
        stored_closes = [
            stored_moves.select(date_col, "security_id", price_col).toDF(
                *PRICE_KEY, "close_price"
            )
            for date_col, price_col in (
                ("price_date", "current_price"),
                ("prev_date", "prev_close"),
            )
        ]
        moves = _get_latest_price_moves(union_by_name([batch, *stored_closes]), limits)
        commit({LATEST_MOVES: Upsert(moves, ["security_id"])})

    ensure_tables(store, {LATEST_MOVES: _get_latest_price_moves(vendor, limits)})
    return start_foreach_batch(vendor, store, LATEST_MOVES, process_batch, interval)
