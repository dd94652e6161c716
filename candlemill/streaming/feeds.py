"""Streaming jobs. Each takes streaming DataFrames and a target, and returns the started query.

No job uses a watermark: market data is restated days or weeks later, and late rows must not be
dropped. State is kept only per stock or per job and day, never per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.operators import cleaning
from candlemill.operators.monitoring import daily_job_counts
from candlemill.operators.series import filter_active
from candlemill.operators.stored_indicators import of_type
from candlemill.plans import stages
from candlemill.session import run_concurrently, materialize
from candlemill.sources.warehouse import Transaction
from candlemill.streaming.indicators import compute_running_indicators
from candlemill.streaming.runner import publish_batches
from candlemill.tables import (
    BAR_INDICATORS,
    BAR_KEY,
    EXCLUDED_FROM_SNAPSHOT,
    LATE_BARS,
    LATEST_SNAPSHOT,
    REJECTED_BARS,
    RUN_MONITOR,
    VALID_BARS,
)


def start_indicators(
    bars: DataFrame, target: str, arrival: str | None = None, every: str | None = None
) -> StreamingQuery:
    """Append each bar with its indicators, and quarantine late bars for batch reprocessing."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        tables = (BAR_INDICATORS, LATE_BARS)
        transaction.split(batch, F.col("is_late"), *tables, append_to=tables)

    stream = compute_running_indicators(bars, arrival)
    return publish_batches(stream, target, "indicators", process_batch, every=every)


def start_latest_snapshot(
    prices: DataFrame,
    indicators: DataFrame,
    stocks: DataFrame,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a table of the latest bar and latest RSI for each active stock.

    Both streams feed one aggregation, so arrival order does not matter, and an RSI that arrives
    before its stock's first bar is kept in state. ``stocks`` is a static DataFrame. Each
    micro-batch upserts only stocks with new data or a changed entry in ``stocks``.
    """
    bars = prices.select(
        "stock_id",
        F.struct("price_date", "price_id", "close_price", "volume").alias("bar"),
    )
    rsi_values = of_type(indicators, "rsi").select(
        "stock_id",
        F.struct("indicator_date", "indicator_id", "indicator_value").alias("strength"),
    )
    latest_per_stock = (
        bars.unionByName(rsi_values, allowMissingColumns=True)
        .groupBy("stock_id")
        .agg(F.max("bar").alias("bar"), F.max("strength").alias("strength"))
    )

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        updates = batch.select(
            "stock_id",
            "bar.*",
            F.col("strength.indicator_date").alias("rsi_date"),
            F.col("strength.indicator_value").alias("rsi"),
        )
        updates = materialize(updates.drop("price_id"), "moved-stocks")
        # Rows are excluded from the snapshot until their stock has a bar and is listed as active.
        existing = transaction.read(LATEST_SNAPSHOT).unionByName(
            transaction.read(EXCLUDED_FROM_SNAPSHOT)
        )
        symbols = filter_active(stocks).select(
            "stock_id", F.col("symbol").alias("listed_as")
        )
        listing_changes = (
            existing.join(symbols, "stock_id", "left")
            .filter(~F.col("symbol").eqNullSafe(F.col("listed_as")))
            .join(updates, "stock_id", "left_anti")
            .drop("symbol")
        )
        changed = updates.join(symbols, "stock_id", "left").unionByName(listing_changes)
        changed = materialize(
            changed.withColumnRenamed("listed_as", "symbol"), "snapshot-changes"
        )
        is_excluded = F.col("symbol").isNull() | F.col("price_date").isNull()
        included = changed.filter(~is_excluded)
        excluded = changed.filter(is_excluded)
        run_concurrently(
            batch.sparkSession,
            lambda: transaction.merge(
                LATEST_SNAPSHOT, included, ["stock_id"], removing=excluded
            ),
            lambda: transaction.merge(
                EXCLUDED_FROM_SNAPSHOT, excluded, ["stock_id"], removing=included
            ),
        )

    return publish_batches(
        latest_per_stock, target, "latest_snapshot", process_batch, "update", every
    )


def start_clean_bars(
    raw: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Quarantine invalid bars, and upsert valid ones into a table with one bar per stock and day.

    The target table serves as the state: only bars that are new or supersede the existing bar are
    written, and only their month partitions are read and rewritten.
    """

    def upsert_valid_bars(transaction: Transaction, batch: DataFrame) -> None:
        valid = cleaning.valid_bars(batch)
        existing = transaction.warehouse.read_around(VALID_BARS, valid)
        transaction.merge(
            VALID_BARS, cleaning.select_bars_to_upsert(valid, existing), BAR_KEY
        )

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: upsert_valid_bars(transaction, batch),
            lambda: transaction.append(
                REJECTED_BARS, cleaning.filter_invalid_bars(batch)
            ),
        )

    return publish_batches(raw, target, "clean_bars", process_batch, every=every)


def start_response_ingest(
    replies: DataFrame, stocks: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append bars from active stocks' responses to the raw table, and quarantine failed responses."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        stages.extract(transaction, batch, stocks, append=True)

    return publish_batches(replies, target, "reply_ingest", process_batch, every=every)


def start_run_monitor(
    runs: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain run, failure and record counts per job and day, upserting those that changed."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        transaction.merge(RUN_MONITOR, batch, ["job_name", "run_date"])

    return publish_batches(
        daily_job_counts(runs), target, "run_monitor", process_batch, "update", every
    )
