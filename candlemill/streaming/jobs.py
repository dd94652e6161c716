"""Backfill entry points that replay source tables through each streaming job and return its output."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.operators.quality import summarize_ingestion
from candlemill.plans.context import open_target
from candlemill.sources.warehouse import Warehouse, read_table
from candlemill.streaming import feeds
from candlemill.streaming.backfill import backfill
from candlemill.tables import (
    API_RESPONSES,
    BAR_INDICATORS,
    BAR_KEY,
    DAILY_PRICES,
    EXTRACTED_BARS,
    FAILED_REPLIES,
    LATE_BARS,
    LATEST_SNAPSHOT,
    RAW_PRICES,
    RUN_LOG,
    RUN_MONITOR,
    STOCKS,
    TECHNICAL_INDICATORS,
    VALID_BARS,
    Table,
)

DEFAULT_NUM_BATCHES = 3


def stream_indicators(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the stored bars in date order and compute all indicators and signals for each."""
    arrival = {DAILY_PRICES: "price_date"}
    warehouse = _backfill(
        spark, source, target, arrival, feeds.start_indicators, batches
    )
    return warehouse.read_or_empty(BAR_INDICATORS)


def stream_late_bars(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the stored bars in ingestion order and flag late arrivals."""
    start_query = partial(feeds.start_indicators, arrival="created_at")
    warehouse = _backfill(
        spark, source, target, {DAILY_PRICES: "created_at"}, start_query, batches
    )
    on_time_df = warehouse.read_or_empty(BAR_INDICATORS).select(
        *BAR_KEY, F.lit(False).alias("is_late"), "sma_10", "ema_12"
    )
    late_df = warehouse.read_or_empty(LATE_BARS).select(
        *BAR_KEY, F.lit(True).alias("is_late")
    )
    return on_time_df.unionByName(late_df, allowMissingColumns=True)


def stream_latest_snapshot(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream prices and indicators into a snapshot of each active stock's latest bar and RSI."""
    arrival = {DAILY_PRICES: "created_at", TECHNICAL_INDICATORS: "created_at"}
    start_query = partial(
        feeds.start_latest_snapshot, stocks=read_table(spark, source, STOCKS)
    )
    return _backfill(
        spark, source, target, arrival, start_query, batches
    ).read_or_empty(LATEST_SNAPSHOT)


def stream_clean_bars(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the raw bars into a table with one valid bar per stock and day."""
    arrival = {RAW_PRICES: "extraction_timestamp"}
    warehouse = _backfill(
        spark, source, target, arrival, feeds.start_clean_bars, batches
    )
    return warehouse.read_or_empty(VALID_BARS)


def stream_reply_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream API responses into the raw and quarantine tables, and summarize both per stock."""
    arrival = {API_RESPONSES: "extraction_timestamp"}
    start_query = partial(
        feeds.start_response_ingest, stocks=read_table(spark, source, STOCKS)
    )
    warehouse = _backfill(spark, source, target, arrival, start_query, batches)
    return summarize_ingestion(
        warehouse.read_or_empty(EXTRACTED_BARS), warehouse.read_or_empty(FAILED_REPLIES)
    )


def stream_run_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the run log into daily counts of runs, failures and records per job."""
    arrival = {RUN_LOG: "created_at"}
    warehouse = _backfill(
        spark, source, target, arrival, feeds.start_run_monitor, batches
    )
    return warehouse.read_or_empty(RUN_MONITOR)


def _backfill(
    spark: SparkSession,
    source: str,
    target: str | None,
    arrival: Mapping[Table, str],
    start_query: Callable[..., StreamingQuery],
    batches: int,
) -> Warehouse:
    target_path = open_target(spark, target).root.location
    return backfill(
        spark,
        source,
        target_path,
        arrival,
        partial(start_query, target=target_path),
        batches,
    )
