"""Market data pipeline stages. Each writes its output within a transaction."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators import cleaning, loading, price_changes
from candlemill.operators.indicators import build_indicator_table
from candlemill.operators.series import filter_active, filter_by_stocks
from candlemill.session import (
    run_concurrently,
    is_broadcastable,
    materialize,
    repartition_if_small,
)
from candlemill.sources.delimited import Layout, write_delimited
from candlemill.sources.replies import classify_responses, explode_bars
from candlemill.sources.warehouse import TableSlice, Transaction
from candlemill.tables import (
    CLEAN_BARS,
    DAILY_PRICES,
    EXTRACTED_BARS,
    FAILED_REPLIES,
    RAW_PRICES,
    REJECTED_BARS,
    REJECTED_INDICATORS,
    REJECTED_PRICE_FIELDS,
    REJECTED_PRICES,
    TECHNICAL_INDICATORS,
    WIDE_INDICATORS,
)

# Dataset names for each stage's semicolon-delimited files in the target warehouse.
RAW_FILES = "raw_price_files"
CLEAN_FILES = "clean_price_files"
WIDE_FILES = "indicator_files"


class StageOutput(NamedTuple):
    """The accepted and rejected rows written by a stage."""

    kept: TableSlice
    rejected: TableSlice


def filter_active_responses(responses: DataFrame, stocks: DataFrame) -> DataFrame:
    """Filter API responses to active stocks."""
    return filter_by_stocks(responses, filter_active(stocks), row_id="response_id")


def extract(
    txn: Transaction, responses: DataFrame, stocks: DataFrame, append: bool = False
) -> StageOutput:
    """Stage bars from successful responses and quarantine failed ones, parsing each only once.

    The staged bars are also included in the raw table. Valid response bodies are never shuffled.
    """
    bars, failed = txn.split(
        _parse_active_responses(responses, filter_active(stocks).select("stock_id")),
        set_aside=F.col("reason").isNotNull(),
        table=EXTRACTED_BARS,
        quarantine=FAILED_REPLIES,
        append_to=(EXTRACTED_BARS, FAILED_REPLIES) if append else (),
    )
    txn.include(RAW_PRICES, EXTRACTED_BARS)
    return StageOutput(bars, failed)


def clean(
    txn: Transaction, raw_bars: DataFrame, years: cleaning.YearRange = None
) -> StageOutput:
    """Overwrite the staged clean bars and append invalid bars to the reject log."""
    valid, rejected = run_concurrently(
        raw_bars.sparkSession,
        lambda: txn.replace(
            CLEAN_BARS, cleaning.clean_bars(cleaning.valid_bars(raw_bars, years))
        ),
        lambda: txn.append(
            REJECTED_BARS, cleaning.filter_invalid_bars(raw_bars, years)
        ),
    )
    return StageOutput(valid, rejected)


def add_indicators(txn: Transaction, clean_bars: DataFrame) -> TableSlice:
    """Compute indicators and overwrite the staged wide table."""
    return txn.replace(WIDE_INDICATORS, build_indicator_table(clean_bars))


def load_prices(
    txn: Transaction, clean_bars: DataFrame, stocks: DataFrame, run_time: datetime
) -> StageOutput:
    """Overwrite the price table and its quarantine table."""
    df = loading.price_rows(clean_bars, stocks, run_time)
    return StageOutput(
        *txn.split(df, df["reason"].isNotNull(), DAILY_PRICES, REJECTED_PRICES)
    )


def load_indicators(
    txn: Transaction,
    wide_df: DataFrame,
    stocks: DataFrame,
    labels: Sequence[loading.IndicatorLabel] = loading.LABELS,
) -> StageOutput:
    """Overwrite the indicator table and its quarantine table."""
    df = loading.indicator_rows(wide_df, stocks, labels)
    is_rejected = df["reason"].isNotNull()
    return StageOutput(
        *txn.split(df, is_rejected, TECHNICAL_INDICATORS, REJECTED_INDICATORS)
    )


def refresh_price_fields(
    txn: Transaction, prices: DataFrame, upserted: DataFrame | None = None
) -> None:
    """Upsert bars with stale returns or price changes, and overwrite their quarantine table.

    Args:
        prices: All stored bars.
        upserted: New and restated bars, which are always merged.
    """
    refreshed = price_changes.with_stored_price_fields(prices, upserted)
    if not txn.is_filed(DAILY_PRICES):
        # No monthly partition can be skipped, so write each bar, then its overflows, in one pass.
        exploded = refreshed.select(
            "*", F.inline(F.array_prepend("too_wide", F.lit(None)))
        )
        txn.split(
            exploded, F.col("reason").isNotNull(), DAILY_PRICES, REJECTED_PRICE_FIELDS
        )
        return
    is_changed = F.col("is_different")
    affected = materialize(
        refreshed.filter(is_changed | (F.size("too_wide") > 0)), "price-fields"
    )
    updates = affected.filter(is_changed).select(*DAILY_PRICES.columns)
    run_concurrently(
        prices.sparkSession,
        lambda: txn.merge(DAILY_PRICES, updates, ["price_id"]),
        lambda: txn.replace(
            REJECTED_PRICE_FIELDS, affected.select("*", F.inline("too_wide"))
        ),
    )


def write_staging_files(
    txn: Transaction, name: str, df: DataFrame, layout: Layout, encoding: str = "utf-8"
) -> None:
    """Overwrite the semicolon-delimited staging files stored under ``name``."""
    write_delimited(df, txn.replace_files(name), layout, encoding)


def _parse_active_responses(responses: DataFrame, active_ids: DataFrame) -> DataFrame:
    """Filter to active stocks with a broadcast join before parsing, or else a semi join after."""

    def parse(df: DataFrame) -> DataFrame:
        return explode_bars(classify_responses(df))

    repartitioned = repartition_if_small(responses)
    if is_broadcastable(active_ids):
        return parse(
            repartitioned.join(F.broadcast(active_ids), "stock_id", "left_semi")
        )
    excluded_ids = (
        responses.select("stock_id")
        .distinct()
        .join(active_ids, "stock_id", "left_anti")
    )
    excluded_ids = materialize(excluded_ids, "excluded-stocks")
    if is_broadcastable(excluded_ids):
        return parse(
            repartitioned.join(F.broadcast(excluded_ids), "stock_id", "left_anti")
        )
    # Include response_id in the join key to avoid skew; stock_id alone can be a hot key.
    active_keys = filter_by_stocks(
        responses.select("response_id", "stock_id"), active_ids, row_id="response_id"
    )
    return parse(repartitioned).join(
        active_keys, ["response_id", "stock_id"], "left_semi"
    )
