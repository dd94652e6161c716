"""The nightly job: upsert bars from every source into the stored prices, preserving history."""

from __future__ import annotations

import dataclasses
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import time_literal
from candlemill.operators import cleaning, loading, price_changes
from candlemill.operators.edits import next_id
from candlemill.operators.indicators import with_indicators
from candlemill.operators.series import CLOSE_SERIES, with_stock_columns, exclude_stocks
from candlemill.plans import stages
from candlemill.plans.loading.audit import AuditedRun, StageResult
from candlemill.plans.loading.daily import build_copy_stage, count
from candlemill.session import run_concurrently, materialize
from candlemill.sources import delimited
from candlemill.sources.database import Database
from candlemill.sources.warehouse import Transaction, Warehouse
from candlemill.tables import (
    API_RESPONSES,
    CHANGED_BARS,
    DAILY_PRICES,
    EXTRACTED_BARS,
    IMPORTED_BARS,
    NUMERIC_INDICATOR_COLUMNS,
    RAW_PRICES,
    RECOMPUTED_INDICATORS,
    REJECTED_BARS,
    REJECTED_INDICATORS,
    REJECTED_PRICE_FIELDS,
    STAGING_LINES,
    STOCKS,
    TECHNICAL_INDICATORS,
    UNREADABLE_LINES,
)

JOB_NAME = "incremental_market_load"


def run_incremental_load(
    source: Warehouse,
    warehouse: Warehouse,
    run_time: datetime,
    staging_folder: str | None = None,
    database: Database | None = None,
) -> None:
    """Run the extract, merge, indicators and load stages, or resume them after a failure.

    Unions the bars from any API responses, staging lines and raw prices in ``source``, then upserts
    the latest valid bar per stock and date. Indicators are recomputed over the full history of
    every stock with a new or restated bar. Only the load stage changes the price and indicator
    tables, and it commits both atomically.

    Args:
        staging_folder: Folder of semicolon-delimited files to read alongside the staging table.
        database: Database whose price and indicator tables are reloaded in a final copy stage.
    """
    spark = warehouse.spark
    stocks = source.read(STOCKS)
    responses = source.read_or_empty(API_RESPONSES)
    lines = source.read_or_empty(STAGING_LINES).selectExpr(
        "file_name AS file_path", "line_text"
    )
    if staging_folder:
        lines = lines.unionByName(delimited.read_lines(spark, staging_folder))
    # Skip raw bars that came from API responses, since the extract stage produces them again.
    raw = source.read_or_empty(
        dataclasses.replace(RAW_PRICES, columns=EXTRACTED_BARS.columns)
    )
    if source.holds(API_RESPONSES):
        raw = raw.filter(F.col("response_id").isNull())

    def extract(txn: Transaction) -> StageResult:
        def import_lines():
            parsed = delimited.parse_lines(lines, delimited.RAW_LAYOUT)
            is_corrupt = F.col("reason").isNotNull()
            quarantine = UNREADABLE_LINES
            return txn.split(
                parsed, is_corrupt, IMPORTED_BARS, quarantine, append_to=[quarantine]
            )

        extract_output, import_output, raw_count = run_concurrently(
            spark,
            lambda: stages.extract(txn, responses, stocks),
            import_lines,
            raw.count,
        )
        extracted, failed, imported, corrupt = count(*extract_output, *import_output)
        bar_count = raw_count + extracted + imported
        return StageResult(bar_count + failed + corrupt, bar_count, failed + corrupt)

    def merge(txn: Transaction) -> StageResult:
        bars = raw.unionByName(warehouse.read(EXTRACTED_BARS)).drop("response_id")
        bars = bars.unionByName(warehouse.read(IMPORTED_BARS))
        valid = cleaning.valid_bars(bars)
        first_id = next_id(warehouse.read_or_empty(DAILY_PRICES), "price_id")
        existing = warehouse.read_around(DAILY_PRICES, valid)
        upserts = price_changes.compute_bar_upserts(
            existing, stocks, valid, first_id, run_time
        )
        written = run_concurrently(
            spark,
            lambda: txn.replace(CHANGED_BARS, upserts),
            lambda: txn.append(
                REJECTED_BARS, cleaning.filter_invalid_bars(bars, stocks=stocks)
            ),
        )
        return StageResult(run.finished["extract"].inserted, *count(*written))

    def get_merged_prices() -> DataFrame:
        existing = warehouse.read_or_empty(DAILY_PRICES)
        upserts = warehouse.read(CHANGED_BARS)
        versions = existing.unionByName(upserts, allowMissingColumns=True)
        return price_changes.drop_superseded_versions(versions.repartition("stock_id"))

    def get_affected_stocks() -> DataFrame:
        return materialize(
            warehouse.read(CHANGED_BARS).select("stock_id").distinct(), "affected"
        )

    def add_indicators(txn: Transaction) -> StageResult:
        closes = with_stock_columns(
            CLOSE_SERIES.only(get_merged_prices()), get_affected_stocks()
        )
        scaled_columns = {
            name: F.rint(F.col(name) * 10_000) for name in NUMERIC_INDICATOR_COLUMNS
        }
        wide = with_indicators(closes).withColumns(scaled_columns)
        (bar_count,) = count(txn.replace(RECOMPUTED_INDICATORS, wide))
        return StageResult(bar_count, bar_count)

    def replace_indicators(txn: Transaction) -> list[int]:
        if not run.finished["merge"].inserted and warehouse.holds(TECHNICAL_INDICATORS):
            return [0, 0]
        existing = warehouse.read_or_empty(TECHNICAL_INDICATORS)
        wide = warehouse.read(RECOMPUTED_INDICATORS)
        wide = wide.withColumns(
            {name: F.col(name) / 10_000 for name in NUMERIC_INDICATOR_COLUMNS}
        )
        wide = wide.withColumn("created_at", time_literal(run_time))
        new_rows = loading.indicator_rows(
            wide, stocks, first_id=next_id(existing, "indicator_id")
        )
        is_rejected = F.col("reason").isNotNull()
        written = txn.split(
            new_rows, is_rejected, TECHNICAL_INDICATORS, REJECTED_INDICATORS
        )
        unaffected = exclude_stocks(
            existing, get_affected_stocks(), row_id="indicator_id"
        )
        txn.append(TECHNICAL_INDICATORS, unaffected)
        return count(*written)

    def load(txn: Transaction) -> StageResult:
        existing = warehouse.read_or_empty(DAILY_PRICES)
        upserts = warehouse.read(CHANGED_BARS)
        (indicator_count, rejected), _ = run_concurrently(
            spark,
            lambda: replace_indicators(txn),
            lambda: stages.refresh_price_fields(txn, existing, upserts),
        )
        bar_count = run.finished["merge"].inserted
        return StageResult(
            bar_count,
            bar_count + indicator_count,
            rejected + txn.read(REJECTED_PRICE_FIELDS).count(),
        )

    run = AuditedRun(
        warehouse, JOB_NAME, f"{run_time.isoformat()} {source.root.location}"
    )
    pipeline = {
        "extract": extract,
        "merge": merge,
        "indicators": add_indicators,
        "load": load,
    }
    run.run(pipeline | build_copy_stage(database))
