"""The daily job: a full reload of the price and indicator tables from archived API responses."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.dates import time_literal
from candlemill.plans import stages
from candlemill.plans.loading.audit import AuditedRun, StageResult
from candlemill.session import run_concurrently
from candlemill.sources.database import Database
from candlemill.sources.delimited import CLEAN_LAYOUT, RAW_LAYOUT, WIDE_LAYOUT, Layout
from candlemill.sources.warehouse import TableSlice, Transaction, Warehouse, read_tables
from candlemill.tables import (
    API_RESPONSES,
    CLEAN_BARS,
    DAILY_PRICES,
    EXTRACTED_BARS,
    FAILED_REPLIES,
    RUN_LOG,
    STOCKS,
    TECHNICAL_INDICATORS,
    WIDE_INDICATORS,
    Table,
)

JOB_NAME = "daily_market_load"


class FailedResponsesError(RuntimeError):
    """Some API responses had no time series, so a reload could erase those stocks' history."""


def run_market_load(
    spark: SparkSession,
    source: str,
    target: str,
    run_time: datetime,
    *,
    replies_since: datetime | None = None,
    allow_failed_replies: bool = False,
    staging_files: bool = False,
    database: Database | None = None,
    approve: Callable[[Transaction], None] | None = None,
    watch: Callable[[str], None] | None = None,
) -> Warehouse:
    """Run the extract, clean, indicators and load stages, and return the target warehouse.

    The job stops at the first failed stage, leaving the price and indicator tables unchanged.
    A rerun with the same input and run time skips the completed stages.

    Args:
        replies_since: Ignore responses fetched before this time. In a multi-day archive, an old
            failed response would otherwise block every later run.
        allow_failed_replies: Reload even if some responses failed. They are quarantined either
            way.
        staging_files: Also write the first three stages' output as semicolon-delimited files.
        database: Database whose price and indicator tables are reloaded in a final copy stage.
        approve: Pre-commit check, called with the transaction once both tables are written but
            not yet visible. If it raises, the load fails.
        watch: Callback invoked with each stage's name once the stage is logged as RUNNING.

    Raises:
        FailedResponsesError: A response failed and ``allow_failed_replies`` is false.
    """
    stocks, responses = read_tables(spark, source, STOCKS, API_RESPONSES)
    run_id = f"{run_time.isoformat()} {source}"
    if replies_since:
        responses = responses.filter(
            responses["extraction_timestamp"] >= time_literal(replies_since)
        )
        run_id += f" since {replies_since.isoformat()}"
    warehouse = Warehouse(spark, target)
    run = AuditedRun(warehouse, JOB_NAME, run_id)

    def export_staging_files(
        txn: Transaction, name: str, table: Table, layout: Layout
    ) -> None:
        if staging_files:
            stages.write_staging_files(txn, name, txn.read(table), layout)

    def extract(txn: Transaction) -> StageResult:
        response_count, output = run_concurrently(
            spark,
            stages.filter_active_responses(responses, stocks).count,
            lambda: stages.extract(txn, responses, stocks),
        )
        export_staging_files(txn, stages.RAW_FILES, EXTRACTED_BARS, RAW_LAYOUT)
        bar_count, failures = count(*output)
        if failures and not allow_failed_replies:
            error = FailedResponsesError(
                f"{failures} replies failed; see {FAILED_REPLIES.name}."
            )
            return StageResult(response_count, bar_count, failures, error)
        return StageResult(response_count, bar_count, failures)

    def clean(txn: Transaction) -> StageResult:
        output = stages.clean(txn, warehouse.read(EXTRACTED_BARS))
        export_staging_files(txn, stages.CLEAN_FILES, CLEAN_BARS, CLEAN_LAYOUT)
        return StageResult(run.finished["extract"].inserted, *count(*output))

    def add_indicators(txn: Transaction) -> StageResult:
        wide = stages.add_indicators(txn, warehouse.read(CLEAN_BARS))
        export_staging_files(txn, stages.WIDE_FILES, WIDE_INDICATORS, WIDE_LAYOUT)
        return StageResult(run.finished["clean"].inserted, *count(wide))

    def load(txn: Transaction) -> StageResult:
        wide = warehouse.read(WIDE_INDICATORS)
        prices, indicators = run_concurrently(
            spark,
            lambda: stages.load_prices(txn, wide, stocks, run_time),
            lambda: stages.load_indicators(txn, wide, stocks),
        )
        if approve:
            approve(txn)
        bar_count, rejected_bars, indicator_count, rejected_indicators = count(
            *prices, *indicators
        )
        rejected = rejected_bars + rejected_indicators
        return StageResult(
            run.finished["clean"].inserted, bar_count + indicator_count, rejected
        )

    pipeline = {
        "extract": extract,
        "clean": clean,
        "indicators": add_indicators,
        "load": load,
    }
    run.run(pipeline | build_copy_stage(database), watch)
    return warehouse


def count(*slices: TableSlice) -> list[int]:
    """Count the rows in each slice from Parquet footers, which task retries cannot inflate."""
    return run_concurrently(
        slices[0].warehouse.spark, *(s.read().count for s in slices)
    )


def build_copy_stage(
    database: Database | None,
) -> dict[str, Callable[[Transaction], StageResult]]:
    """Build a stage that reloads all price and indicator columns into ``database``, if given."""

    def copy(txn: Transaction) -> StageResult:
        tables = (DAILY_PRICES, TECHNICAL_INDICATORS)
        row_count = sum(
            database.reload(table.name, txn.read(table)) for table in tables
        )
        return StageResult(row_count, row_count)

    return {"copy": copy} if database else {}


def get_stage_attempts(warehouse: Warehouse) -> DataFrame:
    """Return every stage attempt of the warehouse's latest market load."""
    log = warehouse.read(RUN_LOG).filter("execution_type = 'TRANSFORMATION'")
    run_id = (warehouse.mark(JOB_NAME) or {}).get("run_id")
    return log.filter((log["job_name"] == JOB_NAME) & (log["run_id"] == run_id)).select(
        "attempt",
        "transformation_name",
        "status",
        "records_read",
        "records_inserted",
        "records_rejected",
        "duration_seconds",
        "error_message",
    )


def get_current_attempt(warehouse: Warehouse) -> DataFrame:
    """Return the job and stage log rows of the warehouse's latest market load attempt."""
    log = warehouse.read(RUN_LOG)
    checkpoint = warehouse.mark(JOB_NAME)
    is_current = log["execution_id"] >= checkpoint["first_execution_id"]
    return log.filter(is_current & (log["job_name"] == JOB_NAME)).select(
        "execution_id",
        "execution_type",
        "transformation_name",
        "status",
        "start_time",
        "end_time",
        "duration_seconds",
        "records_read",
        "records_inserted",
        "records_rejected",
    )
