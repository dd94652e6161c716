"""Jobs that report on the run log and the quality log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import monitoring
from candlemill.plans.context import DEFAULT_AS_OF
from candlemill.sources.warehouse import read_table, read_tables
from candlemill.tables import QUALITY_LOG, RUN_LOG


def run_summary(spark: SparkSession, source: str) -> DataFrame:
    """Summarize executions, successes, failures, mean duration and record counts per job."""
    return monitoring.run_summary(read_table(spark, source, RUN_LOG))


def compute_run_success_rate(spark: SparkSession, source: str) -> DataFrame:
    """Compute each job's success rate and mean duration."""
    return monitoring.run_success_rate(read_table(spark, source, RUN_LOG))


def compute_daily_run_stats(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Compute daily run, success and record counts and mean duration over the lookback window."""
    return monitoring.daily_run_stats(read_table(spark, source, RUN_LOG), as_of, days)


def get_latest_runs(
    spark: SparkSession, source: str, *, count: int = 20, wide_counters: bool = False
) -> DataFrame:
    """Return the most recent executions with their timestamps, status and counters."""
    return monitoring.latest_runs(
        read_table(spark, source, RUN_LOG), count, wide_counters
    )


def failed_runs(spark: SparkSession, source: str, *, count: int = 10) -> DataFrame:
    """Return the most recent failed executions with their error messages."""
    return monitoring.failed_runs(read_table(spark, source, RUN_LOG), count)


def estimate_run_durations(spark: SparkSession, source: str) -> DataFrame:
    """Estimate typical and worst-case durations per job and stage."""
    return monitoring.run_durations(read_table(spark, source, RUN_LOG))


def summarize_quality_issues(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the quality log by table and check type."""
    return monitoring.quality_issue_summary(read_table(spark, source, QUALITY_LOG))


def build_run_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report runs that logged success despite failed quality checks, per job and month."""
    return monitoring.run_quality_report(
        *read_tables(spark, source, RUN_LOG, QUALITY_LOG)
    )
