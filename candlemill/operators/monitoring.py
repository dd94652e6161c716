"""Monitoring reports on the run log and the data quality log.

Job-level and stage-level rows are counted equally, and names and statuses are matched exactly.
All aggregations use map-side partial aggregation, so skew towards one job adds no extra cost.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import lookback_start_date
from candlemill.functions.rounding import rounded_mean, rounded_ratio
from candlemill.operators.skew import top_n_rows

DURATION_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def run_summary(runs: DataFrame) -> DataFrame:
    """Summarise executions per job, ordered by latest start time descending."""
    return (
        runs.groupBy("job_name")
        .agg(
            F.count("*").alias("total_executions"),
            _count_of("SUCCESS").alias("successful_runs"),
            _count_of("FAILED").alias("failed_runs"),
            F.avg("duration_seconds").alias("avg_duration_seconds"),
            F.max("start_time").alias("last_execution"),
            F.sum("records_processed").alias("total_records_processed"),
        )
        .orderBy(F.desc("last_execution"), "job_name")
    )


def run_success_rate(runs: DataFrame) -> DataFrame:
    """Compute the success rate per job; unfinished runs and warnings count as unsuccessful."""
    success_rate = rounded_ratio(_count_of("SUCCESS") * 100, F.count("*"), 2)
    return (
        runs.groupBy("job_name")
        .agg(
            F.count("*").alias("total_runs"),
            _count_of("SUCCESS").alias("successful_runs"),
            _count_of("FAILED").alias("failed_runs"),
            success_rate.cast("decimal(5,2)").alias("success_rate_pct"),
            _mean_duration().alias("avg_duration_sec"),
            F.max("start_time").alias("last_run"),
        )
        .orderBy(F.desc("last_run"), "job_name")
    )


def daily_run_stats(runs: DataFrame, as_of: date, days: int = 30) -> DataFrame:
    """Aggregate runs, successes, records and mean duration for each recent day, latest first."""
    return (
        runs.filter(
            F.col("start_time")
            >= lookback_start_date(as_of, days).cast("timestamp_ntz")
        )
        .groupBy(_start_date().alias("execution_date"))
        .agg(
            F.count("*").alias("total_runs"),
            _count_of("SUCCESS").alias("successful_runs"),
            F.sum("records_processed").alias("total_records"),
            _mean_duration().alias("avg_duration_sec"),
        )
        .orderBy(F.desc("execution_date"))
    )


def daily_job_counts(runs: DataFrame) -> DataFrame:
    """Count runs, failures and records per job and day. ``runs`` may be a streaming DataFrame."""
    return runs.groupBy("job_name", _start_date().alias("run_date")).agg(
        F.count("*").alias("total_runs"),
        _count_of("FAILED").alias("failed_runs"),
        _count_of("RUNNING").alias("unfinished_runs"),
        _total("records_processed"),
        _total("records_rejected"),
        F.max("duration_seconds").alias("max_duration_seconds"),
    )


def latest_runs(
    runs: DataFrame, limit: int = 20, wide_counters: bool = False
) -> DataFrame:
    """Return the latest executions with their timings, status and record counters.

    Unless ``wide_counters`` is set, counters are cast to 32-bit integers and raise on overflow.
    """
    counters = (
        "records_processed",
        "records_inserted",
        "records_updated",
        "records_rejected",
    )
    latest = _newest(runs, limit, "end_time", "duration_seconds", "status", *counters)

    def cast_to_int(name: str) -> Column:
        overflow = F.raise_error(f"{name} exceeds 32 bits; ask for wide_counters.")
        return F.when(
            F.col(name).isNotNull(), F.coalesce(F.col(name).try_cast("int"), overflow)
        )

    return (
        latest
        if wide_counters
        else latest.withColumns({c: cast_to_int(c) for c in counters})
    )


def failed_runs(runs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest failed executions with their error messages."""
    failed = runs.filter(F.col("status") == "FAILED")
    return _newest(failed, limit, "duration_seconds", "error_message")


def run_durations(runs: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate duration percentiles per job and stage, with relative rank error ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "duration_seconds", list(DURATION_QUANTILES.values()), accuracy
    )
    return (
        runs.filter(F.col("duration_seconds").isNotNull())
        .groupBy("job_name", "transformation_name")
        .agg(
            F.count("*").alias("run_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DURATION_QUANTILES)
            ),
            F.max("duration_seconds").alias("max_seconds"),
        )
    )


def quality_issue_summary(checks: DataFrame) -> DataFrame:
    """Summarise the quality log per table and check type, ordered by failed records descending."""
    return (
        checks.groupBy("table_name", "check_type")
        .agg(
            F.count("*").alias("check_count"),
            F.sum("records_checked").alias("total_records_checked"),
            F.sum("records_failed").alias("total_records_failed"),
            rounded_mean("failure_percentage", 2)
            .cast("decimal(5,2)")
            .alias("avg_failure_pct"),
            F.max("check_timestamp").alias("last_check"),
        )
        .orderBy(F.desc_nulls_first("total_records_failed"), "table_name", "check_type")
    )


def run_quality_report(runs: DataFrame, checks: DataFrame) -> DataFrame:
    """Count silent failures (successful runs with a failed quality check) per job and month."""
    checks_per_run = checks.groupBy("execution_id").agg(
        F.count("*").alias("check_count"),
        _total("records_checked"),
        _total("records_failed"),
        F.bool_or(F.col("records_failed") > 0).alias("has_failure"),
    )
    return (
        runs.select("execution_id", "job_name", "start_time", "status")
        .join(checks_per_run, "execution_id", "left")
        .groupBy("job_name", F.trunc(_start_date(), "month").alias("run_month"))
        .agg(
            F.count("*").alias("executions"),
            F.count("check_count").alias("checked_executions"),
            F.count_if((F.col("status") == "SUCCESS") & F.col("has_failure")).alias(
                "silent_failures"
            ),
            _total("check_count"),
            _total("records_checked"),
            _total("records_failed"),
        )
    )


def _count_of(status: str) -> Column:
    return F.count_if(F.col("status") == status)


def _total(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).alias(column)


def _start_date() -> Column:
    return F.col("start_time").cast("date")


def _mean_duration() -> Column:
    return rounded_mean("duration_seconds", 2).cast("decimal(12,2)")


def _newest(runs: DataFrame, limit: int, *columns: str) -> DataFrame:
    projected = runs.select(
        "execution_id", "job_name", "transformation_name", "start_time", *columns
    )
    return top_n_rows(
        projected, "list_position", [F.desc("start_time"), "execution_id"], limit
    )
