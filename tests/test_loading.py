"""Test the daily job, restart behavior, standalone loads and warehouse SQL objects."""

import json
import time
from datetime import date

import pytest

from candlemill import tables
from candlemill.plans.context import DEFAULT_RUN_TIME, open_seeded_target
from candlemill.plans.loading.daily import run_market_load, get_stage_attempts
from candlemill.plans.loading.sql_objects import poll_for_loads
from candlemill.plans.maintenance.jobs import upsert_daily_prices
from candlemill.plans.monitoring.jobs import failed_runs
from candlemill.sources.delimited import WIDE_LAYOUT, read_delimited
from candlemill.sources.warehouse import Warehouse, read_table
from candlemill.statements import load_statement
from candlemill.tables import DAILY_PRICES, STOCKS, TECHNICAL_INDICATORS
from tests.support import (
    assert_same_rows,
    export_parquet,
    history,
    make_raw_bar,
    run_sql,
    make_stock,
    values,
)


def run_load(spark, source, target, **options):
    return run_market_load(spark, source, target, DEFAULT_RUN_TIME, **options)


def raise_os_error(release):
    assert release.read(DAILY_PRICES).count() > 0
    raise OSError("power cut")


@pytest.fixture(scope="module")
def unbroken(spark, small_sample, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("unbroken"))
    return run_load(
        spark, small_sample, target, allow_failed_replies=True, staging_files=True
    )


def test_each_stage_logs_read_inserted_and_rejected_counts(unbroken, small_sample):
    def count_rows(*table_specs):
        return sum(unbroken.read(table).count() for table in table_specs)

    counts_per_stock = run_sql(
        small_sample, load_statement("stream_reply_ingest")
    ).to_pydict()
    success_count, failure_count, bar_count = (
        sum(counts_per_stock[name])
        for name in ("good_replies", "failed_replies", "bar_count")
    )
    clean_count = count_rows(tables.CLEAN_BARS)
    loaded_count = count_rows(DAILY_PRICES, TECHNICAL_INDICATORS)
    log_columns = (
        "transformation_name",
        "records_read",
        "records_inserted",
        "records_rejected",
    )
    assert values(get_stage_attempts(unbroken), *log_columns) == [
        ("clean", bar_count, clean_count, count_rows(tables.REJECTED_BARS)),
        ("extract", success_count + failure_count, bar_count, failure_count),
        ("indicators", clean_count, clean_count, 0),
        ("load", clean_count, loaded_count, 14 * clean_count - loaded_count),
    ]
    assert (
        count_rows(tables.REJECTED_PRICES, tables.REJECTED_INDICATORS)
        == 14 * clean_count - loaded_count
    )


def test_staging_files_match_staged_table(spark, unbroken):
    files_df = read_delimited(spark, unbroken.folders("indicator_files"), WIDE_LAYOUT)
    assert_same_rows(files_df, unbroken.read(tables.WIDE_INDICATORS))


def test_failed_load_preserves_existing_tables_and_resumes(
    spark, small_sample, target, unbroken
):
    open_seeded_target(spark, small_sample, target, DAILY_PRICES, TECHNICAL_INDICATORS)
    with pytest.raises(OSError, match="power cut"):
        run_load(
            spark,
            small_sample,
            target,
            allow_failed_replies=True,
            approve=raise_os_error,
        )
    for table in (DAILY_PRICES, TECHNICAL_INDICATORS):
        assert_same_rows(
            read_table(spark, target, table), read_table(spark, small_sample, table)
        )

    resumed = run_load(spark, small_sample, target, allow_failed_replies=True)
    assert values(
        get_stage_attempts(resumed), "attempt", "transformation_name", "status"
    ) == [
        (1, "clean", "SUCCESS"),
        (1, "extract", "SUCCESS"),
        (1, "indicators", "SUCCESS"),
        (1, "load", "FAILED"),
        (2, "load", "SUCCESS"),
    ]
    assert values(resumed.read(tables.RUN_LOG), "execution_id") == [1, 2, 3, 4, 5, 6, 7]
    job_log_df = resumed.read(tables.RUN_LOG).filter("execution_type = 'JOB'")
    assert values(job_log_df, "attempt", "status") == [(1, "FAILED"), (2, "SUCCESS")]
    assert (
        values(failed_runs(spark, target), "error_message")
        == ["OSError: power cut"] * 2
    )
    for table in (
        DAILY_PRICES,
        TECHNICAL_INDICATORS,
        tables.REJECTED_BARS,
        tables.FAILED_REPLIES,
    ):
        id_columns = ("price_id", "indicator_id")
        assert_same_rows(
            resumed.read(table).drop(*id_columns),
            unbroken.read(table).drop(*id_columns),
        )


def test_killed_run_leaves_log_entries_in_running_status(spark, small_sample, target):
    def kill_run(stage):
        raise SystemExit

    with pytest.raises(SystemExit):
        run_load(spark, small_sample, target, watch=kill_run)
    run_log_df = read_table(spark, target, tables.RUN_LOG)
    assert values(run_log_df, "transformation_name", "status") == [
        ("extract", "RUNNING"),
        (None, "RUNNING"),
    ]


def test_polling_session_detects_load_from_another_process(spark, source):
    export_parquet(source, STOCKS, [make_stock(1, "ABC")])
    export_parquet(source, DAILY_PRICES, history(1, [7.5]))
    export_parquet(source, tables.RAW_PRICES, [make_raw_bar()])
    warehouse = Warehouse(spark, source)
    with poll_for_loads(warehouse, seconds=0.2):
        # Disable this session's load notifications to simulate a load in another process.
        warehouse.follow(None)
        upsert_daily_prices(spark, source, source)
        deadline = time.monotonic() + 60
        while values(spark.table("vw_latest_prices"), "close_price") != [10.5]:
            assert time.monotonic() < deadline
