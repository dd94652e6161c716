"""Tests for streaming jobs across micro-batch boundaries, late data, restarts and crashes."""

import os
from datetime import datetime, timedelta
from functools import partial
from itertools import count, pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from candlemill import tables
from candlemill.operators.indicators import with_indicators
from candlemill.sources.folders import Folder
from candlemill.sources.warehouse import Warehouse, read_table
from candlemill.streaming import feeds, jobs, runner
from candlemill.streaming.runner import read_landing_stream
from candlemill.tables import BAR_INDICATORS, DAILY_PRICES, TECHNICAL_INDICATORS
from tests.support import (
    FETCHED_AT,
    assert_same_rows,
    day,
    export_parquet,
    make_df,
    history,
    make_raw_bar,
    make_stock,
    values,
)


class LandingDirectory:
    """A streaming source directory that tests write Parquet files to, one at a time."""

    def __init__(self, spark, root, table):
        self.folder = f"{root}/{table.name}"
        self.table = table
        self.numbers = count()
        Path(self.folder).mkdir(parents=True)
        self.stream = read_landing_stream(spark, self.folder, table)

    def drop(self, rows):
        name = f"drop-{next(self.numbers)}"
        export_parquet(self.folder, self.table, rows, name)
        return f"{self.folder}/{name}.parquet"


@pytest.fixture
def landing(spark, source):
    return partial(LandingDirectory, spark, source)


def compute_batch_indicators(spark, bars):
    return with_indicators(make_df(spark, DAILY_PRICES, bars)).select(
        *BAR_INDICATORS.columns
    )


def test_indicators_recover_from_crash_between_commit_and_checkpoint(
    spark, landing, target, monkeypatch
):
    prices = landing(DAILY_PRICES)
    bars = history(1, [round(30 + (i * 37 % 23) / 7, 2) for i in range(230)])
    write_text = Folder.write_text

    def write_then_crash(*args):
        write_text(*args)
        raise OSError("power cut")

    for start, stop in pairwise([0, 11, 30, 205, 230]):
        prices.drop(bars[start:stop][::-1])
        if start == 11:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Folder, "write_text", write_then_crash)
                feeds.start_indicators(prices.stream, target).awaitTermination()
        feeds.start_indicators(prices.stream, target).awaitTermination()

    assert_same_rows(
        read_table(spark, target, BAR_INDICATORS), compute_batch_indicators(spark, bars)
    )


def test_late_bars_are_quarantined_and_excluded_from_indicators(spark, landing, target):
    prices = landing(DAILY_PRICES)
    bars = [bar | {"created_at": FETCHED_AT} for bar in history(1, range(1, 21))]
    bars[-1]["created_at"] = datetime.max
    for batch in (
        bars[:3] + bars[4:12],
        [bars[3]],
        [bars[12] | {"created_at": None}, *bars[13:]],
    ):
        prices.drop(batch)
        feeds.start_indicators(
            prices.stream, target, arrival="created_at"
        ).awaitTermination()

    late_df = read_table(spark, target, tables.LATE_BARS)
    assert values(late_df, "price_date", "close_price") == [(day(3), 4), (day(12), 13)]
    expected_df = compute_batch_indicators(spark, bars[:3] + bars[4:12] + bars[13:])
    assert_same_rows(read_table(spark, target, BAR_INDICATORS), expected_df)


def test_snapshot_retains_early_rsi_and_ignores_stale_rows(spark, landing, target):
    def make_rsi_row(day_offset, value):
        base_row = {"indicator_id": value, "stock_id": 1, "indicator_type": "Rsi"}
        return base_row | {"indicator_date": day(day_offset), "indicator_value": value}

    prices = landing(DAILY_PRICES)
    indicators = landing(TECHNICAL_INDICATORS)
    stocks_df = make_df(spark, tables.STOCKS, [make_stock(1, "A")])
    steps = [
        ([], [make_rsi_row(5, 60)], []),
        (history(1, [8], start=5), [], [(8, 60)]),
        (history(1, [7]), [make_rsi_row(4, 99)], [(8, 60)]),
    ]
    for new_bars, new_rsi_rows, expected in steps:
        prices.drop(new_bars)
        indicators.drop(new_rsi_rows)
        query = feeds.start_latest_snapshot(
            prices.stream, indicators.stream, stocks_df, target
        )
        query.awaitTermination()
        snapshot_df = read_table(spark, target, tables.LATEST_SNAPSHOT)
        assert values(snapshot_df, "close_price", "rsi") == expected


def test_snapshot_retains_bars_that_arrive_before_their_stock_record(
    spark, landing, target
):
    prices = landing(DAILY_PRICES)
    indicators = landing(TECHNICAL_INDICATORS)
    for stock_id, stock_rows in ((1, []), (2, [make_stock(1, "A")])):
        prices.drop(history(stock_id, [7]))
        stocks_df = make_df(spark, tables.STOCKS, stock_rows)
        query = feeds.start_latest_snapshot(
            prices.stream, indicators.stream, stocks_df, target
        )
        query.awaitTermination()
    assert values(read_table(spark, target, tables.LATEST_SNAPSHOT), "symbol") == ["A"]


def test_only_earlier_extraction_overwrites_existing_bar(spark, landing, target):
    raw = landing(tables.RAW_PRICES)
    folders = []
    for close, days in ((10, 0), (11, 1), (9, -1)):
        fetched_at = FETCHED_AT + timedelta(days=days)
        raw.drop(
            [
                make_raw_bar(close_price=close, extraction_timestamp=fetched_at),
                make_raw_bar(volume=-1),
            ]
        )
        feeds.start_clean_bars(raw.stream, target).awaitTermination()
        folders.append(Warehouse(spark, target).folders("valid_bars"))

    assert folders[0] == folders[1] != folders[2]
    assert values(read_table(spark, target, tables.VALID_BARS), "close_price") == [9]
    assert read_table(spark, target, tables.REJECTED_BARS).count() == 3


def test_query_stays_active_with_processing_time_trigger(spark, landing, target):
    runs = landing(tables.RUN_LOG)
    runs.drop(
        [
            {
                "job_name": "load",
                "start_time": FETCHED_AT,
                "status": "FAILED",
                "records_rejected": 2,
            }
        ]
    )
    query = feeds.start_run_monitor(runs.stream, target, every="200 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    monitor_df = read_table(spark, target, tables.RUN_MONITOR)
    assert values(monitor_df, "total_runs", "failed_runs", "records_rejected") == [
        (1, 1, 2)
    ]


def test_new_file_with_old_modification_time_is_processed(spark, landing, target):
    runs = landing(tables.RUN_LOG)
    run = {"job_name": "load", "start_time": FETCHED_AT, "status": "SUCCESS"}
    runs.drop([run])
    feeds.start_run_monitor(runs.stream, target).awaitTermination()
    os.utime(runs.drop([run]), (1e9, 1e9))
    feeds.start_run_monitor(runs.stream, target).awaitTermination()
    assert values(read_table(spark, target, tables.RUN_MONITOR), "total_runs") == [2]


def test_query_fails_when_checkpoint_is_behind_tables(spark, landing, target):
    with Warehouse(spark, target).release() as release:
        release.marks["clean_bars"] = 5
    raw = landing(tables.RAW_PRICES)
    raw.drop([make_raw_bar()])
    with pytest.raises(StreamingQueryException, match="behind the tables"):
        feeds.start_clean_bars(raw.stream, target).awaitTermination()


def test_backfill_is_idempotent(spark, small_sample, target):
    first_run_df = jobs.stream_reply_ingest(spark, small_sample, target, batches=2)
    assert_same_rows(
        jobs.stream_reply_ingest(spark, small_sample, target, batches=2), first_run_df
    )
    assert_same_rows(
        jobs.stream_reply_ingest(spark, small_sample, batches=1), first_run_df
    )


def test_backfill_rerun_ingests_new_source_rows(spark, source, target):
    bars = history(1, range(1, 41))
    for num_bars in (30, 40):
        export_parquet(source, DAILY_PRICES, bars[:num_bars])
        streamed_df = jobs.stream_indicators(spark, source, target, batches=2)
    assert_same_rows(streamed_df, compute_batch_indicators(spark, bars))
    assert Warehouse(spark, target).unused_folders() == []


def test_micro_batch_rewrites_only_affected_snapshot_partitions(spark, landing, target):
    prices = landing(DAILY_PRICES)
    indicators = landing(TECHNICAL_INDICATORS)
    stocks_df = make_df(
        spark, tables.STOCKS, [make_stock(1, "A"), make_stock(5000, "B")]
    )
    folders = []
    for bars in (history(1, [7]) + history(5000, [8]), history(5000, [9], start=1)):
        prices.drop(bars)
        query = feeds.start_latest_snapshot(
            prices.stream, indicators.stream, stocks_df, target
        )
        query.awaitTermination()
        folders.append(Warehouse(spark, target).folders("latest_snapshot"))
    assert folders[0][0] in folders[1] and folders[0][1] not in folders[1]
    assert values(read_table(spark, target, tables.LATEST_SNAPSHOT), "close_price") == [
        7,
        9,
    ]


def test_stream_compacts_output_when_folder_limit_is_exceeded(
    spark, landing, target, monkeypatch
):
    monkeypatch.setattr(runner, "MOST_FOLDERS", 2)
    raw = landing(tables.RAW_PRICES)
    for i in (1, 2, 3):
        raw.drop([make_raw_bar(stock_id=i), make_raw_bar(volume=-i)])
        feeds.start_clean_bars(raw.stream, target).awaitTermination()
    assert len(Warehouse(spark, target).folders("rejected_bars")) == 1
    assert values(read_table(spark, target, tables.REJECTED_BARS), "volume") == [
        -3,
        -2,
        -1,
    ]
