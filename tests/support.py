"""Test helpers for building small tables, running SQL on DuckDB, and comparing results."""

import math
import os
import threading
import uuid
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from candlemill.session import build_session

FIRST_DAY = date(2024, 1, 1)
FETCHED_AT = datetime(2025, 7, 1, 12)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def start_session(folder):
    """Start a Spark session in a time zone with DST to expose any time zone dependence."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "catalog"),
        "spark.driver.memory": "6g",
        # The jobs here are too short for the JVM's optimising compiler to pay off.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.ui.showConsoleProgress": "false",
        # ``count_shuffled_rows`` reads metrics for every stage of its jobs, so retain them all.
        "spark.ui.retainedStages": "100000",
    }
    session = build_session("candlemill-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def override_spark_conf(spark, settings):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def simulate_shuffle_loss(spark):
    """Unregister all shuffle output once per running stage that still has pending tasks."""
    cores = spark.sparkContext.defaultParallelism
    tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    affected_stage_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss():
        while not stop_event.wait(0.01):
            for stage in filter(
                None, map(tracker.getStageInfo, tracker.getActiveStageIds())
            ):
                is_mid_stage = 0 < stage.numCompletedTasks < stage.numTasks - cores
                if is_mid_stage and stage.stageId not in affected_stage_ids:
                    affected_stage_ids.add(stage.stageId)
                    spark_env.mapOutputTracker().removeOutputsOnExecutor(
                        spark_env.executorId()
                    )

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": str(3 * cores),
    }
    injector_thread = threading.Thread(target=inject_shuffle_loss)
    injector_thread.start()
    try:
        with override_spark_conf(spark, settings):
            yield affected_stage_ids
    finally:
        stop_event.set()
        injector_thread.join()


def get_sample_dir(scale):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def day(offset):
    return FIRST_DAY + timedelta(days=offset)


def make_arrow_table(table, rows):
    """Build an Arrow table from dict rows using the table's schema. Missing columns are null."""
    columns = {}
    for name, sql_type in table.columns.items():
        values = [row.get(name) for row in rows]
        if name.startswith("records_"):
            # Exports store the log tables' counters as 32-bit integers.
            columns[name] = pa.array(values, pa.int32())
        elif sql_type.startswith("decimal"):
            precision, scale = map(int, sql_type[8:-1].split(","))
            decimals = [
                None if value is None else Decimal(str(value)) for value in values
            ]
            columns[name] = pa.array(decimals, pa.decimal128(precision, scale))
        else:
            columns[name] = pa.array(values, _ARROW_TYPES[sql_type])
    return pa.table(columns)


def make_df(spark, table, rows):
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def export_parquet(folder, table, rows, name=None):
    """Write rows as a plain Parquet export of the table."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), f"{folder}/{name or table.name}.parquet"
    )


def make_stock(stock_id, symbol, **columns):
    return {"stock_id": stock_id, "symbol": symbol, "is_active": True, **columns}


def make_raw_bar(**columns):
    """Return a raw bar with valid defaults, overridden by ``columns``."""
    return {
        "stock_id": 1,
        "symbol": "ABC",
        "price_date": "2025-01-02",
        "open_price": 10,
        "high_price": 11,
        "low_price": 9,
        "close_price": 10.5,
        "volume": 1000,
        "extraction_timestamp": FETCHED_AT,
        **columns,
    }


def history(stock_id, closes, start=0):
    """Return daily price rows for consecutive days, with all OHLC prices set to each close."""
    return [
        {
            "price_id": stock_id * 100_000 + start + offset,
            "stock_id": stock_id,
            "price_date": day(start + offset),
            **dict.fromkeys(
                ("open_price", "high_price", "low_price", "close_price"), close
            ),
            "volume": 100,
        }
        for offset, close in enumerate(closes)
    ]


def count_shuffled_rows(spark, action):
    """Run an action and return the total number of shuffle records written by its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )


def collect_records(df):
    """Return a DataFrame's rows as dicts."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the sorted values of one column, or sorted tuples for multiple columns."""
    rows = _sort_rows([tuple(row) for row in df.select(*columns).collect()])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def run_sql(folder, query):
    """Run a DuckDB query against the Parquet exports in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual, expected, approx_columns=()):
    """Assert equal rows in any order: ``approx_columns`` within tolerance, the rest exactly."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    names = sorted(actual.column_names, key=lambda name: name in approx_columns)
    actual_rows, expected_rows = (
        _sort_rows(list(zip(*(table[name].to_pylist() for name in names))))
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row == expected_row:
            continue
        for name, a, b in zip(names, actual_row, expected_row):
            use_tolerance = name in approx_columns and None not in (a, b)
            matches = (
                math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
                if use_tolerance
                else a == b
            )
            assert (
                matches
            ), f"{name}: {dict(zip(names, actual_row))} != {dict(zip(names, expected_row))}"


def _sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
