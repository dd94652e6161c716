"""Tests for warehouse releases: atomicity, monthly partition merges and file isolation."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from candlemill.plans.context import open_seeded_target
from candlemill.plans.maintenance.jobs import compact_tables
from candlemill.plans.monitoring.jobs import get_latest_runs
from candlemill.session import (
    run_concurrently,
    intermediates,
    materialize,
    get_shared_dir,
)
from candlemill.sources.warehouse import ConcurrentWriteError, Warehouse, read_table
from candlemill.tables import (
    BAR_KEY,
    DAILY_PRICES,
    EXTRACTED_BARS,
    LATE_BARS,
    RAW_PRICES,
    RUN_LOG,
    STOCKS,
)
from tests.support import (
    override_spark_conf,
    export_parquet,
    make_df,
    history,
    make_raw_bar,
    make_stock,
    values,
)


def make_bars_df(spark, closes_by_year):
    rows = [
        {"stock_id": 1, "price_date": date(year, 6, 1), "close_price": close}
        for year, close in closes_by_year.items()
    ]
    return make_df(spark, DAILY_PRICES, rows)


def test_missing_table_raises_unless_using_read_or_empty(spark, target):
    warehouse = Warehouse(spark, target)
    assert warehouse.read_or_empty(STOCKS).dtypes == list(STOCKS.columns.items())
    with pytest.raises(FileNotFoundError, match="stocks"):
        warehouse.read(STOCKS)


def test_failed_release_leaves_all_tables_unchanged(spark, target):
    export_parquet(target, STOCKS, [make_stock(1, "OLD")])
    export_parquet(target, DAILY_PRICES, history(1, [5]))
    failing_df = make_bars_df(spark, {2024: 6}).withColumn(
        "volume", F.raise_error("disk full").cast("bigint")
    )
    with pytest.raises(Exception, match="disk full"), Warehouse(
        spark, target
    ).release() as release:
        release.replace(STOCKS, make_df(spark, STOCKS, [make_stock(1, "NEW")]))
        release.replace(DAILY_PRICES, failing_df)

    assert values(read_table(spark, target, STOCKS), "symbol") == ["OLD"]
    assert values(read_table(spark, target, DAILY_PRICES), "close_price") == [5]


def test_replacing_table_from_itself_preserves_snapshot_isolation(spark, target):
    export_parquet(target, STOCKS, [make_stock(1, "a")])
    warehouse = Warehouse(spark, target)
    before_df = warehouse.read(STOCKS)
    with warehouse.release() as release:
        release.replace(STOCKS, before_df.withColumn("symbol", F.lit("b")))
    assert (values(before_df, "symbol"), values(warehouse.read(STOCKS), "symbol")) == (
        ["a"],
        ["b"],
    )


def test_merge_rewrites_only_affected_partitions(spark, target):
    warehouse = Warehouse(spark, target)
    with warehouse.release() as release:
        release.replace(DAILY_PRICES, make_bars_df(spark, {2023: 1, 2024: 2}))
    unchanged_folder, superseded_folder = warehouse.folders("daily_prices")
    with warehouse.release() as release:
        release.merge(DAILY_PRICES, make_bars_df(spark, {2024: 20, 2025: 30}), BAR_KEY)

    assert values(warehouse.read(DAILY_PRICES), "close_price") == [1, 20, 30]
    pruned_df = warehouse.read_around(DAILY_PRICES, make_bars_df(spark, {2025: 0}))
    assert values(pruned_df, "close_price") == [30]
    assert values(
        warehouse.read(DAILY_PRICES, since=date(2024, 6, 9)), "close_price"
    ) == [20, 30]
    assert unchanged_folder in warehouse.folders("daily_prices")
    assert superseded_folder in warehouse.unused_folders()
    assert not set(warehouse.unused_folders()) & set(warehouse.folders("daily_prices"))
    assert Path(superseded_folder.removeprefix("file:")).exists()


def test_merge_does_not_rewrite_large_partition_with_only_inserts(spark, target):
    warehouse = Warehouse(spark, target)
    with warehouse.release() as release:
        release.replace(DAILY_PRICES, make_bars_df(spark, {2023: 1, 2024: 2}))
    insert_only_folder, updated_folder = warehouse.folders("daily_prices")
    changes_df = (
        make_bars_df(spark, {2023: 10})
        .withColumn("stock_id", F.lit(2))
        .union(make_bars_df(spark, {2024: 20}))
    )
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with override_spark_conf(spark, no_broadcast_conf), warehouse.release() as release:
        release.merge(DAILY_PRICES, changes_df, BAR_KEY)

    assert values(warehouse.read(DAILY_PRICES), "close_price") == [1, 10, 20]
    assert {insert_only_folder, updated_folder} & set(
        warehouse.folders("daily_prices")
    ) == {insert_only_folder}


def test_compaction_combines_appended_folders(spark, target):
    warehouse = Warehouse(spark, target)
    with warehouse.release() as release:
        for close in (1, 2, 3):
            release.append(DAILY_PRICES, make_bars_df(spark, {2024: close}))
        release.compact(DAILY_PRICES)
    assert len(warehouse.read(DAILY_PRICES).inputFiles()) == 1
    assert values(warehouse.read(DAILY_PRICES), "close_price") == [1, 2, 3]


def test_compaction_keeps_raw_rows_from_each_source_exactly_once(spark, target):
    with Warehouse(spark, target).release() as release:
        for volume in range(6):
            table = (RAW_PRICES, EXTRACTED_BARS)[volume % 2]
            release.append(table, make_df(spark, table, [make_raw_bar(volume=volume)]))
        release.include(RAW_PRICES, EXTRACTED_BARS)
    report_df = compact_tables(spark, target, most_folders=2)
    assert values(report_df, *report_df.columns) == [
        ("extracted_bars", 3, 1),
        ("raw_prices", 6, 2),
    ]
    assert values(read_table(spark, target, RAW_PRICES), "volume") == list(range(6))


def test_unused_folders_exclude_parents_of_active_folders(spark, target):
    warehouse = Warehouse(spark, target)
    with warehouse.release() as release:
        bars_df = make_bars_df(spark, {2022: 1, 2023: 2, 2024: 3})
        release.split(bars_df, F.col("close_price") == 3, DAILY_PRICES, LATE_BARS)
    assert warehouse.unused_folders() == []
    superseded_folder = warehouse.folders("daily_prices")[0]
    with warehouse.release() as release:
        release.merge(DAILY_PRICES, make_bars_df(spark, {2022: 10}), BAR_KEY)
    active_folders = warehouse.folders("daily_prices") + warehouse.folders("late_bars")
    assert superseded_folder in warehouse.unused_folders()
    assert not any(
        path.startswith(tuple(warehouse.unused_folders())) for path in active_folders
    )


def test_seeded_target_does_not_reference_source_folders(spark, source, target):
    with Warehouse(spark, source).release() as release:
        release.replace(DAILY_PRICES, make_bars_df(spark, {2024: 1}))
    seeded_df = open_seeded_target(spark, source, target, DAILY_PRICES).read(
        DAILY_PRICES
    )
    assert values(seeded_df, "close_price") == [1]
    assert all(target in path for path in seeded_df.inputFiles())


def test_releases_continue_from_top_level_manifest_past_number_1000(spark, target):
    initial_manifest = '{"number": 998, "tables": {}, "marks": {"count": 0}}'
    Warehouse(spark, target).root.write_text(
        "_releases/0000000998.json", initial_manifest
    )
    for _ in range(3):
        with Warehouse(spark, target).release() as release:
            release.marks["count"] = release.warehouse.mark("count") + 1
    assert Warehouse(spark, target).mark("count") == 3


def test_concurrent_writes_conflict_only_on_same_table(spark, target):
    first_writer, second_writer, third_writer = (
        Warehouse(spark, target) for _ in range(3)
    )
    with first_writer.release() as release:
        release.append(STOCKS, make_df(spark, STOCKS, [make_stock(1, "A")]))
    with second_writer.release() as release:
        release.append(DAILY_PRICES, make_bars_df(spark, {2024: 1}))
    with pytest.raises(ConcurrentWriteError), third_writer.release() as release:
        release.replace(STOCKS, make_df(spark, STOCKS, [make_stock(2, "B")]))
    assert values(read_table(spark, target, STOCKS), "symbol") == ["A"]


def test_bigint_counters_can_be_appended_to_exported_log(spark, target):
    export_parquet(target, RUN_LOG, [{"records_read": 7}])
    warehouse = Warehouse(spark, target)
    with warehouse.release() as release:
        release.append(
            RUN_LOG, warehouse.read(RUN_LOG).withColumn("records_read", F.lit(2**40))
        )
    assert values(warehouse.read(RUN_LOG), "records_read") == [7, 2**40]


def test_latest_runs_schema_matches_for_exported_and_released_logs(spark, target):
    export_parquet(target, RUN_LOG, [{"records_updated": 7}])
    exported_df = get_latest_runs(spark, target)
    warehouse = Warehouse(spark, target)
    with warehouse.release() as release:
        release.replace(
            RUN_LOG, warehouse.read(RUN_LOG).withColumn("records_updated", F.lit(2**40))
        )
    assert get_latest_runs(spark, target).dtypes == exported_df.dtypes
    assert values(
        get_latest_runs(spark, target, wide_counters=True), "records_updated"
    ) == [2**40]
    with pytest.raises(Exception, match="wide_counters"):
        get_latest_runs(spark, target).collect()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_intermediates_context_cleans_up_only_its_own_files(spark):
    before_df = materialize(spark.range(3), "numbers")
    with intermediates(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda: materialize(before_df, "numbers").inputFiles()
        )
    after_df = materialize(before_df, "numbers")
    assert scoped_files and not any(
        Path(path.removeprefix("file:")).exists() for path in scoped_files
    )
    assert before_df.count() == after_df.count() == 3


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
