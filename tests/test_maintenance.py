"""Test table maintenance: request ordering, quarantining and idempotency."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from candlemill import tables
from candlemill.operators import indicators
from candlemill.operators.edits import apply_updates, assign_keys, with_defaults
from candlemill.operators.incremental import compute_incremental_indicators
from candlemill.operators.price_changes import apply_corrections
from candlemill.plans.context import DEFAULT_RUN_TIME
from candlemill.plans.indicators import jobs as indicator_jobs
from candlemill.plans.maintenance import jobs
from candlemill.sources.warehouse import Warehouse, read_table
from candlemill.tables import BAR_INDICATORS, DAILY_PRICES, OHLC, OHLCV, STOCKS
from tests.support import (
    FETCHED_AT,
    assert_same_rows,
    override_spark_conf,
    day,
    export_parquet,
    make_df,
    history,
    make_raw_bar,
    collect_records,
    make_stock,
    values,
)


def make_stock_change(change_id, change_type, symbol, hour=0, **fields):
    return {
        "change_id": change_id,
        "change_type": change_type,
        "symbol": symbol,
        "given_fields": list(fields),
        "changed_at": FETCHED_AT + timedelta(hours=hour),
        **fields,
    }


def make_correction(correction_id, stock_id=1, number=0, hour=0, **new_values):
    return {
        "correction_id": correction_id,
        "stock_id": stock_id,
        "price_date": day(number),
        "corrected_at": FETCHED_AT + timedelta(hours=hour),
        **new_values,
    }


def read_rejected_changes(spark, target):
    return values(
        read_table(spark, target, tables.REJECTED_STOCK_CHANGES), "change_id", "reason"
    )


def test_inserts_apply_defaults_and_assign_ids_in_request_order(spark, source, target):
    export_parquet(source, STOCKS, [make_stock(40, "OLD")])
    requests = [
        make_stock_change(1, "INSERT", "B", hour=2, currency=None),
        make_stock_change(2, "INSERT", "A", hour=1),
        make_stock_change(3, "INSERT", "B", hour=0, currency="EURO"),
        make_stock_change(4, "INSERT", "A", hour=1),
        make_stock_change(5, "INSERT", "OLD"),
        make_stock_change(6, "INSERT", None),
    ]
    export_parquet(source, tables.STOCK_CHANGES, requests)
    stocks_df = jobs.insert_stocks(spark, source, target).select(
        "symbol", "stock_id", "currency"
    )

    assert list(map(tuple, stocks_df.collect())) == [
        ("A", 41, "USD"),
        ("B", 42, None),
        ("OLD", 40, None),
    ]
    assert read_rejected_changes(spark, target) == [
        (3, "TOO_LONG currency"),
        (4, "REPEATED symbol"),
        (5, "ALREADY_STORED symbol"),
        (6, "NOT_NULL symbol"),
    ]
    assert jobs.insert_stocks(spark, source, target).count() == 3


def test_in_place_updates_set_only_specified_fields(spark, source):
    export_parquet(
        source,
        STOCKS,
        [make_stock(n, symbol, sector="Old") for n, symbol in enumerate("ABC")],
    )
    requests = [
        make_stock_change(1, "UPDATE", "A", hour=2, sector=None),
        make_stock_change(2, "UPDATE", "A", hour=1, sector="New", currency="EUR"),
        make_stock_change(3, "UPDATE", "B"),
        make_stock_change(4, "UPDATE", "C", sector="New", currency="EURO"),
        make_stock_change(5, "UPDATE", "c"),
    ]
    export_parquet(source, tables.STOCK_CHANGES, requests)
    jobs.update_stocks(spark, source, source)

    updated_df = read_table(spark, source, STOCKS)
    assert values(updated_df, "symbol", "sector", "currency", "updated_at") == [
        ("A", None, "EUR", DEFAULT_RUN_TIME),
        ("B", "Old", None, DEFAULT_RUN_TIME),
        ("C", "Old", None, None),
    ]
    assert read_rejected_changes(spark, source) == [
        (4, "TOO_LONG currency"),
        (5, "UNKNOWN symbol"),
    ]


def test_deleted_stock_id_is_not_reused(spark, source):
    export_parquet(source, STOCKS, [make_stock(1, "A"), make_stock(2, "B")])
    for table in tables.STOCK_FACT_TABLES:
        export_parquet(source, table, [])
    export_parquet(
        source,
        tables.STOCK_CHANGES,
        [make_stock_change(1, "DELETE", "B"), make_stock_change(2, "INSERT", "C")],
    )
    jobs.delete_stocks_cascade(spark, source, source)
    stocks_df = jobs.insert_stocks(spark, source, source)
    assert values(stocks_df, "stock_id", "symbol") == [(1, "A"), (3, "C")]


def test_change_feed_is_replayed_exactly_once_in_timestamp_order(spark, source, target):
    export_parquet(
        source,
        STOCKS,
        [make_stock(1, "A", sector="Old"), make_stock(2, "B", sector="Old")],
    )
    export_parquet(
        source, DAILY_PRICES, history(1, [5, 6]) + history(2, [5]) + history(9, [5])
    )
    export_parquet(source, tables.TECHNICAL_INDICATORS, [])
    export_parquet(source, tables.MARKET_OVERVIEW, [])
    change_feed = [
        make_stock_change(1, "INSERT", "B", hour=3),
        make_stock_change(2, "DELETE", "B", hour=1),
        make_stock_change(3, "UPDATE", "B", hour=0, industry="Lost"),
        make_stock_change(4, "UPDATE", "B", hour=2, sector="Nobody's"),
        make_stock_change(5, "UPDATE", "B", hour=4, currency="EUR"),
        make_stock_change(6, "INSERT", "A"),
        make_stock_change(7, "delete", "A"),
        make_stock_change(8, "DELETE", None),
        *(
            make_stock_change(n, ("INSERT", "DELETE")[n % 2], "HOT")
            for n in range(10, 3010)
        ),
    ]
    export_parquet(source, tables.STOCK_CHANGES, change_feed)
    columns = (
        "stock_id",
        "symbol",
        "sector",
        "industry",
        "currency",
        "is_new",
        "price_rows",
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert values(jobs.replay_stock_changes(spark, source, target), *columns) == [
            (1, "A", "Old", None, None, False, 2),
            (10, "B", None, None, "EUR", True, 0),
        ]
    assert values(read_table(spark, target, DAILY_PRICES), "stock_id") == [1, 1, 9]

    new_changes = [
        make_stock_change(4000, "DELETE", "B", hour=5),
        make_stock_change(4001, "INSERT", "C", hour=5),
    ]
    for received_changes in (new_changes[:1], new_changes):
        export_parquet(source, tables.STOCK_CHANGES, change_feed + received_changes)
        stocks_df = jobs.replay_stock_changes(spark, source, target)
    assert values(stocks_df, "stock_id", "symbol") == [(1, "A"), (11, "C")]
    assert read_rejected_changes(spark, target) == [
        (4, "UNKNOWN symbol"),
        (6, "ALREADY_STORED symbol"),
        (7, "UNKNOWN change_type"),
        (8, "UNKNOWN symbol"),
    ]


def test_corrections_are_idempotent_and_rewrite_only_affected_partition(spark, source):
    with Warehouse(spark, source).release() as release:
        january, *other_months = release.replace(
            DAILY_PRICES, make_df(spark, DAILY_PRICES, history(1, [10] * 70))
        ).entries
    corrections = [
        make_correction(1, close_price=15),
        make_correction(2, high_price=20),
    ]
    export_parquet(source, tables.PRICE_CORRECTIONS, corrections)
    for _ in range(2):
        corrected_df = jobs.apply_price_corrections(spark, source, source).filter(
            "high_price = 20"
        )
        assert values(corrected_df, "price_date", "close_price") == [(day(0), 10)]
    assert values(
        read_table(spark, source, tables.REJECTED_CORRECTIONS), "correction_id"
    ) == [1]
    partition_paths = "\n".join(Warehouse(spark, source).folders("daily_prices"))
    assert (
        january not in partition_paths
        and len(other_months) == 2
        and all(month in partition_paths for month in other_months)
    )


def test_overflowing_return_is_quarantined_without_truncation(spark, source, target):
    export_parquet(source, DAILY_PRICES, history(1, [10, 2000, 3000]))
    for _ in range(2):
        refreshed_df = jobs.refresh_price_fields(spark, source, target)
        assert values(refreshed_df, "close_price", "daily_return") == [
            (10, 0),
            (2000, None),
            (3000, 50),
        ]
        rejected_df = read_table(spark, target, tables.REJECTED_PRICE_FIELDS)
        assert values(rejected_df, "price_date", "rejected_value", "reason") == [
            (day(1), 19_900, "TOO_WIDE daily_return")
        ]


def test_defaults_fill_missing_columns_and_preserve_explicit_nulls(spark):
    partial_df = spark.createDataFrame(
        [("smoke", None)], "job_name string, records_read int"
    )
    existing_df = make_df(spark, tables.RUN_LOG, [{"execution_id": 8}])
    keyed_df = assign_keys(partial_df, existing_df, "execution_id", order=["job_name"])
    (row,) = collect_records(with_defaults(keyed_df, tables.RUN_LOG, FETCHED_AT))
    expected = {
        "execution_id": 9,
        "records_read": None,
        "records_updated": 0,
        "created_at": FETCHED_AT,
    }
    assert expected.items() <= row.items()


def test_any_table_can_be_updated_by_key(spark):
    overview_df = make_df(
        spark,
        tables.MARKET_OVERVIEW,
        [{"overview_id": n, "market_cap": 5} for n in (1, 2, 3)],
    )
    changes_df = spark.createDataFrame(
        [(1, 2, None), (1, 1, 9), (2, 1, 5)],
        "overview_id bigint, turn int, market_cap bigint",
    )
    updated_df = apply_updates(
        overview_df, changes_df, ["overview_id"], ["market_cap"], ["turn"], FETCHED_AT
    )
    assert values(updated_df, "overview_id", "market_cap", "updated_at") == [
        (1, None, FETCHED_AT),
        (2, 5, FETCHED_AT),
        (3, 5, None),
    ]


def test_cascade_delete_is_idempotent(spark, sample, target):
    first_run_df = jobs.delete_stocks_cascade(spark, sample, target)
    assert not first_run_df.filter("rows_after = 0").isEmpty()
    assert_same_rows(
        jobs.delete_stocks_cascade(spark, sample, target),
        first_run_df.filter("rows_after > 0"),
    )


def test_cascade_delete_is_atomic_across_tables(spark, source):
    export_parquet(source, STOCKS, [make_stock(1, "A")])
    export_parquet(source, DAILY_PRICES, history(1, [5]))
    export_parquet(source, tables.TECHNICAL_INDICATORS, [])
    export_parquet(source, tables.STOCK_CHANGES, [make_stock_change(1, "DELETE", "A")])
    # Write a corrupt file so the delete fails on this table.
    Path(source, "market_overview.parquet").write_text("no Parquet at all")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        jobs.delete_stocks_cascade(spark, source, source)
    assert [
        read_table(spark, source, table).count() for table in (STOCKS, DAILY_PRICES)
    ] == [1, 1]


def test_upsert_preserves_ids_and_is_idempotent(spark, small_sample, target):
    first_run_df = jobs.upsert_daily_prices(spark, small_sample, target)
    key_columns = ("price_id", *tables.BAR_KEY)
    existing_df = read_table(spark, small_sample, DAILY_PRICES)
    assert values(first_run_df.filter("outcome <> 'INSERTED'"), *key_columns) == values(
        existing_df, *key_columns
    )
    assert (
        len(set(values(first_run_df, "price_id")))
        == first_run_df.count()
        > existing_df.count()
    )
    reasons = values(
        read_table(spark, target, tables.REJECTED_BARS), "validation_message"
    )
    assert {"Unknown stock; ", "Invalid volume; "} <= set(reasons)

    next_run_time = DEFAULT_RUN_TIME + timedelta(days=1)
    second_run_df = jobs.upsert_daily_prices(
        spark, small_sample, target, run_time=next_run_time
    )
    assert set(values(second_run_df, "outcome")) == {"UNCHANGED"}
    assert_same_rows(second_run_df.drop("outcome"), first_run_df.drop("outcome"))


def apply_corrections_sequentially(bars, corrections):
    bars_by_stock = {
        bar["stock_id"]: {name: bar[name] for name in OHLCV} for bar in bars
    }
    rejected_ids = []
    for correction in sorted(
        corrections, key=lambda row: (row["corrected_at"], row["correction_id"])
    ):
        updates = {name: correction[name] for name in OHLCV if name in correction}
        candidate = bars_by_stock.get(correction["stock_id"], {}) | updates
        prices = [candidate.get(name, 0) for name in OHLC]
        has_valid_prices = 0 < min(prices) == prices[2] and max(prices) == prices[1]
        if (
            correction["stock_id"] in bars_by_stock
            and has_valid_prices
            and candidate["volume"] >= 0
        ):
            bars_by_stock[correction["stock_id"]] = candidate
        else:
            rejected_ids.append(correction["correction_id"])
    return [
        (stock_id, *bar.values()) for stock_id, bar in bars_by_stock.items()
    ], sorted(rejected_ids)


@pytest.mark.parametrize("chunk_size", [1000, 25])
def test_corrections_match_sequential_replay_for_any_chunk_size(spark, chunk_size):
    rng = random.Random(3)
    bars = history(1, [5]) + history(2, [5])
    corrections = [
        make_correction(
            correction_id,
            stock_id=rng.choice([1] * 6 + [2, 3]),
            hour=rng.randrange(20),
            **{
                name: rng.randrange(-1, 10)
                for name in rng.sample(OHLCV, rng.randrange(4))
            },
        )
        for correction_id in range(400)
    ]
    corrected_df, rejected_df = apply_corrections(
        make_df(spark, DAILY_PRICES, bars),
        make_df(spark, tables.PRICE_CORRECTIONS, corrections + corrections[:50]),
        DEFAULT_RUN_TIME,
        chunk_size,
    )
    expected_bars, expected_rejected_ids = apply_corrections_sequentially(
        bars, corrections
    )
    assert values(corrected_df, "stock_id", *OHLCV) == expected_bars
    assert values(rejected_df, "correction_id") == expected_rejected_ids
    assert sum(values(corrected_df, "corrections_applied")) == 400 - len(
        expected_rejected_ids
    )


def test_dependent_corrections_converge_across_chunks(spark):
    dependent_corrections = [
        make_correction(n, **{("high_price", "close_price")[n % 2]: 6 + n // 2})
        for n in range(6)
    ]
    corrected_df, rejected_df = apply_corrections(
        make_df(spark, DAILY_PRICES, history(1, [5])),
        make_df(
            spark,
            tables.PRICE_CORRECTIONS,
            [*dependent_corrections, make_correction(6, high_price=7)],
        ),
        DEFAULT_RUN_TIME,
        chunk_size=1,
    )
    assert values(corrected_df, "high_price", "close_price", "corrections_applied") == [
        (8, 8, 6)
    ]
    assert values(rejected_df, "correction_id", "reason") == [(6, "BREAKS_PRICE_RULES")]


def test_archive_is_partitioned_by_year_and_sorted_within_files(
    spark, small_sample, target
):
    jobs.archive_sorted_prices(spark, small_sample, target)
    years = values(
        jobs.archive_sorted_prices(spark, small_sample, target), "price_year"
    )
    warehouse = Warehouse(spark, target)
    folders = [
        Path(name.removeprefix("file:")) for name in warehouse.folders("price_archive")
    ]

    assert [folder.name for folder in folders] == [f"year={year}" for year in years]
    for path in (path for folder in folders for path in folder.glob("*.parquet")):
        columns = pq.ParquetFile(path).read().to_pydict()
        keys = list(zip(columns["stock_id"], columns["price_date"]))
        assert keys == sorted(keys)
    assert_same_rows(
        warehouse.read(tables.PRICE_ARCHIVE),
        read_table(spark, small_sample, DAILY_PRICES),
    )


CLOSES = [round(30 + (number * 37 % 11) / 7, 2) for number in range(70)]


def recompute_all_indicators(spark, bars):
    indicators_df = indicators.with_indicators(make_df(spark, DAILY_PRICES, bars))
    return indicators_df.select(*BAR_INDICATORS.columns)


def test_incremental_runs_append_only_new_dates(spark, source, target):
    bars = history(1, CLOSES)
    export_parquet(source, DAILY_PRICES, bars[:50])
    appended_counts = []
    for end in (60, 70, 70):
        export_parquet(source, tables.RAW_PRICES, to_raw_bars(bars[40:end]))
        appended_counts.append(
            indicator_jobs.append_new_indicators(spark, source, target).count()
        )

    assert appended_counts == [10, 10, 0]
    expected_df = recompute_all_indicators(spark, bars).filter(
        f"price_date >= '{day(50)}'"
    )
    assert_same_rows(read_table(spark, target, BAR_INDICATORS), expected_df)


def test_incremental_batches_match_full_recomputation(spark, source, target):
    bars = history(1, CLOSES)
    export_parquet(source, DAILY_PRICES, bars[:40])
    for start in (40, 50, 60):
        export_parquet(source, tables.RAW_PRICES, to_raw_bars(bars[start : start + 10]))
        indicator_jobs.append_new_indicators(spark, source, target)
    expected_df = recompute_all_indicators(spark, bars).filter(
        f"price_date >= '{day(40)}'"
    )
    assert_same_rows(read_table(spark, target, BAR_INDICATORS), expected_df)


def test_late_arriving_bar_is_deferred_until_repair(spark, source, target):
    bars = history(1, CLOSES)
    export_parquet(source, DAILY_PRICES, bars[:40])
    export_parquet(source, tables.PRICE_CORRECTIONS, [])
    for batch in (bars[40:45] + bars[46:60], bars[45:46], None, bars[60:]):
        if batch:
            export_parquet(source, tables.RAW_PRICES, to_raw_bars(batch))
            indicator_jobs.append_new_indicators(spark, source, target)
        else:
            assert indicator_jobs.repair_indicators(spark, source, target).count() == 15
    expected_df = recompute_all_indicators(spark, bars).filter(
        f"price_date >= '{day(40)}'"
    )
    assert_same_rows(read_table(spark, target, BAR_INDICATORS), expected_df)


def to_raw_bars(bars):
    return [
        make_raw_bar(**bar | {"price_date": str(bar["price_date"])}) for bar in bars
    ]


def test_saved_state_is_reused_only_if_it_matches_stored_history(spark, source, target):
    unchanged = history(1, CLOSES)
    restated = history(2, CLOSES)
    new_stock = history(3, CLOSES[:40])
    export_parquet(source, DAILY_PRICES, unchanged[:50] + restated[:50])
    export_parquet(
        source,
        tables.RAW_PRICES,
        to_raw_bars(unchanged[:60] + restated[:60] + new_stock[:5]),
    )
    indicator_jobs.append_new_indicators(spark, source, target)

    restated[55]["close_price"] = 99
    export_parquet(source, DAILY_PRICES, unchanged[:60] + restated[:60] + new_stock[:5])
    new_bars = unchanged[60:] + restated[60:] + new_stock[5:]
    export_parquet(source, tables.RAW_PRICES, to_raw_bars(unchanged[:60] + new_bars))
    states_df = read_table(spark, target, tables.INDICATOR_STATES)
    appended_df = indicator_jobs.append_new_indicators(spark, source, target)

    incoming_df = make_df(spark, DAILY_PRICES, new_bars).drop("price_id")
    recomputed_df = recompute_all_indicators(spark, unchanged + restated + new_stock)
    expected_df = recomputed_df.join(incoming_df, list(tables.BAR_KEY), "left_semi")
    assert_same_rows(appended_df, expected_df.select(appended_df.columns))

    # Corrupt the saved states to detect which ones are reused.
    corrupted_states_df = states_df.withColumn(
        "state", F.regexp_replace("state", r"\[.*\]", "[1.0]")
    )
    result_df, _ = compute_incremental_indicators(
        read_table(spark, source, DAILY_PRICES), incoming_df, corrupted_states_df
    )
    assert set(values(result_df.exceptAll(expected_df), "stock_id")) == {1, 3}


@pytest.mark.parametrize("corrected_in", [None, "source", "target"])
def test_repair_matches_full_recomputation(spark, source, target, corrected_in):
    bars = history(1, CLOSES) + history(2, CLOSES)
    with Warehouse(spark, target).release() as release:
        release.replace(BAR_INDICATORS, recompute_all_indicators(spark, bars))
    export_parquet(source, DAILY_PRICES, bars)
    corrections = [
        make_correction(1, number=60, **dict.fromkeys(OHLC, 40)),
        make_correction(2, stock_id=2, **dict.fromkeys(OHLC, 40)),
        make_correction(3, stock_id=2, **dict.fromkeys(OHLC, CLOSES[0])),
    ]
    export_parquet(source, tables.PRICE_CORRECTIONS, corrections)
    if corrected_in:
        jobs.apply_price_corrections(
            spark, source, source if corrected_in == "source" else target
        )

    repaired_df = indicator_jobs.repair_indicators(spark, source, target)
    assert values(repaired_df, "stock_id", "first_changed_date") == [(1, day(60))] * 10
    bars[60]["close_price"] = 40
    assert_same_rows(
        read_table(spark, target, BAR_INDICATORS), recompute_all_indicators(spark, bars)
    )
