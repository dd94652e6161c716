"""Tests for shuffle volume during cleaning when the bars exceed the broadcast threshold."""

from datetime import timedelta

import pytest

from candlemill.plans.cleaning.jobs import preview_clean_bars
from candlemill.tables import OHLC, RAW_PRICES, STOCKS
from tests.support import (
    FETCHED_AT,
    override_spark_conf,
    day,
    export_parquet,
    make_raw_bar,
    count_shuffled_rows,
    values,
)


@pytest.fixture(autouse=True)
def only_lists_of_stocks_are_broadcast(spark):
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        yield


def make_fetched_bars(stock_id, days, fetches=1):
    """Return one bar per day and fetch, latest fetch first, with prices that differ by fetch."""
    return [
        make_raw_bar(stock_id=stock_id, price_date=day(day_offset).isoformat())
        | {"extraction_timestamp": FETCHED_AT + timedelta(minutes=fetch_index)}
        | dict.fromkeys(OHLC, 10 + day_offset + fetch_index)
        for fetch_index in reversed(range(fetches))
        for day_offset in range(days)
    ]


@pytest.mark.parametrize(("busy", "quiet"), [(1, None), (None, 1)])
def test_skewed_key_is_deduplicated_before_shuffle_keeping_earliest_fetch(
    spark, source, busy, quiet
):
    skewed_bars = 2 * make_fetched_bars(busy, days=10, fetches=600)
    restated_bars = (
        make_fetched_bars(quiet, days=3, fetches=2)
        + make_fetched_bars(quiet, days=10)[-1:]
    )
    export_parquet(source, RAW_PRICES, skewed_bars + restated_bars)

    clean_df = preview_clean_bars(spark, source)
    assert count_shuffled_rows(spark, clean_df.collect) < len(skewed_bars) / 100
    actual = values(clean_df, "stock_id", "price_date", "close_price")
    expected = {(busy, day(day_offset), 10 + day_offset) for day_offset in range(10)}
    expected |= {
        (quiet, day(day_offset), 10 + day_offset) for day_offset in (0, 1, 2, 9)
    }
    assert (len(actual), set(actual)) == (len(expected), expected)
