"""Test indicators against closed-form values, reference implementations and each other."""

import math
import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from candlemill.operators import indicators, loading
from candlemill.operators.running import IndicatorPeriods, RunningState
from candlemill.operators.series import CLOSE_SERIES, SeriesSpec
from candlemill.tables import CLEAN_BARS, DAILY_PRICES, STOCKS
from tests.support import (
    assert_same_rows,
    override_spark_conf,
    day,
    make_df,
    history,
    collect_records,
    make_stock,
    values,
)

PRICE_PATTERNS = {
    "rising": lambda t: t,
    "falling": lambda t: 300 - t,
    "flat": lambda t: 50,
    "alternating": lambda t: 11 - t % 2,
}


@pytest.fixture(scope="module")
def shapes(spark):
    """Return indicator rows keyed by price pattern, then by 1-based bar number."""
    rows = []
    for stock_id, price_fn in enumerate(PRICE_PATTERNS.values()):
        rows += history(stock_id, [price_fn(t) for t in range(1, 251)])
    records = collect_records(
        indicators.with_indicators(make_df(spark, DAILY_PRICES, rows)).orderBy(
            "price_id"
        )
    )
    return {
        name: dict(enumerate(records[250 * stock_id : 250 * (stock_id + 1)], start=1))
        for stock_id, name in enumerate(PRICE_PATTERNS)
    }


@pytest.fixture(scope="module")
def walks(spark):
    rng = random.Random(1)
    rows = []
    for stock_id, length in enumerate([1, 14, 15, 33, 34, 230, 420]):
        rows += history(
            stock_id, [round(rng.uniform(20, 22), 2) for _ in range(length)]
        )
    rng.shuffle(rows)
    return CLOSE_SERIES.only(make_df(spark, DAILY_PRICES, rows))


def get_fields(row, *names):
    return tuple(row[name] for name in names)


def test_indicators_are_null_until_warmup_completes(shapes):
    first_valid_bar = {
        "sma_10": 10,
        "ema_12": 12,
        "rsi": 15,
        "rsi_signal": 15,
        "bb_position": 20,
    }
    first_valid_bar |= {
        "macd_line": 26,
        "macd_histogram": 34,
        "trend_signal": 50,
        "cross_signal": 200,
    }
    for name, start in first_valid_bar.items():
        non_null_bars = [
            t for t, row in shapes["rising"].items() if row[name] is not None
        ]
        assert non_null_bars == list(range(start, 251)), name


def test_indicators_for_rising_series(shapes):
    last_row = shapes["rising"][250]
    assert get_fields(last_row, "sma_10", "sma_200", "ema_12", "ema_26") == (
        245.5,
        150.5,
        244.5,
        237.5,
    )
    assert get_fields(
        last_row, "macd_line", "macd_histogram", "macd_signal_interpretation"
    ) == (7, 0, None)
    assert get_fields(last_row, "rsi", "trend_signal", "cross_signal") == (
        100,
        "BULLISH",
        "GOLDEN_CROSS",
    )
    bands = get_fields(
        shapes["rising"][20], "bb_middle", "bb_upper", "bb_lower", "bb_width"
    )
    assert bands == (10.5, 22.0326, -1.0326, 23.0651)


def test_indicators_for_falling_series(shapes):
    actual = get_fields(
        shapes["falling"][250], "macd_line", "rsi", "rsi_signal", "cross_signal"
    )
    assert actual == (-7, 0, "OVERSOLD", "DEATH_CROSS")


def test_indicators_for_flat_series(shapes):
    actual = get_fields(
        shapes["flat"][250],
        "trend_signal",
        "cross_signal",
        "rsi",
        "bb_width",
        "bb_position",
    )
    assert actual == ("NEUTRAL", None, 100, 0, "ABOVE_UPPER")


def test_indicators_for_alternating_series(shapes):
    rows = shapes["alternating"]
    assert (rows[15]["rsi"], rows[16]["rsi"]) == (50, 53.57)
    assert (rows[12]["ema_12"], rows[13]["ema_12"]) == (10.5, 10.4231)
    assert get_fields(rows[20], "bb_middle", "bb_upper", "bb_lower") == (
        10.5,
        11.5,
        9.5,
    )


def test_chained_operators_match_combined_pass_exactly(walks):
    chained_df = walks
    for indicator_fn in (
        indicators.sma,
        indicators.with_bollinger_bands,
        indicators.ema,
        indicators.macd,
        indicators.rsi,
    ):
        chained_df = chained_df.transform(indicator_fn)
    assert_same_rows(chained_df, indicators.with_indicators(walks))


def test_indicators_are_independent_of_arrow_batch_boundaries(spark, walks):
    expected = indicators.with_indicators(walks).toArrow()
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        assert_same_rows(indicators.with_indicators(walks.repartition(5)), expected)


def test_indicators_are_independent_of_future_bars_and_other_stocks(walks):
    subset_filter = (walks["stock_id"] == 6) & (walks["price_date"] < day(210))
    subset_df = indicators.with_indicators(walks.filter(subset_filter))
    expected_df = indicators.with_indicators(walks).join(
        subset_df, "price_id", "left_semi"
    )
    assert_same_rows(subset_df, expected_df)


def test_operators_support_custom_series_and_periods(spark):
    rows = [(site, hour, hour * 2) for site in ("north", None) for hour in range(1, 6)]
    readings_df = spark.createDataFrame(rows, "site string, hour int, level int")
    series = SeriesSpec(key="site", date="hour", value="level")
    smoothed_df = indicators.ema(readings_df, [3], series).transform(
        indicators.sma, [2], series
    )
    bands_df = indicators.with_bollinger_bands(smoothed_df, 2, 3.0, series).filter(
        "hour = 5"
    )
    assert values(bands_df, "site", "ema_3", "sma_2", "bb_upper") == [
        ("north", 8, 9, 12),
        (None, 8, 9, 12),
    ]


def test_rejects_period_below_one(walks):
    with pytest.raises(ValueError, match="at least one bar"):
        indicators.rsi(walks, 0)


def mean(numbers):
    total = 0.0
    for number in numbers:
        total += number
    return total / len(numbers)


def reference_smoothing(numbers, period, update_fn):
    if len(numbers) <= period:
        return mean(numbers) if len(numbers) == period else math.nan
    return update_fn(reference_smoothing(numbers[:-1], period, update_fn), numbers[-1])


def reference_latest_indicators(closes):
    """Compute the latest bar's indicators from the full history, without incremental state."""

    def round_4dp(number):
        return np.floor(number * 10000 + 0.5) / 10000

    def ema(numbers, period):
        return reference_smoothing(
            numbers, period, lambda acc, x: (x - acc) * (2 / (period + 1)) + acc
        )

    def wilder_average(numbers):
        return reference_smoothing(numbers, 3, lambda acc, x: (acc * 2 + x) / 3)

    prefixes = [closes[:end] for end in range(5, len(closes) + 1)]
    macd_values = [
        round_4dp(round_4dp(ema(prefix, 2)) - round_4dp(ema(prefix, 5)))
        for prefix in prefixes
    ]
    window = closes[-4:] if len(closes) >= 4 else [math.nan]
    return {
        "sma_4": mean(window),
        "ema_2": ema(closes, 2),
        "macd_line": macd_values[-1] if macd_values else math.nan,
        "macd_signal": ema(macd_values, 3),
        "mean_gain": wilder_average(
            [max(curr - prev, 0) for prev, curr in pairwise(closes)]
        ),
        "mean_loss": wilder_average(
            [max(prev - curr, 0) for prev, curr in pairwise(closes)]
        ),
        "band_mean": mean(window),
        "band_variance": mean(
            [(c - mean(window)) * (c - mean(window)) for c in window]
        ),
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(1, 10**9).map(lambda units: units / 1e4), max_size=9),
        max_size=6,
    )
)
def test_running_state_matches_reference_for_any_batch_split(batches):
    periods = IndicatorPeriods(sma=(4,), ema=(2,), macd=(2, 5, 3), rsi=3, bands=4)
    state, closes = RunningState(), []
    for batch in batches:
        result = state.advance(np.array(batch), periods)
        for index, close in enumerate(batch):
            closes.append(close)
            row = {name: column[index] for name, column in result.items()}
            assert row == pytest.approx(
                reference_latest_indicators(closes), rel=0, abs=0, nan_ok=True
            )
        assert len(state.tail) <= 4


@pytest.mark.parametrize(
    ("labels", "loaded", "rejected"),
    [(loading.LABELS, 10_175, 4_125), (loading.LEGACY_LABELS, 11_121, 4_279)],
)
def test_loaded_and_rejected_indicator_row_counts(spark, labels, loaded, rejected):
    bars = [bar for stock_id in range(11) for bar in history(stock_id, range(1, 101))]
    stocks_df = make_df(
        spark, STOCKS, [make_stock(stock_id, "A") for stock_id in range(11)]
    )
    wide_df = indicators.build_indicator_table(make_df(spark, CLEAN_BARS, bars))
    long_df = loading.indicator_rows(wide_df, stocks_df, labels)
    valid_df = long_df.filter("reason IS NULL")
    rejected_df = long_df.filter("reason IS NOT NULL")
    assert (len(set(values(valid_df, "indicator_id"))), rejected_df.count()) == (
        loaded,
        rejected,
    )


def test_partition_size_is_bounded_for_many_stocks_in_one_month(spark, monkeypatch):
    monkeypatch.setattr(loading, "BARS_PER_TASK", 500, raising=False)
    bars = [bar for stock_id in range(200) for bar in history(stock_id, range(1, 21))]
    wide_df = indicators.build_indicator_table(make_df(spark, CLEAN_BARS, bars))
    long_df = loading.indicator_rows(
        wide_df, make_df(spark, STOCKS, [make_stock(1, "A")])
    )
    partition_ids_df = long_df.selectExpr("spark_partition_id() AS task")
    partition_sizes = values(partition_ids_df.groupBy("task").count(), "count")
    assert sum(partition_sizes) == 13 * len(bars)
    assert max(partition_sizes) < 13 * 1000
