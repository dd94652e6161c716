"""Technical indicators over any keyed time series, by default each stock's closing prices.

Every operator adds columns, costs one shuffle, and returns nulls during its warm-up period.
``sma`` and ``with_bollinger_bands`` use window functions. The recursive indicators stream sorted
rows through Python in Arrow batches, so a task never has to hold a whole series in memory. Select
only the columns you need first, because every column is serialised to the Python worker.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from candlemill.functions import signals
from candlemill.functions.returns import as_double
from candlemill.functions.rounding import round_ties_up
from candlemill.operators.running import IndicatorPeriods, RunningState
from candlemill.operators.series import CLOSE_SERIES, SeriesSpec
from candlemill.tables import WIDE_INDICATORS

STANDARD_PERIODS = IndicatorPeriods(
    sma=(10, 20, 50, 200), ema=(12, 26), macd=(12, 26, 9), rsi=14, bands=20
)
BAND_DEVIATIONS = 2.0
# Below this many series, one array operation per step is slower than scalar arithmetic.
_MIN_VECTORISED_SERIES = 10


def sma(
    bars: DataFrame,
    periods: Sequence[int] = STANDARD_PERIODS.sma,
    series: SeriesSpec = CLOSE_SERIES,
) -> DataFrame:
    """Add the simple moving averages ``sma_<period>``.

    Also adds ``trend_signal`` given periods 10 and 50, and ``cross_signal`` given 50 and 200.
    """
    indicator_periods = IndicatorPeriods(sma=tuple(periods))
    window = series.history(bars)
    row_number = F.row_number().over(window)
    means = {
        f"sma_{n}": F.when(
            row_number >= n, F.sum("_value").over(window.rowsBetween(1 - n, 0)) / n
        )
        for n in periods
    }
    unrounded = bars.withColumn("_value", as_double(series.value)).withColumns(means)
    return finalise_indicators(unrounded.drop("_value"), indicator_periods, series)


def with_bollinger_bands(
    bars: DataFrame,
    period: int = STANDARD_PERIODS.bands,
    deviations: float = BAND_DEVIATIONS,
    series: SeriesSpec = CLOSE_SERIES,
) -> DataFrame:
    """Add Bollinger Bands at ``deviations`` population standard deviations from a moving average.

    The columns are ``bb_middle``, ``bb_upper``, ``bb_lower``, ``bb_width`` and ``bb_position``.
    """
    indicator_periods = IndicatorPeriods(bands=period)
    window = series.history(bars)
    # Expand the window into lag columns so the mean and variance passes both use codegen.
    # ``stddev_pop`` is single-pass and differs in the last bit, which would change rounding ties.
    lags = range(period - 1, -1, -1)
    lag_columns = {f"_ago_{lag}": F.lag("_value", lag).over(window) for lag in lags}
    squared_diffs = [
        f"({name} - band_mean) * ({name} - band_mean)" for name in lag_columns
    ]
    unrounded = (
        bars.withColumn("_value", as_double(series.value))
        .withColumns(lag_columns)
        .withColumn("band_mean", F.expr(" + ".join(lag_columns)) / period)
        .withColumn("band_variance", F.expr(" + ".join(squared_diffs)) / period)
    )
    return finalise_indicators(
        unrounded.drop("_value", *lag_columns), indicator_periods, series, deviations
    )


def ema(
    bars: DataFrame,
    periods: Sequence[int] = STANDARD_PERIODS.ema,
    series: SeriesSpec = CLOSE_SERIES,
) -> DataFrame:
    """Add the exponential moving averages ``ema_<period>``, each seeded with a simple average."""
    return with_indicators(bars, IndicatorPeriods(ema=tuple(periods)), series)


def macd(
    bars: DataFrame,
    fast: int = 12,
    slow: int = 26,
    signal: int = 9,
    series: SeriesSpec = CLOSE_SERIES,
) -> DataFrame:
    """Add ``macd_line``, ``macd_signal``, ``macd_histogram`` and their interpretation."""
    return with_indicators(bars, IndicatorPeriods(macd=(fast, slow, signal)), series)


def rsi(
    bars: DataFrame,
    period: int = STANDARD_PERIODS.rsi,
    series: SeriesSpec = CLOSE_SERIES,
) -> DataFrame:
    """Add the relative strength index with Wilder's smoothing, and ``rsi_signal``."""
    return with_indicators(bars, IndicatorPeriods(rsi=period), series)


def with_indicators(
    bars: DataFrame,
    periods: IndicatorPeriods = STANDARD_PERIODS,
    series: SeriesSpec = CLOSE_SERIES,
    resumable: bool = False,
) -> DataFrame:
    """Add several indicators and their signals in one pass; by default all nineteen columns.

    Args:
        resumable: If true, each series resumes from the state on its first row, if any, and saves
            its final state on its last row. ``bars`` must have ``state`` (JSON) and ``is_last``.
    """
    compute_batches = partial(
        _compute_sorted_batches, key=series.key, periods=periods, resumable=resumable
    )
    schema = StructType(
        [
            *bars.schema.fields,
            *(StructField(name, DoubleType()) for name in periods.outputs),
        ]
    )
    unrounded = (
        bars.repartition(series.key)
        .sortWithinPartitions(series.key, *series.order(bars))
        .withColumn("_value", as_double(series.value))
        .mapInArrow(compute_batches, schema)
    )
    return finalise_indicators(unrounded, periods, series)


def build_indicator_table(clean: DataFrame) -> DataFrame:
    """Build the 31-column wide table of prices, indicators and signals from cleaned bars."""
    return with_indicators(clean).select(*WIDE_INDICATORS.columns)


def finalise_indicators(
    unrounded: DataFrame,
    periods: IndicatorPeriods,
    series: SeriesSpec = CLOSE_SERIES,
    deviations: float = BAND_DEVIATIONS,
) -> DataFrame:
    """Derive rounded indicators and their signals from the ``periods.outputs`` columns."""
    averages = [name for name in periods.outputs if name.startswith(("sma_", "ema_"))]
    value_columns = {name: round_ties_up(F.col(name)) for name in averages}
    signal_columns: dict[str, Column] = {}

    if {10, 50} <= set(periods.sma):
        signal_columns["trend_signal"] = signals.trend_signal(
            F.col("sma_10"), F.col("sma_50")
        )
    if {50, 200} <= set(periods.sma):
        signal_columns["cross_signal"] = signals.cross_signal(
            F.col("sma_50"), F.col("sma_200")
        )
    if periods.macd:
        line = F.col("macd_line")
        signal = F.col("macd_signal")
        value_columns["macd_signal"] = round_ties_up(signal)
        signal_columns["macd_histogram"] = round_ties_up(line - signal)
        signal_columns["macd_signal_interpretation"] = signals.macd_interpretation(
            line, signal
        )
    if periods.rsi:
        gain = F.col("mean_gain")
        loss = F.col("mean_loss")
        rsi_value = round_ties_up(100 - 100 / (1 + F.try_divide(gain, loss)), 2)
        value_columns["rsi"] = F.when(loss == 0, 100.0).otherwise(rsi_value)
        signal_columns["rsi_signal"] = signals.rsi_signal(F.col("rsi"))
    if periods.bands:
        middle = F.col("band_mean")
        half_width = F.sqrt("band_variance") * deviations
        upper = middle + half_width
        lower = middle - half_width
        bands = {
            "middle": middle,
            "upper": upper,
            "lower": lower,
            "width": upper - lower,
        }
        value_columns |= {
            f"bb_{name}": round_ties_up(band) for name, band in bands.items()
        }
        signal_columns["bb_position"] = signals.bollinger_position(
            as_double(series.value), F.col("bb_upper"), F.col("bb_lower")
        )

    rounded = unrounded.withColumns(value_columns)
    rounded = rounded.drop("mean_gain", "mean_loss", "band_mean", "band_variance")
    return rounded.withColumns(signal_columns) if signal_columns else rounded


def _compute_sorted_batches(
    batches: Iterator[pa.RecordBatch],
    key: str,
    periods: IndicatorPeriods,
    resumable: bool,
) -> Iterator[pa.RecordBatch]:
    """Compute indicators over batches sorted by series and date, keeping state across batches."""
    current_key, state = None, None
    for batch in filter(len, batches):
        keys = batch[key]
        codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        closes = batch["_value"].to_numpy(zero_copy_only=False)
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(codes)) + 1, [len(batch)]])
        outputs = {name: np.empty(len(batch)) for name in periods.outputs}
        final_states = [None] * len(batch)
        scalar_ranges = list(pairwise(bounds))
        if not resumable and len(scalar_ranges) > 2:
            # Only the first and last series in a batch can cross a batch boundary.
            scalar_ranges = [
                scalar_ranges[0],
                *_compute_vectorised(closes, bounds[1:-1], periods, outputs),
                scalar_ranges[-1],
            ]
        for start, stop in scalar_ranges:
            if state is None or keys[start] != current_key:
                saved_state = batch["state"][start].as_py() if resumable else None
                current_key = keys[start]
                state = RunningState(**json.loads(saved_state or "{}"))
            for name, values in state.advance(closes[start:stop], periods).items():
                outputs[name][start:stop] = values
            if resumable and batch["is_last"][stop - 1].as_py():
                final_states[stop - 1] = json.dumps(vars(state))

        columns = {name: batch[name] for name in batch.schema.names if name != "_value"}
        if resumable:
            columns["state"] = pa.array(final_states, batch["state"].type)
        for name, values in outputs.items():
            columns[name] = pa.array(values, mask=np.isnan(values))
        yield pa.record_batch(columns)


def _compute_vectorised(
    closes: np.ndarray,
    bounds: np.ndarray,
    periods: IndicatorPeriods,
    outputs: dict[str, np.ndarray],
) -> list[tuple[int, int]]:
    """Fill ``outputs`` by vectorising across complete series, bucketed by length.

    Returns the ``(start, stop)`` ranges of series whose bucket is too small to vectorise.
    """
    starts, lengths = bounds[:-1], np.diff(bounds)
    buckets = np.ceil(np.log2(lengths))
    scalar_ranges = []
    for bucket in np.unique(buckets):
        bucket_starts = starts[buckets == bucket]
        bucket_lengths = lengths[buckets == bucket]
        if len(bucket_starts) < _MIN_VECTORISED_SERIES:
            scalar_ranges += zip(bucket_starts, bucket_starts + bucket_lengths)
            continue
        steps = np.arange(bucket_lengths.max())[:, None]
        indices = bucket_starts + np.minimum(steps, bucket_lengths - 1)
        valid_mask = steps < bucket_lengths
        for name, values in RunningState().advance(closes[indices], periods).items():
            outputs[name][indices[valid_mask]] = values[valid_mask]
    return scalar_ranges
