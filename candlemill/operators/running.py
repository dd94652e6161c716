"""Incremental indicator calculations shared by the batch and streaming operators.

Exponential averages are recursive, so they cannot be expressed with a window frame. Published
values are rounded, so the order of floating-point additions affects rounding ties. Every sum here
adds values oldest first, which makes the results independent of how a series is split into batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate
from operator import add

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


@dataclass(frozen=True)
class IndicatorPeriods:
    """The indicators to compute and their periods, in bars.

    Attributes:
        macd: The periods of the fast EMA, the slow EMA and the signal line.
    """

    sma: tuple[int, ...] = ()
    ema: tuple[int, ...] = ()
    macd: tuple[int, int, int] | None = None
    rsi: int | None = None
    bands: int | None = None

    def __post_init__(self) -> None:
        periods = [*self.sma, *self.ema, *(self.macd or ()), self.rsi, self.bands]
        if any(period is not None and period < 1 for period in periods):
            raise ValueError(f"A period is at least one bar: {self}.")

    @property
    def outputs(self) -> list[str]:
        """The names of the unrounded values that ``RunningState.advance`` returns."""
        return [
            *(f"sma_{period}" for period in self.sma),
            *(f"ema_{period}" for period in self.ema),
            *(("macd_line", "macd_signal") if self.macd else ()),
            *(("mean_gain", "mean_loss") if self.rsi else ()),
            *(("band_mean", "band_variance") if self.bands else ()),
        ]

    @property
    def reach(self) -> int:
        """The longest lookback, in closes, that any indicator reads directly."""
        return max(1, self.bands or 0, *self.sma)


@dataclass
class RunningState:
    """Indicator state for a series. Its size is bounded regardless of the series length.

    Attributes:
        seen: The number of closes processed so far.
        tail: The last ``IndicatorPeriods.reach`` closes.
        levels: The current value of each smoothed average, or the sum of its inputs during warm-up.
    """

    seen: int = 0
    tail: list[float] = field(default_factory=list)
    levels: dict[str, float] = field(default_factory=dict)

    def advance(
        self, closes: np.ndarray, periods: IndicatorPeriods
    ) -> dict[str, np.ndarray]:
        """Process the next closes and return one value per close and output, NaN during warm-up.

        A new state also accepts multiple series as the columns of a matrix. Each step is then
        vectorized across them, applying the same operations as if each were processed separately.
        """
        history = np.concatenate([self.tail, closes]) if len(self.tail) else closes
        values = {}

        for period in periods.sma:
            values[f"sma_{period}"] = _window_means(
                _sliding_windows(history, period, len(closes))
            )
        if periods.bands:
            windows = _sliding_windows(history, periods.bands, len(closes))
            values["band_mean"] = _window_means(windows)
            values["band_variance"] = _window_means(
                np.square(windows - values["band_mean"][..., None])
            )

        for period in {*periods.ema, *(periods.macd or ())[:2]}:
            name = f"ema_{period}"
            values[name] = self._smooth(name, closes, 0, period, _make_ema_step(period))
        if periods.macd:
            fast, slow, signal = periods.macd
            overlap = min(len(values[f"ema_{fast}"]), len(values[f"ema_{slow}"]))
            fast_ema, slow_ema = (
                _take_last(values[f"ema_{period}"], overlap) for period in (fast, slow)
            )
            macd_line = values["macd_line"] = _round_four_decimals(
                _round_four_decimals(fast_ema) - _round_four_decimals(slow_ema)
            )
            values["macd_signal"] = self._smooth(
                "macd_signal",
                macd_line,
                max(fast, slow) - 1,
                signal,
                _make_ema_step(signal),
            )
        if periods.rsi:
            deltas = _take_last(np.diff(history, axis=0), len(closes))
            for name, signed_deltas in (("mean_gain", deltas), ("mean_loss", -deltas)):
                inputs = np.maximum(signed_deltas, 0.0)
                values[name] = self._smooth(
                    name, inputs, 1, periods.rsi, _make_wilder_step(periods.rsi)
                )

        self.seen += len(closes)
        self.tail = _take_last(history, periods.reach).tolist()
        return {name: _pad(values[name], closes.shape) for name in periods.outputs}

    def _smooth(
        self,
        name: str,
        inputs: np.ndarray,
        offset: int,
        period: int,
        step: Callable[[float, float], float],
    ) -> np.ndarray:
        """Update a smoothed average seeded with an SMA. Its inputs start after ``offset`` bars."""
        pending = inputs.tolist() if inputs.ndim == 1 else inputs
        level = self.levels.get(name, 0.0)
        warmup_remaining = max(0, period - max(0, self.seen - offset))
        if warmup_remaining:
            # The built-in ``sum`` uses compensated summation, which would change rounding ties.
            level = reduce(add, pending[:warmup_remaining], level)
            if len(pending) < warmup_remaining:
                self.levels[name] = level
                return inputs[:0]
            level /= period
        levels = list(accumulate(pending[warmup_remaining:], step, initial=level))
        self.levels[name] = levels[-1]
        return np.array(levels if warmup_remaining else levels[1:])


def _make_ema_step(period: int) -> Callable[[float, float], float]:
    alpha = 2 / (period + 1)
    return lambda level, value: (value - level) * alpha + level


def _make_wilder_step(period: int) -> Callable[[float, float], float]:
    previous_weight = float(period - 1)
    total_weight = float(period)
    return lambda level, value: (level * previous_weight + value) / total_weight


def _sliding_windows(values: np.ndarray, period: int, count: int) -> np.ndarray:
    """Return a view of the full windows ending in the last ``count`` values, on a new last axis."""
    if len(values) < period:
        return np.empty((0, *values.shape[1:], period))
    return _take_last(sliding_window_view(values, period, axis=0), count)


def _window_means(windows: np.ndarray) -> np.ndarray:
    """Average each window, summing strictly oldest first, which ``np.sum`` does not guarantee."""
    period = windows.shape[-1]
    if windows.size > 256 * period:
        return reduce(add, np.moveaxis(windows, -1, 0)) / period
    return np.cumsum(windows, axis=-1)[..., -1] / period


def _round_four_decimals(values: np.ndarray) -> np.ndarray:
    return np.floor(values * 10000 + 0.5) / 10000


def _take_last(values: np.ndarray, count: int) -> np.ndarray:
    return values[max(0, len(values) - count) :]


def _pad(values: np.ndarray, shape: tuple[int, ...]) -> np.ndarray:
    padded = np.full(shape, np.nan)
    padded[len(padded) - len(values) :] = values
    return padded
