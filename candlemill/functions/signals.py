"""Signal labels derived from technical indicators. A signal is null if any input is null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RSI_OVERSOLD = 30
RSI_OVERBOUGHT = 70

BULLISH_SIGNALS = ("BULLISH", "GOLDEN_CROSS", "OVERSOLD", "BELOW_LOWER")
BEARISH_SIGNALS = ("BEARISH", "DEATH_CROSS", "OVERBOUGHT", "ABOVE_UPPER")


def comparison_signal(
    left: Column, right: Column, above: str, below: str, equal: str | None = None
) -> Column:
    """Return the label for whether ``left`` is above, below or equal to ``right``."""
    return (
        F.when(left > right, above).when(left < right, below).when(left == right, equal)
    )


def trend_signal(short_average: Column, long_average: Column) -> Column:
    """Classify the trend by comparing a short moving average with a longer one."""
    return comparison_signal(
        short_average, long_average, "BULLISH", "BEARISH", "NEUTRAL"
    )


def cross_signal(sma_50: Column, sma_200: Column) -> Column:
    """Return the golden cross or death cross state on every bar, not only at a crossover."""
    return comparison_signal(sma_50, sma_200, "GOLDEN_CROSS", "DEATH_CROSS")


def crossover_event(
    spread: Column, previous_spread: Column, upward: str, downward: str
) -> Column:
    """Label bars where ``spread`` changes sign. A move to or from zero is not a crossover."""
    return F.when((previous_spread < 0) & (spread > 0), upward).when(
        (previous_spread > 0) & (spread < 0), downward
    )


def macd_interpretation(macd_line: Column, signal_line: Column) -> Column:
    """Classify the MACD as bullish or bearish relative to its signal line."""
    return comparison_signal(macd_line, signal_line, "BULLISH", "BEARISH")


def rsi_signal(rsi: Column) -> Column:
    """Classify the RSI for the indicator table; overbought and oversold include the thresholds."""
    return (
        F.when(rsi >= RSI_OVERBOUGHT, "OVERBOUGHT")
        .when(rsi <= RSI_OVERSOLD, "OVERSOLD")
        .when(rsi.isNotNull(), "NEUTRAL")
    )


def rsi_zone(rsi: Column) -> Column:
    """Classify the RSI for dashboards; values exactly at a threshold are neutral."""
    return (
        F.when(rsi > RSI_OVERBOUGHT, "Overbought")
        .when(rsi < RSI_OVERSOLD, "Oversold")
        .when(rsi.isNotNull(), "Neutral")
    )


def bollinger_position(close: Column, upper: Column, lower: Column) -> Column:
    """Classify the close against its Bollinger Bands. A close on a zero-width band is above."""
    return (
        F.when(close >= upper, "ABOVE_UPPER")
        .when(close <= lower, "BELOW_LOWER")
        .when(upper.isNotNull(), "WITHIN_BANDS")
    )


def signal_score(signal: Column) -> Column:
    """Score a signal as 1 if bullish, -1 if bearish and 0 otherwise."""
    return (
        F.when(signal.isin(*BULLISH_SIGNALS), 1)
        .when(signal.isin(*BEARISH_SIGNALS), -1)
        .otherwise(0)
    )
