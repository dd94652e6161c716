"""Prepare cleaned bars and wide indicator rows for the warehouse's price and indicator tables.

Surrogate keys come from each row's position in the load. This needs no shuffle and avoids the
collisions that a 64-bit hash of the natural key would produce at a few billion rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import time_literal
from candlemill.functions.rounding import to_decimal
from candlemill.operators.series import flag_known_stocks
from candlemill.session import compute_num_partitions
from candlemill.sources.warehouse import rebalance_by_partition
from candlemill.tables import (
    DAILY_PRICES,
    DERIVED_PRICE_FIELDS,
    OHLC,
    PRICE_TYPE,
    REJECTED_INDICATORS,
    REJECTED_PRICES,
    partition_by_month,
)


class IndicatorLabel(NamedTuple):
    """Mapping from a wide-format column to its labels in the long-format table."""

    column: str
    indicator_type: str
    time_period: int | None
    series_type: str = "close"


LABELS = (
    IndicatorLabel("sma_10", "SMA", 10),
    IndicatorLabel("sma_20", "SMA", 20),
    IndicatorLabel("sma_50", "SMA", 50),
    IndicatorLabel("sma_200", "SMA", 200),
    IndicatorLabel("ema_12", "EMA", 12),
    IndicatorLabel("ema_26", "EMA", 26),
    IndicatorLabel("macd_line", "MACD", None, "line"),
    IndicatorLabel("macd_signal", "MACD", None, "signal"),
    IndicatorLabel("macd_histogram", "MACD", None, "histogram"),
    IndicatorLabel("rsi", "RSI", 14),
    IndicatorLabel("bb_middle", "BOLLINGER", 20, "middle"),
    IndicatorLabel("bb_upper", "BOLLINGER", 20, "upper"),
    IndicatorLabel("bb_lower", "BOLLINGER", 20, "lower"),
)

# Labels used by older loads. They duplicate the RSI and don't distinguish MACD components or bands.
LEGACY_LABELS = (
    IndicatorLabel("sma_10", "sma", 10),
    IndicatorLabel("sma_20", "sma", 20),
    IndicatorLabel("sma_50", "sma", 50),
    IndicatorLabel("sma_200", "sma", 200),
    IndicatorLabel("ema_12", "ema", 12),
    IndicatorLabel("ema_26", "ema", 26),
    IndicatorLabel("macd_line", "macd", None),
    IndicatorLabel("macd_signal", "macd", None),
    IndicatorLabel("macd_histogram", "macd", None),
    IndicatorLabel("rsi", "rsi", None),
    IndicatorLabel("rsi", "rsi", None),
    IndicatorLabel("bb_middle", "bb", None),
    IndicatorLabel("bb_upper", "bb", None),
    IndicatorLabel("bb_lower", "bb", None),
)

# Unpivots to about 1.4 million rows, which one task sorts into its monthly partitions.
BARS_PER_TASK = 100_000

_DECIMAL_COLUMNS = (*OHLC, *DERIVED_PRICE_FIELDS)


def price_rows(clean: DataFrame, stocks: DataFrame, run_time: datetime) -> DataFrame:
    """Prepare bars for the price table. Rejected rows have a ``reason`` and no id."""
    types = {name: DAILY_PRICES.columns[name] for name in _DECIMAL_COLUMNS}
    overflows = {
        name: _overflows_decimal(name, sql_type) for name, sql_type in types.items()
    }
    reason = F.coalesce(
        F.when(~F.col("is_known"), "UNKNOWN_STOCK"),
        *(F.when(overflows[name], f"TOO_WIDE {name}") for name in types),
    )
    df = rebalance_by_partition(
        flag_known_stocks(clean, stocks), partition_by_month("price_date")
    ).withColumns(
        {
            **{
                name: to_decimal(F.col(name), sql_type)
                for name, sql_type in types.items()
            },
            "adjusted_close": F.lit(None).cast(PRICE_TYPE),
            "created_at": time_literal(run_time),
            "updated_at": time_literal(run_time),
            "rejected_value": F.coalesce(
                *(F.when(overflows[name], F.col(name)) for name in types)
            ),
            "reason": reason,
        }
    )
    return df.withColumn("price_id", _new_id(1)).select(*REJECTED_PRICES.columns)


def unpivot_indicators(
    wide_df: DataFrame, labels: Sequence[IndicatorLabel] = LABELS
) -> DataFrame:
    """Unpivot each wide row into one labelled row per indicator value, including nulls."""
    values = [
        F.struct(
            F.lit(label.indicator_type).alias("indicator_type"),
            F.col(label.column).alias("indicator_value"),
            F.lit(label.time_period).cast("int").alias("time_period"),
            F.lit(label.series_type).alias("series_type"),
        )
        for label in labels
    ]
    renamed = wide_df.withColumnsRenamed(
        {"price_date": "indicator_date", "extraction_timestamp": "created_at"}
    )
    return renamed.select("*", F.inline(F.array(*values))).drop(
        *{label.column for label in labels}
    )


def indicator_rows(
    wide_df: DataFrame,
    stocks: DataFrame,
    labels: Sequence[IndicatorLabel] = LABELS,
    first_id: int = 1,
    by_month: bool = True,
) -> DataFrame:
    """Prepare values for the indicator table. Rejected rows have a ``reason``.

    Most rejections are nulls from each indicator's warm-up period.

    Args:
        by_month: Range-partition the rows by month, with a bounded partition size. This scans
            ``wide_df`` several times, so it should be materialised first.
    """
    value = F.col("indicator_value")
    reason = (
        F.when(value.isNull(), "NULL_VALUE")
        .when(~F.col("is_known"), "UNKNOWN_STOCK")
        .when(_overflows_decimal("indicator_value", PRICE_TYPE), "TOO_WIDE")
    )
    # Look up stocks and repartition by month before the unpivot multiplies the row count.
    bars = flag_known_stocks(wide_df, stocks)
    if by_month:
        month = F.trunc("price_date", "month")
        bars = bars.repartitionByRange(
            compute_num_partitions(wide_df, BARS_PER_TASK), month, "stock_id"
        )
    validated = unpivot_indicators(bars, labels).withColumn("reason", reason)
    return validated.withColumns(
        {
            "indicator_id": _new_id(first_id),
            "indicator_value": to_decimal(value, PRICE_TYPE),
            "rejected_value": F.when(F.col("reason").isNotNull(), value),
        }
    ).select(*REJECTED_INDICATORS.columns)


def _new_id(first: int) -> Column:
    return F.when(F.col("reason").isNull(), F.monotonically_increasing_id() + first)


def _overflows_decimal(column: str, decimal_type: str) -> Column:
    """Check whether a double rounded to four places has too many integer digits for the type."""
    precision, scale = map(
        int, decimal_type.removeprefix("decimal(").rstrip(")").split(",")
    )
    return F.abs(column) >= 10.0 ** (precision - scale)
