"""Datasets for three dashboards: the comparison table, RSI gauges and the price chart."""

from __future__ import annotations

import re
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import epoch_millis
from candlemill.functions.returns import as_double, open_to_close_pct
from candlemill.functions.signals import rsi_zone
from candlemill.functions.text import format_fixed_decimals
from candlemill.operators.series import (
    filter_active,
    filter_lookback,
    get_latest_bars_with_return,
    prune_history,
    with_stock_columns,
)
from candlemill.operators.skew import with_row_number
from candlemill.operators.stored_indicators import last_loaded_rsi, newest_rsi
from candlemill.session import run_concurrently
from candlemill.tables import OHLCV

# Chart period lengths in days.
CHART_PERIODS = {
    "1day": 1,
    "1week": 7,
    "2weeks": 14,
    "1month": 30,
    "3months": 90,
    "6months": 180,
    "1year": 365,
}
DEFAULT_CHART_PERIOD = "2weeks"

# Column headers for the comparison export, keyed by display field.
EXPORT_LABELS = {
    "symbol": "Symbol",
    "company": "Company",
    "price_text": "Price",
    "open_text": "Open",
    "high_text": "High",
    "low_text": "Low",
    "change_text": "Change %",
    "return_text": "Daily Return",
    "rsi_text": "RSI",
    "volume_text": "Volume",
    "date_text": "Date",
}


def comparison_table(
    stocks: DataFrame, prices: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Return each active stock's latest bar, price change, daily return and last loaded RSI."""
    active_stocks = filter_active(stocks)
    bars, rsi = run_concurrently(
        stocks.sparkSession,
        lambda: get_latest_bars_with_return(prune_history(prices, active_stocks, 2)),
        lambda: last_loaded_rsi(indicators, active_stocks),
    )
    return (
        with_stock_columns(bars, active_stocks, "symbol", "company_name")
        .join(
            rsi.selectExpr("stock_id", "indicator_value AS rsi_value"),
            "stock_id",
            "left",
        )
        .select(
            "symbol",
            "company_name",
            "price_date",
            *OHLCV,
            open_to_close_pct().alias("price_change_pct"),
            "daily_return",
            "rsi_value",
        )
    )


def display_fields() -> dict[str, Column]:
    """Return expressions for the comparison table's twelve display fields, keyed by name."""
    two_decimal_fields = {
        "price_text": "close_price",
        "open_text": "open_price",
        "high_text": "high_price",
        "low_text": "low_price",
        "change_text": "price_change_pct",
        "return_text": "daily_return",
    }
    return {
        "symbol": F.col("symbol"),
        "company": F.col("company_name"),
        **{
            field: format_fixed_decimals(F.col(name), 2)
            for field, name in two_decimal_fields.items()
        },
        "rsi_text": F.coalesce(
            format_fixed_decimals(F.col("rsi_value"), 1), F.lit("N/A")
        ),
        "volume_text": F.format_number("volume", 0),
        "date_text": F.date_format("price_date", "dd/MM/yyyy"),
        "direction": F.when(F.col("price_change_pct") >= 0, "up").otherwise("down"),
    }


def format_comparison(comparison: DataFrame) -> DataFrame:
    """Format the comparison table as display strings."""
    return comparison.select(
        [expr.alias(field) for field, expr in display_fields().items()]
    )


def search_comparison(
    comparison: DataFrame,
    text: str = "",
    sort_by: str = "symbol",
    descending: bool = False,
) -> DataFrame:
    """Return display rows with ``text`` in any field (case-insensitive), adding ``sort_position``.

    Args:
        sort_by: A column of the comparison table. Sorting uses raw values rather than display
            strings, so 99 comes before 100. Nulls sort as the largest value; symbol breaks ties.
    """
    if sort_by not in comparison.columns:
        raise ValueError(
            f"sort_by must be one of {comparison.columns}, not {sort_by!r}."
        )
    fields = display_fields()
    pattern = f"(?iu){re.escape(text)}"
    matches = comparison.select(
        *(expr.alias(field) for field, expr in fields.items()),
        F.col(sort_by).alias("sort_value"),
    ).filter(reduce(or_, (F.col(field).rlike(pattern) for field in fields)))
    sort_order = (
        F.desc_nulls_first("sort_value")
        if descending
        else F.asc_nulls_last("sort_value")
    )
    numbered = with_row_number(matches, "sort_position", [sort_order, "symbol"])
    return numbered.select("sort_position", *fields)


def rsi_dashboard(stocks: DataFrame, indicators: DataFrame) -> DataFrame:
    """Return each active stock's latest stored RSI and its zone."""
    rsi = F.col("indicator_value")
    return with_stock_columns(
        newest_rsi(indicators, filter_active(stocks)), filter_active(stocks), "symbol"
    ).select(
        "symbol",
        "indicator_date",
        rsi.alias("rsi"),
        rsi.cast("decimal(13,1)").alias("rsi_shown"),
        rsi_zone(rsi).alias("rsi_zone"),
    )


def chart_days(period: str) -> int:
    """Return the number of days in a chart period, defaulting to two weeks if it is unknown."""
    return CHART_PERIODS.get(period, CHART_PERIODS[DEFAULT_CHART_PERIOD])


def price_history_chart(
    stocks: DataFrame,
    prices: DataFrame,
    as_of: date,
    period: str = DEFAULT_CHART_PERIOD,
) -> DataFrame:
    """Return one closing price data point per active stock and day in the period."""
    recent_prices = filter_lookback(prices, "price_date", as_of, chart_days(period))
    return with_stock_columns(recent_prices, filter_active(stocks), "symbol").select(
        F.col("symbol").alias("series_name"),
        "price_date",
        epoch_millis(F.col("price_date")).alias("epoch_ms"),
        as_double("close_price").alias("close_value"),
    )
