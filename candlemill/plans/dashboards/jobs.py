"""Jobs that build the datasets for the comparison table, RSI gauges and price chart."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import dashboards
from candlemill.plans.context import DEFAULT_AS_OF, open_target
from candlemill.sources.spreadsheets import read_labelled_csv, write_labelled_csv
from candlemill.sources.warehouse import read_tables
from candlemill.tables import DAILY_PRICES, STOCKS, TECHNICAL_INDICATORS


def build_comparison_table(spark: SparkSession, source: str) -> DataFrame:
    """Return each active stock's latest bar, price change, return and last loaded RSI."""
    return dashboards.comparison_table(
        *read_tables(spark, source, STOCKS, DAILY_PRICES, TECHNICAL_INDICATORS)
    )


def build_comparison_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Format the comparison table for display, with an up or down direction marker."""
    return dashboards.format_comparison(build_comparison_table(spark, source))


def search_comparison(
    spark: SparkSession,
    source: str,
    *,
    text: str = "uP",
    sort_by: str = "volume",
    descending: bool = True,
) -> DataFrame:
    """Search the comparison for ``text`` and sort the matches; defaults to advancers by volume."""
    matches = dashboards.search_comparison(
        build_comparison_table(spark, source), text, sort_by, descending
    )
    return matches.select(
        "sort_position", "symbol", "company", "volume_text", "direction"
    )


def export_comparison_csv(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Export the comparison as ``stock_comparison_<date>``, then read back and return the CSV."""
    export_name = f"stock_comparison_{as_of.isoformat()}"
    with open_target(spark, target).release() as release:
        path = release.replace_files(export_name)
        write_labelled_csv(
            build_comparison_dashboard(spark, source), path, dashboards.EXPORT_LABELS
        )
    return read_labelled_csv(spark, path, dashboards.EXPORT_LABELS)


def build_rsi_dashboard(spark: SparkSession, source: str) -> DataFrame:
    """Return each active stock's latest stored RSI and its zone."""
    return dashboards.rsi_dashboard(
        *read_tables(spark, source, STOCKS, TECHNICAL_INDICATORS)
    )


def build_price_history_chart(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    period: str = dashboards.DEFAULT_CHART_PERIOD,
) -> DataFrame:
    """Return one chart point per active stock and day in the period."""
    since = as_of - timedelta(dashboards.chart_days(period))
    stocks, prices = read_tables(spark, source, STOCKS, DAILY_PRICES, since=since)
    return dashboards.price_history_chart(stocks, prices, as_of, period)
