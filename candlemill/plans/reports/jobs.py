"""Reporting and batch lookup jobs on the stored prices and indicators."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import asof, reports, stored_indicators
from candlemill.plans.context import DEFAULT_AS_OF
from candlemill.plans.loading import sql_objects
from candlemill.sources.warehouse import read_table, read_tables
from candlemill.tables import DAILY_PRICES, PRICE_LOOKUPS, STOCKS, TECHNICAL_INDICATORS


def list_stocks(spark: SparkSession, source: str) -> DataFrame:
    """List all stocks in the master list, ordered by symbol."""
    return reports.list_stocks(read_table(spark, source, STOCKS))


def latest_prices(spark: SparkSession, source: str) -> DataFrame:
    """Report the latest close, volume, return and price change for each active stock."""
    return reports.get_latest_prices(*_read_stocks_and_prices(spark, source))


def stock_performance(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each active stock's history: days, price range, mean price, volume and return."""
    return reports.stock_performance(*_read_stocks_and_prices(spark, source))


def date_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the date coverage of each stock's price history."""
    return reports.summarize_date_coverage(*_read_stocks_and_prices(spark, source))


def top_by_volume(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    days: int = 30,
    count: int = 10,
) -> DataFrame:
    """Return the top ``count`` stocks by mean daily volume over the lookback window."""
    stocks, prices = _read_stocks_and_prices(
        spark, source, since=as_of - timedelta(days)
    )
    return reports.get_top_by_volume(stocks, prices, as_of, days, count)


def return_volatility(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Compute the mean, volatility, minimum and maximum of each stock's recent daily returns."""
    return reports.compute_return_volatility(
        *_read_stocks_and_prices(spark, source), as_of, days
    )


def ytd_performance(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each stock's return from its first close of the year to its latest close."""
    stocks, prices = _read_stocks_and_prices(
        spark, source, since=date(as_of.year, 1, 1)
    )
    return reports.compute_ytd_performance(stocks, prices, as_of)


def recent_returns(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    days: int = 5,
    symbols: list[str] | None = None,
) -> DataFrame:
    """Compute daily returns within the last ``days`` calendar days."""
    stocks, prices = _read_stocks_and_prices(
        spark, source, since=as_of - timedelta(days)
    )
    return reports.compute_recent_returns(stocks, prices, as_of, days, symbols)


def moving_average_trend(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_AS_OF, days: int = 30
) -> DataFrame:
    """Compare each active stock's recent 10- and 50-bar SMAs, allowing partial windows."""
    return reports.compute_moving_average_trend(
        *_read_stocks_and_prices(spark, source), as_of, days
    )


def recent_prices(
    spark: SparkSession,
    source: str,
    *,
    symbols: list[str] | None = None,
    per_stock: int = 10,
    limit: int | None = None,
) -> DataFrame:
    """List each stock's latest bars, or ``limit`` bars in total if given."""
    return reports.get_recent_prices(
        *_read_stocks_and_prices(spark, source), symbols, per_stock, limit
    )


def preview_recent_prices(
    spark: SparkSession, source: str, *, symbols: list[str] | None = None
) -> DataFrame:
    """List the first 30 bars by symbol, latest first, to spot-check a load."""
    return recent_prices(spark, source, symbols=symbols, limit=30)


def latest_price_lookup(spark: SparkSession, source: str) -> DataFrame:
    """Look up the latest price for each requested symbol."""
    stocks, prices, lookups = read_tables(
        spark, source, STOCKS, DAILY_PRICES, PRICE_LOOKUPS
    )
    return reports.resolve_lookups(
        lookups, reports.get_latest_price_by_symbol(stocks, prices)
    )


def latest_price_lookup_in_sql(spark: SparkSession, source: str) -> DataFrame:
    """Look up the latest prices using the ``get_latest_price(symbol)`` SQL table function."""
    stocks, prices, lookups = read_tables(
        spark, source, STOCKS, DAILY_PRICES, PRICE_LOOKUPS
    )
    sql_objects.register_latest_price(stocks, prices)
    latest_by_symbol = spark.sql(
        "SELECT answer.* FROM {asked} asked JOIN LATERAL get_latest_price(asked.symbol) answer",
        asked=lookups.select("symbol").distinct(),
    )
    return reports.resolve_lookups(lookups, latest_by_symbol)


def moving_average_asof(spark: SparkSession, source: str) -> DataFrame:
    """Compute the moving average close for each requested stock, window size and as-of date."""
    prices, lookups = read_tables(spark, source, DAILY_PRICES, PRICE_LOOKUPS)
    return asof.moving_average_asof(prices, lookups.drop("symbol"))


def indicator_history(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    days: int = 30,
    symbols: list[str] | None = None,
) -> DataFrame:
    """List each stock's stored indicator values in the lookback window, latest first."""
    stocks, indicators = _read_stocks_and_indicators(
        spark, source, since=as_of - timedelta(days)
    )
    return stored_indicators.indicator_history(stocks, indicators, as_of, days, symbols)


def sma_pivot(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    days: int = 30,
    symbols: list[str] | None = None,
) -> DataFrame:
    """Pivot the stored 10-, 20-, 50- and 200-bar SMAs into columns for recent dates."""
    stocks, indicators = _read_stocks_and_indicators(
        spark, source, since=as_of - timedelta(days)
    )
    return stored_indicators.sma_pivot(stocks, indicators, as_of, days, symbols)


def crossover_events(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_AS_OF, days: int = 90
) -> DataFrame:
    """Find recent crossovers between the stored 50- and 200-bar moving averages."""
    return stored_indicators.crossover_events(
        *_read_stocks_and_indicators(spark, source), as_of, days
    )


def _read_stocks_and_prices(
    spark: SparkSession, source: str, since: date | None = None
) -> list[DataFrame]:
    return read_tables(spark, source, STOCKS, DAILY_PRICES, since=since)


def _read_stocks_and_indicators(
    spark: SparkSession, source: str, since: date | None = None
) -> list[DataFrame]:
    return read_tables(spark, source, STOCKS, TECHNICAL_INDICATORS, since=since)
