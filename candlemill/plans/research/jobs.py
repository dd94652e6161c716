"""Jobs that screen, summarize and model the full price history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import asof, backtest, comovement, models, research
from candlemill.plans.context import DEFAULT_AS_OF
from candlemill.sources.warehouse import read_table, read_tables
from candlemill.tables import DAILY_PRICES, MARKET_OVERVIEW, STOCKS


def signal_screener(spark: SparkSession, source: str) -> DataFrame:
    """Rank each sector's active stocks by how many of their latest signals are bullish."""
    return research.screen_signals(*read_tables(spark, source, STOCKS, DAILY_PRICES))


def sector_breadth(spark: SparkSession, source: str) -> DataFrame:
    """Compute daily advancers, decliners, mean return and stocks above their average by sector."""
    return research.sector_breadth(*read_tables(spark, source, STOCKS, DAILY_PRICES))


def crossover_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Compute the 5- and 20-bar forward returns after each golden cross and death cross."""
    return research.compute_crossover_returns(read_table(spark, source, DAILY_PRICES))


def rsi_episodes(spark: SparkSession, source: str) -> DataFrame:
    """List overbought and oversold episodes with their duration and extreme RSI value."""
    return research.find_rsi_episodes(read_table(spark, source, DAILY_PRICES))


def monthly_bars(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate daily bars into monthly bars with returns."""
    return research.aggregate_monthly_bars(read_table(spark, source, DAILY_PRICES))


def compute_valuation_history(spark: SparkSession, source: str) -> DataFrame:
    """Compute valuation metrics for each bar from point-in-time fundamentals."""
    return asof.valuation_history(
        *read_tables(spark, source, DAILY_PRICES, MARKET_OVERVIEW)
    )


def approx_return_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per sector and year."""
    return research.estimate_return_quantiles(
        *read_tables(spark, source, STOCKS, DAILY_PRICES)
    )


def clipped_volatility(spark: SparkSession, source: str) -> DataFrame:
    """Compute each stock's volatility without distortion from splits and outlier returns."""
    return research.compute_clipped_volatility(read_table(spark, source, DAILY_PRICES))


def backtest_signals(spark: SparkSession, source: str) -> DataFrame:
    """Backtest the five signals on each stock's history against a buy-and-hold benchmark."""
    return backtest.backtest_signals(read_table(spark, source, DAILY_PRICES))


def correlated_peers(
    spark: SparkSession,
    source: str,
    *,
    as_of: date = DEFAULT_AS_OF,
    days: int = 90,
    count: int = 5,
) -> DataFrame:
    """Find each active stock's top industry peers by correlation of recent returns."""
    stocks, prices = read_tables(spark, source, STOCKS, DAILY_PRICES)
    return comovement.correlated_peers(stocks, prices, as_of, days, count)


def market_beta(spark: SparkSession, source: str) -> DataFrame:
    """Compute each stock's beta, alpha and correlation against the market."""
    return comovement.market_beta(*read_tables(spark, source, STOCKS, DAILY_PRICES))


def cluster_risk_profiles(
    spark: SparkSession, source: str, *, clusters: int = 4
) -> DataFrame:
    """Cluster stocks into risk profiles by mean return, volatility and trading volume."""
    return models.cluster_risk_profiles(
        read_table(spark, source, DAILY_PRICES), clusters
    )


def predict_next_direction(
    spark: SparkSession, source: str, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Train on earlier quarters and predict the probability of a higher next close this quarter."""
    quarter_start = date(as_of.year, as_of.month - (as_of.month - 1) % 3, 1)
    return models.predict_next_direction(
        read_table(spark, source, DAILY_PRICES), quarter_start
    )


def forecast_volatility(spark: SparkSession, source: str) -> DataFrame:
    """Forecast each stock's volatility over the next 20 bars using a per-sector model."""
    return models.forecast_volatility(*read_tables(spark, source, STOCKS, DAILY_PRICES))
