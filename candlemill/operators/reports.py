"""Reports on stored prices: latest values, performance, volume, volatility and trend.

Bars are aggregated per stock before joining the master list. Returns are derived from close
prices, so they stay accurate after a correction. Output is sorted only where order matters.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.returns import exact_return_pct, open_to_close_pct
from candlemill.functions.rounding import rounded_mean, rounded_ratio, wide_sum
from candlemill.functions.signals import comparison_signal
from candlemill.operators.series import (
    CLOSE_SERIES,
    filter_active,
    filter_by_symbols,
    filter_lookback,
    filter_lookback_with_warmup,
    get_latest_bars_with_return,
    prune_history,
    rolling_sum,
    with_daily_return,
    with_previous_close,
    with_stock_columns,
)
from candlemill.operators.skew import salted_join, top_n_rows


def list_stocks(stocks: DataFrame) -> DataFrame:
    """Return the full stock master list, ordered by symbol."""
    return stocks.orderBy("symbol")


def get_active_universe(stocks: DataFrame) -> DataFrame:
    """Return the active stocks, for which quotes are fetched."""
    return filter_active(stocks).select("stock_id", "symbol", "company_name")


def get_latest_prices(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the latest close, volume, return and price change for each active stock with bars."""
    stock_cols = ("symbol", "company_name", "sector")
    latest = get_latest_bars_with_return(
        prune_history(prices, filter_active(stocks), 2)
    )
    return with_stock_columns(latest, filter_active(stocks), *stock_cols).select(
        *stock_cols,
        "price_date",
        "close_price",
        "volume",
        "daily_return",
        open_to_close_pct().alias("price_change_pct"),
    )


def get_latest_price_by_symbol(
    stocks: DataFrame, prices: DataFrame, for_few: bool = False
) -> DataFrame:
    """Return the latest close and daily return for each stock with bars, including inactive ones.

    Args:
        for_few: Join before ranking, so that a downstream symbol filter is pushed down and drops
            other stocks' bars before the sort.
    """
    prices = prune_history(prices, stocks, 2)
    if for_few:
        latest = get_latest_bars_with_return(
            with_stock_columns(prices, stocks, "symbol"), 1, ["stock_id", "symbol"]
        )
    else:
        latest = with_stock_columns(
            get_latest_bars_with_return(prices), stocks, "symbol"
        )
    return latest.select("symbol", "price_date", "close_price", "daily_return")


def resolve_lookups(lookups: DataFrame, results: DataFrame) -> DataFrame:
    """Join lookups to their results on symbol, dropping unmatched lookups."""
    requests = lookups.select("lookup_id", "symbol")
    matched = salted_join(requests, results, ["symbol"], row_id="lookup_id")
    return matched.select("lookup_id", *results.columns)


def get_recent_prices(
    stocks: DataFrame,
    prices: DataFrame,
    symbols: Collection[str] | None = None,
    bars_per_stock: int = 10,
    limit: int | None = None,
) -> DataFrame:
    """Return the latest ``bars_per_stock`` bars for each selected stock.

    If ``limit`` is set, return up to that many bars in total, by symbol and then date descending.
    """
    num_bars = bars_per_stock if limit is None else limit
    prices = prune_history(prices, filter_by_symbols(stocks, symbols), num_bars + 1)
    if symbols is not None:
        prices = with_stock_columns(prices, filter_by_symbols(stocks, symbols))
    latest = get_latest_bars_with_return(prices, num_bars)
    report = with_stock_columns(latest, stocks, "symbol", "company_name").select(
        "symbol",
        "company_name",
        "price_date",
        "open_price",
        "close_price",
        "volume",
        "daily_return",
    )
    return (
        report
        if limit is None
        else report.orderBy("symbol", F.desc("price_date")).limit(limit)
    )


def stock_performance(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Summarise each active stock's full history; those without bars get 0 days and null metrics."""
    metrics = (
        with_daily_return(prices)
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("trading_days"),
            F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
            (F.sum("close_price").cast("double") / F.count("*")).alias("avg_price"),
            F.min("low_price").alias("period_low"),
            F.max("high_price").alias("period_high"),
            F.avg("volume").alias("avg_volume"),
            F.avg("daily_return").alias("avg_daily_return"),
        )
    )
    return left_join_stock_metrics(
        filter_active(stocks).select("stock_id", "symbol", "company_name"), metrics
    )


def summarize_date_coverage(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each stock's first and last date, distinct trading days and calendar span."""
    # Count dates with 64-day bitmaps, since a distinct count would shuffle every bar.
    date_bit = F.expr("shiftleft(1L, pmod(unix_date(price_date), 64))")
    date_buckets = prices.groupBy(
        "stock_id", F.floor(F.unix_date("price_date") / 64)
    ).agg(
        F.min("price_date").alias("first"),
        F.max("price_date").alias("last"),
        F.bit_or(date_bit).alias("days"),
    )
    metrics = date_buckets.groupBy("stock_id").agg(
        F.min("first").alias("first_date"),
        F.max("last").alias("last_date"),
        F.sum(F.bit_count("days")).alias("trading_days"),
        F.datediff(F.max("last"), F.min("first")).alias("date_range_days"),
    )
    return left_join_stock_metrics(stocks.select("stock_id", "symbol"), metrics)


def get_top_by_volume(
    stocks: DataFrame, prices: DataFrame, as_of: date, days: int = 30, limit: int = 10
) -> DataFrame:
    """Return the top stocks ranked by rounded mean volume. Null volumes sort first."""
    mean_volume = rounded_ratio(wide_sum("volume"), F.count("volume"), 0)
    metrics = (
        filter_lookback(prices, "price_date", as_of, days)
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("trading_days"),
            mean_volume.cast("bigint").alias("avg_volume"),
            rounded_mean("close_price", 2).cast("decimal(15,2)").alias("avg_price"),
        )
    )
    order = [F.desc_nulls_first("avg_volume"), F.asc("symbol")]
    return top_n_rows(_with_stock_names(metrics, stocks), "volume_rank", order, limit)


def compute_return_volatility(
    stocks: DataFrame, prices: DataFrame, as_of: date, days: int = 90
) -> DataFrame:
    """Compute the mean, stddev, min and max of daily returns per stock, most volatile first."""
    returns = with_daily_return(
        filter_lookback_with_warmup(prices, "price_date", as_of, days, 1)
    )
    decimal_type = "decimal(24,4)"
    metrics = (
        filter_lookback(returns, "price_date", as_of, days)
        .withColumn("exact_return", F.col("daily_return").cast(decimal_type))
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("trading_days"),
            rounded_mean("exact_return", 4).cast(decimal_type).alias("avg_return"),
            _rounded_stddev(F.col("daily_return"))
            .cast(decimal_type)
            .alias("volatility"),
            F.min("exact_return").alias("worst_day"),
            F.max("exact_return").alias("best_day"),
        )
    )
    return _with_stock_names(metrics, stocks).orderBy(
        F.desc_nulls_first("volatility"), "symbol"
    )


def compute_ytd_performance(
    stocks: DataFrame, prices: DataFrame, as_of: date
) -> DataFrame:
    """Compute each stock's return from its first close of the year to its latest, highest first."""
    first_close = F.min_by("close_price", "place")
    latest_close = F.max_by("close_price", "place")
    metrics = (
        prices.filter(F.col("price_date") >= F.lit(date(as_of.year, 1, 1)))
        .withColumn("place", CLOSE_SERIES.sort_key(prices))
        .groupBy("stock_id")
        .agg(
            first_close.alias("ytd_open"),
            latest_close.alias("current_price"),
            exact_return_pct(latest_close, first_close).alias("ytd_return_pct"),
            F.min("price_date").alias("ytd_start_date"),
            F.max("price_date").alias("last_date"),
        )
        .filter(F.year("ytd_start_date") == as_of.year)
    )
    return _with_stock_names(metrics, stocks).orderBy(
        F.desc_nulls_first("ytd_return_pct"), "symbol"
    )


def compute_recent_returns(
    stocks: DataFrame,
    prices: DataFrame,
    as_of: date,
    days: int = 5,
    symbols: Collection[str] | None = None,
) -> DataFrame:
    """Compute daily returns within the lookback period only, so each stock's first return is null."""
    recent = filter_lookback(prices, "price_date", as_of, days)
    return with_previous_close(
        with_stock_columns(recent, filter_by_symbols(stocks, symbols), "symbol")
    ).select(
        "symbol",
        "price_date",
        "close_price",
        F.col("previous_close").alias("prev_close"),
        exact_return_pct(F.col("close_price"), F.col("previous_close")).alias(
            "daily_return_pct"
        ),
    )


def compute_moving_average_trend(
    stocks: DataFrame, prices: DataFrame, as_of: date, days: int = 30
) -> DataFrame:
    """Compare exact 10-bar and 50-bar SMAs for each active stock, allowing partial windows."""
    recent = filter_lookback_with_warmup(prices, "price_date", as_of, days, 49)
    bars = with_stock_columns(recent, filter_active(stocks), "symbol")
    history_window = CLOSE_SERIES.history(bars)
    bars_with_sums = bars.withColumns(
        {
            "position": F.row_number().over(history_window),
            "total_10": rolling_sum("close_price", history_window, 10),
            "total_50": rolling_sum("close_price", history_window, 50),
        }
    )
    sums = {n: F.col(f"total_{n}") for n in (10, 50)}
    counts = {n: F.least("position", F.lit(n)) for n in (10, 50)}
    trend = comparison_signal(
        sums[10] * counts[50], sums[50] * counts[10], "Bullish", "Bearish", "Neutral"
    )
    output_type = "decimal(15,2)"
    return filter_lookback(bars_with_sums, "price_date", as_of, days).select(
        "symbol",
        "price_date",
        F.col("close_price").cast(output_type),
        *(
            rounded_ratio(sums[n], counts[n], 2).cast(output_type).alias(f"sma_{n}")
            for n in (10, 50)
        ),
        trend.alias("trend_signal"),
    )


def compute_control_totals(
    prices: DataFrame, group_key: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute exact control totals per group, for reconciling a copy against its source."""
    return prices.groupBy(group_key).agg(
        F.count("*").alias("bar_count"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.sum("close_price").cast("decimal(38,4)").alias("close_total"),
        wide_sum("volume").alias("volume_total"),
        *extra_aggs,
    )


def left_join_stock_metrics(stocks: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join metrics onto stocks, setting ``trading_days`` to 0 for stocks without bars."""
    joined = stocks.join(metrics, "stock_id", "left").drop("stock_id")
    return joined.withColumn("trading_days", F.coalesce("trading_days", F.lit(0)))


def _with_stock_names(metrics: DataFrame, stocks: DataFrame) -> DataFrame:
    """Replace ``stock_id`` with the symbol and company name."""
    metric_cols = [name for name in metrics.columns if name != "stock_id"]
    joined = with_stock_columns(metrics, stocks, "symbol", "company_name")
    return joined.select("symbol", "company_name", *metric_cols)


def _rounded_stddev(value: Column) -> Column:
    """Compute the sample standard deviation of four-decimal doubles, rounded to four decimals.

    Thinly traded stocks often produce rounding ties, so the variance uses exact sums of values
    scaled by 10,000 to integers. Falls back to floating point on overflow.
    """
    scaled = F.rint(value * 10000).cast("decimal(24,0)")
    squared = F.try_multiply(scaled, scaled)
    count, total = F.count(value), F.sum(scaled)
    numerator = F.try_subtract(
        F.try_multiply(F.try_sum(squared), count), F.try_multiply(total, total)
    )
    variance = F.try_divide(numerator.cast("double"), count * (count - 1))
    exact_variance = F.when(F.count(squared) == count, variance)
    stddev = F.sqrt(F.coalesce(exact_variance, F.var_samp(value * 10000)))
    return stddev.cast("decimal(24,0)") / 10000
