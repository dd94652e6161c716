"""Research over the full price history: screening, breadth, RSI episodes and return statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.returns import as_double, percent_of, percent_return
from candlemill.functions.rounding import wide_sum
from candlemill.functions.signals import crossover_event, signal_score
from candlemill.operators.indicators import rsi, sma, with_indicators
from candlemill.operators.series import (
    CLOSE_SERIES,
    filter_active,
    rolling_sum,
    with_return_pct,
    with_stock_columns,
)
from candlemill.operators.skew import salted_join
from candlemill.session import materialize

SCREENED_SIGNALS = (
    "trend_signal",
    "cross_signal",
    "macd_signal_interpretation",
    "rsi_signal",
    "bb_position",
)
RETURN_QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
CLIP_STDDEVS = 3


def screen_signals(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Score each active stock's latest signals and rank it within its sector; ties share a rank.

    There are only eleven possible scores, so ranks are derived from counts per sector and score.
    This avoids sorting an entire sector in a single task.
    """
    active_stocks = filter_active(stocks)
    closes = with_stock_columns(CLOSE_SERIES.only(prices), active_stocks)
    latest = with_indicators(_with_position(closes)).filter("is_last")
    scored = with_stock_columns(latest, active_stocks, "symbol", "sector").select(
        "symbol",
        "sector",
        "price_date",
        *SCREENED_SIGNALS,
        sum(signal_score(F.col(name)) for name in SCREENED_SIGNALS).alias("score"),
    )
    # Use a struct as the join key so that null sectors match.
    scored = materialize(scored, "scores").withColumn(
        "standing", F.struct("sector", "score")
    )

    sector_window = Window.partitionBy("standing.sector").orderBy(
        F.desc("standing.score")
    )
    rank = (F.sum("count").over(sector_window) - F.col("count") + 1).cast("int")
    ranks = (
        scored.groupBy("standing").count().select("standing", rank.alias("sector_rank"))
    )
    return salted_join(scored, ranks, ["standing"], row_id="symbol").drop("standing")


def sector_breadth(stocks: DataFrame, prices: DataFrame, period: int = 50) -> DataFrame:
    """Compute daily advancers, decliners, mean return and stocks above their SMA per sector."""
    window = CLOSE_SERIES.history(prices)
    is_above = F.col("close_price") * period > rolling_sum(
        "close_price", window, period
    )
    bars = with_return_pct(prices).withColumn(
        "is_above", F.when(F.row_number().over(window) >= period, is_above)
    )
    return (
        with_stock_columns(bars, stocks, "sector")
        .groupBy("sector", "price_date")
        .agg(
            F.count("*").alias("stock_count"),
            F.count_if(F.col("return_pct") > 0).alias("advancers"),
            F.count_if(F.col("return_pct") < 0).alias("decliners"),
            F.avg("return_pct").alias("avg_return"),
            F.count("is_above").alias(f"with_sma_{period}"),
            F.count_if("is_above").alias(f"above_sma_{period}"),
        )
    )


def compute_crossover_returns(
    prices: DataFrame, horizons: tuple[int, ...] = (5, 20)
) -> DataFrame:
    """Find golden and death crosses and compute the forward return for each horizon, in bars."""
    window = CLOSE_SERIES.history(prices)
    sma_diff = F.col("sma_50") - F.col("sma_200")
    close = as_double("close_price")
    forward_returns = [
        percent_of(F.lead(close, horizon).over(window) - close, close).alias(
            f"return_{horizon}_pct"
        )
        for horizon in horizons
    ]
    return (
        sma(CLOSE_SERIES.only(prices), (50, 200))
        .select(
            "stock_id",
            "price_date",
            crossover_event(
                sma_diff, F.lag(sma_diff).over(window), "GOLDEN", "DEATH"
            ).alias("cross_type"),
            "close_price",
            *forward_returns,
        )
        .filter(F.col("cross_type").isNotNull())
    )


def find_rsi_episodes(prices: DataFrame) -> DataFrame:
    """Group consecutive overbought or oversold bars into episodes, with length and extreme RSI."""
    signal_bars = rsi(_with_position(CLOSE_SERIES.only(prices))).filter(
        F.col("rsi_signal") != "NEUTRAL"
    )
    # Gaps and islands: position minus the per-signal row number is constant within an episode.
    signal_window = Window.partitionBy("stock_id", "rsi_signal").orderBy("position")
    is_overbought = F.col("rsi_signal") == "OVERBOUGHT"
    return (
        signal_bars.withColumn(
            "spell", F.col("position") - F.row_number().over(signal_window)
        )
        .groupBy("stock_id", "rsi_signal", "spell")
        .agg(
            F.min("price_date").alias("start_date"),
            F.max("price_date").alias("end_date"),
            F.count("*").alias("bar_count"),
            F.when(is_overbought, F.max("rsi"))
            .otherwise(F.min("rsi"))
            .alias("extreme_rsi"),
            F.bool_or("is_last").alias("is_open"),
        )
        .drop("spell")
    )


def aggregate_monthly_bars(prices: DataFrame) -> DataFrame:
    """Aggregate daily bars into monthly bars per stock, with the month-over-month return."""
    bars = prices.withColumn("place", CLOSE_SERIES.sort_key(prices))
    monthly_bars = bars.groupBy(
        "stock_id", F.trunc("price_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("trading_days"),
        F.min_by("open_price", "place").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", "place").alias("close_price"),
        wide_sum("volume").alias("volume"),
    )
    previous_close = F.lag("close_price").over(
        Window.partitionBy("stock_id").orderBy("month_start")
    )
    return monthly_bars.withColumn(
        "monthly_return_pct", percent_return(F.col("close_price"), previous_close)
    )


def estimate_return_quantiles(
    stocks: DataFrame, prices: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Estimate return quantiles per sector and year, with relative rank error ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "return_pct", list(RETURN_QUANTILES.values()), accuracy
    )
    return (
        with_stock_columns(
            with_return_pct(prices).filter(F.col("return_pct").isNotNull()),
            stocks,
            "sector",
        )
        .groupBy("sector", F.year("price_date").alias("price_year"))
        .agg(
            F.count("*").alias("return_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(RETURN_QUANTILES)
            ),
        )
    )


def compute_clipped_volatility(prices: DataFrame) -> DataFrame:
    """Compute each stock's volatility after sigma-clipping its returns until no outliers remain.

    Each stock's returns (at most one per day) are collected into an array and clipped in a UDF, so
    only one shuffle is needed regardless of the number of iterations.
    """
    clip_udf = F.arrow_udf(
        _clip_outliers,
        "kept_count bigint, rounds int, raw_volatility double, clipped_volatility double",
    )
    return (
        with_return_pct(prices)
        .groupBy("stock_id")
        .agg(
            F.count("return_pct").alias("return_count"),
            F.sort_array(F.collect_list("return_pct")).alias("returns"),
        )
        .filter(F.col("return_count") >= 2)
        .select("stock_id", "return_count", clip_udf("returns").alias("clipped"))
        .select("stock_id", "return_count", "clipped.*")
    )


def _with_position(bars: DataFrame) -> DataFrame:
    window = CLOSE_SERIES.history(bars)
    return bars.withColumns(
        {
            "position": F.row_number().over(window),
            "is_last": F.lead("price_date").over(window).isNull(),
        }
    )


def _clip_outliers(samples: pa.Array) -> pa.Array:
    """Apply vectorized sigma clipping to a batch, skipping samples once they have converged."""
    num_samples = len(samples)
    values = samples.flatten().to_numpy()
    sample_ids = np.repeat(np.arange(num_samples), samples.value_lengths().to_numpy())
    kept_counts = np.zeros(num_samples, np.int64)
    iterations = np.zeros(num_samples, np.int32)
    stddev, raw_stddev = np.zeros(num_samples), None

    while raw_stddev is None or len(values):
        counts = np.bincount(sample_ids, minlength=num_samples)
        is_active = counts > 0
        residuals = (
            values
            - np.bincount(sample_ids, values, num_samples)[sample_ids]
            / counts[sample_ids]
        )
        sum_squares = np.bincount(sample_ids, residuals**2, num_samples)
        kept_counts[is_active] = counts[is_active]
        stddev[is_active] = np.sqrt(sum_squares[is_active] / (counts[is_active] - 1))
        if raw_stddev is None:
            raw_stddev = stddev.copy()

        is_outlier = np.abs(residuals) > CLIP_STDDEVS * stddev[sample_ids]
        has_outliers = np.bincount(sample_ids[is_outlier], minlength=num_samples) > 0
        iterations += has_outliers
        remaining_mask = has_outliers[sample_ids] & ~is_outlier
        values = values[remaining_mask]
        sample_ids = sample_ids[remaining_mask]

    return pa.StructArray.from_arrays(
        [kept_counts, iterations, raw_stddev, stddev],
        ["kept_count", "rounds", "raw_volatility", "clipped_volatility"],
    )
