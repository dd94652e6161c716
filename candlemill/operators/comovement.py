"""Co-movement of daily returns: market beta and correlation with industry peers."""

from __future__ import annotations

from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.series import (
    CLOSE_SERIES,
    filter_active,
    filter_lookback,
    filter_lookback_with_warmup,
    with_return_pct,
    with_stock_columns,
)
from candlemill.operators.skew import salted_join
from candlemill.session import materialize

MIN_RETURNS = 20
# Returns are clamped to this percentage so that stock splits do not dominate beta.
RETURN_LIMIT = 25.0
# Industries are split into blocks of about this many stocks; a task compares two blocks at a time.
STOCKS_PER_BLOCK = 500
_RANKING_DECIMALS = 9
_PEER_SCHEMA = "stock_id long, peer_stock_id long, industry string, shared_days long, correlation double"


def market_beta(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Regress each stock's daily returns on the equal-weighted market return.

    Beta, alpha and correlation are null if the market return is constant. A stock with constant
    returns has a beta of 0 and a null correlation.
    """
    clamped = F.greatest(
        F.least("return_pct", F.lit(RETURN_LIMIT)), F.lit(-RETURN_LIMIT)
    )
    returns = (
        with_return_pct(with_stock_columns(CLOSE_SERIES.only(prices), stocks))
        .filter(F.col("return_pct").isNotNull())
        .select("stock_id", "price_date", clamped.alias("own"))
    )
    # Sum as decimals so that days with the same returns get the same mean regardless of row order.
    exact_mean = F.sum(F.col("own").cast("decimal(22,20)")).cast("double") / F.count(
        "*"
    )
    mean = F.when(_varies("own"), exact_mean).otherwise(F.min("own"))
    market_returns = returns.groupBy("price_date").agg(mean.alias("market"))

    covariance = F.covar_pop("own", "market")
    slope = F.when(
        _varies("own"), F.try_divide(covariance, F.var_pop("market"))
    ).otherwise(0.0)
    beta = F.when(_varies("market"), slope)
    correlation = F.try_divide(covariance, F.stddev_pop("own") * F.stddev_pop("market"))
    metrics = (
        # Market returns have one row per date, so they are small enough to broadcast.
        returns.join(F.broadcast(market_returns), "price_date")
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("return_count"),
            beta.alias("beta"),
            (F.avg("own") - beta * F.avg("market")).alias("alpha"),
            F.when(_varies("own") & _varies("market"), correlation).alias(
                "correlation"
            ),
        )
        .filter(F.col("return_count") >= MIN_RETURNS)
    )
    return with_stock_columns(metrics, stocks, "symbol").select(
        "stock_id", "symbol", *metrics.columns[1:]
    )


def correlated_peers(
    stocks: DataFrame,
    prices: DataFrame,
    as_of: date,
    lookback_days: int = 90,
    top_n: int = 5,
) -> DataFrame:
    """Rank each active stock's industry peers by the correlation of recent returns.

    Correlation uses the dates on which both stocks have a return. A pair needs at least
    ``MIN_RETURNS`` such dates, and neither series may be constant over them. Ties are broken by the
    lower id. Each task emits only the top peers per stock rather than all pairs.
    """
    active_stocks = filter_active(stocks).filter(F.col("industry").isNotNull())
    bars = filter_lookback_with_warmup(
        CLOSE_SERIES.only(prices), "price_date", as_of, lookback_days, 1
    )
    dated_return = F.struct(F.unix_date("price_date").alias("day"), "return_pct")
    series = (
        filter_lookback(with_return_pct(bars), "price_date", as_of, lookback_days)
        .filter(F.col("return_pct").isNotNull())
        .groupBy("stock_id", "price_date")
        .agg(F.max_by("return_pct", CLOSE_SERIES.sort_key(bars)).alias("return_pct"))
        .groupBy("stock_id")
        .agg(F.collect_list(dated_return).alias("returns"))
        .filter(F.size("returns") >= MIN_RETURNS)
        .select("stock_id", "returns.day", "returns.return_pct")
    )
    series = materialize(
        with_stock_columns(series, active_stocks, "industry"), "recent-returns"
    )

    block_counts = series.groupBy("industry").agg(
        F.ceil(F.count("*") / STOCKS_PER_BLOCK).alias("blocks")
    )
    tiled_series = (
        salted_join(series, block_counts, ["industry"], row_id="stock_id")
        .withColumn("block", F.pmod(F.xxhash64("stock_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )

    def find_tile_peers(tile: pa.Table) -> pa.Table:
        return _find_top_peers(tile, top_n)

    candidates = tiled_series.groupBy("industry", "low", "high").applyInArrow(
        find_tile_peers, _PEER_SCHEMA
    )
    rank_window = Window.partitionBy("stock_id").orderBy(
        F.round("correlation", _RANKING_DECIMALS).desc(), "peer_stock_id"
    )
    return (
        candidates.withColumn("peer_rank", F.row_number().over(rank_window))
        .filter(F.col("peer_rank") <= top_n)
        .select(
            "stock_id",
            "peer_stock_id",
            "industry",
            "peer_rank",
            "shared_days",
            "correlation",
        )
    )


def _varies(column: str) -> Column:
    return F.min(column) < F.max(column)


def _find_top_peers(tile: pa.Table, top_n: int) -> pa.Table:
    """Correlate the stocks of two blocks and return the ``top_n`` peers of each stock in both."""
    days, col_indices = np.unique(pc.list_flatten(tile["day"]), return_inverse=True)
    returns = np.full((len(tile), len(days)), np.nan)
    row_indices = np.repeat(np.arange(len(tile)), pc.list_value_length(tile["day"]))
    returns[row_indices, col_indices] = pc.list_flatten(tile["return_pct"])
    stock_ids = np.asarray(tile["stock_id"])
    block_ids = np.asarray(tile["block"])
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    left = np.flatnonzero(block_ids == low_block)
    right = np.flatnonzero(block_ids == high_block)

    shared_days, correlation = np.empty((2, len(left), len(right)))
    for i, stock_index in enumerate(left):
        shared_days[i], correlation[i] = _correlate(
            returns[stock_index], returns[right]
        )
    correlation[left[:, None] == right] = np.nan

    peer_tables = []
    sides = (left, right, shared_days, correlation), (
        right,
        left,
        shared_days.T,
        correlation.T,
    )
    for stock_indices, peer_indices, day_counts, corr_matrix in sides[
        : 1 + (low_block != high_block)
    ]:
        peer_ids = np.broadcast_to(stock_ids[peer_indices], corr_matrix.shape)
        top_indices = np.lexsort((peer_ids, -corr_matrix.round(_RANKING_DECIMALS)))[
            :, :top_n
        ]
        rows, ranks = np.nonzero(
            ~np.isnan(np.take_along_axis(corr_matrix, top_indices, axis=1))
        )
        top_pairs = rows, top_indices[rows, ranks]
        columns = {
            "stock_id": stock_ids[stock_indices[rows]],
            "peer_stock_id": peer_ids[top_pairs],
            "industry": tile["industry"].take(stock_indices[rows]),
            "shared_days": day_counts[top_pairs].astype(np.int64),
            "correlation": corr_matrix[top_pairs],
        }
        peer_tables.append(pa.table(columns))
    return pa.concat_tables(peer_tables)


def _correlate(
    stock_returns: np.ndarray, peer_returns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping day count and Pearson correlation (or NaN) with each peer."""
    overlap_mask = ~np.isnan(stock_returns + peer_returns)
    shared_days = overlap_mask.sum(axis=1)

    def demean(values: np.ndarray) -> np.ndarray:
        # Shift by the first overlapping value so that a constant series becomes exactly zero.
        first = np.take_along_axis(values, overlap_mask.argmax(axis=1)[:, None], axis=1)
        shifted = np.where(overlap_mask, values - first, 0)
        return (
            shifted - (shifted.sum(axis=1) / np.maximum(shared_days, 1))[:, None]
        ) * overlap_mask

    stock_dev = demean(np.broadcast_to(stock_returns, peer_returns.shape))
    peer_dev = demean(peer_returns)
    denominator = np.sqrt(
        (stock_dev * stock_dev).sum(axis=1) * (peer_dev * peer_dev).sum(axis=1)
    )
    denominator[(denominator == 0) | (shared_days < MIN_RETURNS)] = np.nan
    return shared_days, np.clip((stock_dev * peer_dev).sum(axis=1) / denominator, -1, 1)
