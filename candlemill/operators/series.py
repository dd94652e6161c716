"""Time series operations on stock bars: lagged values, latest bars, lookbacks and price changes.

Periods are measured in bars, not calendar days. Windows partitioned by stock are safe at any table
size because a stock has one bar per day, or about 25,000 rows per century. Raw bars have no such
bound, so they are deduplicated upstream to one per stock and day.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.dates import lookback_start_date
from candlemill.functions.returns import (
    as_double,
    daily_return,
    open_to_close_pct,
    percent_of,
    percent_return,
)
from candlemill.functions.rounding import round_ties_up
from candlemill.operators.skew import top_n_per_key, salted_join
from candlemill.session import is_broadcastable, materialize

# Maximum number of stock IDs in a scan's IN filter.
MAX_FILTER_STOCKS = 10_000
# Trading calendar estimates. They affect how much history is read, but never the results.
_DAYS_PER_TRADING_DAY = 1.5
_MAX_MARKET_CLOSURE_DAYS = 4


@dataclass(frozen=True)
class SeriesSpec:
    """The key, ordering and value columns of a time series table.

    Attributes:
        tie_break: Tiebreaker for rows with the same date, used only if the column is present.
    """

    key: str = "stock_id"
    date: str = "price_date"
    value: str = "close_price"
    tie_break: str = "price_id"

    def order(self, df: DataFrame) -> list[str]:
        """Return the columns that order the rows within a series."""
        return (
            [self.date, self.tie_break] if self.tie_break in df.columns else [self.date]
        )

    def sort_key(self, df: DataFrame) -> Column:
        """Encode the series order as one number, so ``min_by`` can aggregate without a sort."""
        epoch_day = F.unix_date(self.date)
        if self.tie_break not in df.columns:
            return epoch_day
        return epoch_day * Decimal(2**64) + F.col(self.tie_break)

    def history(self, df: DataFrame) -> WindowSpec:
        """Return a window partitioned by the series key and ordered oldest first."""
        return Window.partitionBy(self.key).orderBy(*self.order(df))

    def only(self, df: DataFrame) -> DataFrame:
        """Select only the key, ordering and value columns."""
        return df.select(self.key, *self.order(df), self.value)


CLOSE_SERIES = SeriesSpec()


def filter_active(stocks: DataFrame) -> DataFrame:
    """Keep the stocks where ``is_active`` is true."""
    return stocks.filter(F.col("is_active"))


def filter_by_symbols(stocks: DataFrame, symbols: Collection[str] | None) -> DataFrame:
    """Keep the stocks whose symbol is in ``symbols``, or all stocks if it is None."""
    return (
        stocks
        if symbols is None
        else stocks.filter(F.col("symbol").isin(list(symbols)))
    )


def with_stock_columns(facts: DataFrame, stocks: DataFrame, *columns: str) -> DataFrame:
    """Join stock master columns onto ``facts``, dropping unknown stocks.

    Expects at most one row per stock and day. There is no broadcast hint because the stock master
    grows with the data; Spark broadcasts it only while its estimated size is small enough.
    """
    return facts.join(stocks.select("stock_id", *columns), "stock_id")


def with_symbol(
    df: DataFrame, stocks: DataFrame, row_id: str | None = None
) -> DataFrame:
    """Set ``symbol`` from the stock master with a skew-safe join, dropping unknown stocks."""
    symbols = stocks.select("stock_id", "symbol")
    return salted_join(df.drop("symbol"), symbols, ["stock_id"], "inner", row_id)


def filter_by_stocks(
    df: DataFrame, stocks: DataFrame, row_id: str | None = None
) -> DataFrame:
    """Keep the rows for the given stocks, using a skew-safe semi join."""
    return salted_join(df, stocks.select("stock_id"), ["stock_id"], "left_semi", row_id)


def exclude_stocks(
    df: DataFrame, stocks: DataFrame, row_id: str | None = None
) -> DataFrame:
    """Drop the rows for the given stocks, using a skew-safe anti join."""
    return salted_join(df, stocks.select("stock_id"), ["stock_id"], "left_anti", row_id)


def flag_known_stocks(df: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add ``is_known``: whether the row's stock is in the stock master, active or not."""
    lookup = stocks.select("stock_id")
    match_means_known = True
    if not is_broadcastable(lookup):
        # Unknown stocks are rare, so their IDs can usually be broadcast instead.
        unknown_ids = (
            df.select("stock_id").distinct().join(lookup, "stock_id", "left_anti")
        )
        lookup = materialize(unknown_ids, "unknown-stocks")
        match_means_known = False
    joined = salted_join(
        df, lookup.withColumn("is_known", F.lit(True)), ["stock_id"], "left"
    )
    is_known = (F.col("is_known").isNotNull() == match_means_known) & F.col(
        "stock_id"
    ).isNotNull()
    return joined.withColumn("is_known", is_known)


def filter_lookback(
    df: DataFrame, date_column: str, as_of: date, days: int
) -> DataFrame:
    """Keep the rows dated on or after ``as_of`` minus ``days``; there is no upper bound."""
    return df.filter(F.col(date_column) >= lookback_start_date(as_of, days))


def get_latest_bars(
    bars: DataFrame, count: int, key: Sequence[str] = ("stock_id",)
) -> DataFrame:
    """Return the latest ``count`` bars for each stock."""
    return top_n_per_key(
        bars, key, [F.desc(name) for name in CLOSE_SERIES.order(bars)], count
    )


def prune_history(
    df: DataFrame, stocks: DataFrame, min_rows: int, date_column: str = "price_date"
) -> DataFrame:
    """Prune old history at the scan, keeping at least the latest ``min_rows`` rows per stock.

    Data is loaded one day at a time, so a task rarely sees enough rows of one stock to drop any
    before the shuffle. Two small jobs therefore run first: one finds a cutoff date that leaves most
    stocks with enough rows, and the other finds the stocks with too few. Only those stocks keep
    their full history.

    Args:
        stocks: The stocks that ``min_rows`` applies to. Others keep only their recent rows.
        date_column: A date or timestamp column. Rows where it is null are treated as the latest.
    """
    event_time = F.col(date_column)
    daily_counts = (
        df.groupBy(F.unix_date(event_time.cast("date")).alias("day")).count().dropna()
    )
    recent_days = daily_counts.orderBy(F.desc("day")).limit(3 * min_rows + 30).collect()
    counts = [count for _, count in recent_days]
    target_rows = (1.2 * min_rows + 2) * max(counts, default=0)
    cutoff_day = next(
        (
            row.day
            for row, total in zip(recent_days, accumulate(counts))
            if total >= target_rows
        ),
        None,
    )
    if cutoff_day is None:
        return df

    cutoff = F.date_from_unix_date(F.lit(cutoff_day)).cast(
        df.schema[date_column].dataType
    )
    is_recent = event_time.isNull() | (event_time >= cutoff)
    required_stocks = stocks.select("stock_id", F.lit(0).alias("held"))
    coverage = (
        required_stocks.union(df.filter(is_recent).select("stock_id", F.lit(1)))
        .groupBy("stock_id")
        .agg(((F.min("held") == 0) & (F.sum("held") < min_rows)).alias("lacks"))
    )
    return _filter_recent_with_fallback(df, is_recent, coverage)


def filter_lookback_with_warmup(
    df: DataFrame, date_column: str, as_of: date, days: int, warmup_rows: int
) -> DataFrame:
    """Keep a lookback period plus at least ``warmup_rows`` earlier rows for each stock in it.

    The warm-up date range is estimated from a typical trading calendar. One small job over the
    extended period finds the stocks with too few warm-up rows, and only those keep their full
    history.
    """
    row_date = F.col(date_column)
    warmup_days = (
        math.ceil(warmup_rows * _DAYS_PER_TRADING_DAY) + _MAX_MARKET_CLOSURE_DAYS
    )
    is_recent = row_date.isNull() | (
        row_date >= lookback_start_date(as_of, days + warmup_days)
    )
    prior_count = F.count_if(row_date < lookback_start_date(as_of, days))
    needs_history = (prior_count < warmup_rows) & (prior_count < F.count("*"))
    coverage = (
        df.filter(is_recent).groupBy("stock_id").agg(needs_history.alias("lacks"))
    )
    return _filter_recent_with_fallback(df, is_recent, coverage)


def with_previous_close(bars: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``previous_close`` from the prior bar, regardless of gaps; null on a stock's first bar.

    Args:
        partition_by: Additional window partition columns. The lag restarts in each partition.
    """
    window = Window.partitionBy(*partition_by, CLOSE_SERIES.key).orderBy(
        *CLOSE_SERIES.order(bars)
    )
    return bars.withColumn("previous_close", F.lag("close_price").over(window))


def with_daily_return(bars: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add the published ``daily_return``: a percentage rounded to four decimals, 0 if undefined."""
    return with_previous_close(bars, partition_by).withColumn(
        "daily_return", daily_return(F.col("close_price"), F.col("previous_close"))
    )


def with_return_pct(bars: DataFrame) -> DataFrame:
    """Add ``return_pct`` for statistics: unrounded, and null if undefined."""
    return with_previous_close(bars).withColumn(
        "return_pct", percent_return(F.col("close_price"), F.col("previous_close"))
    )


def get_latest_bars_with_return(
    bars: DataFrame, count: int = 1, key: Sequence[str] = ("stock_id",)
) -> DataFrame:
    """Return each stock's latest ``count`` bars, using one extra bar to compute daily returns."""
    descending_order = [F.desc(name) for name in CLOSE_SERIES.order(bars)]
    window = Window.partitionBy(*key).orderBy(*descending_order)
    return (
        get_latest_bars(bars, count + 1, key)
        .withColumns(
            {
                "_age": F.row_number().over(window),
                "previous_close": F.lead("close_price").over(window),
            }
        )
        .filter(F.col("_age") <= count)
        .withColumn(
            "daily_return", daily_return(F.col("close_price"), F.col("previous_close"))
        )
        .drop("_age")
    )


def derive_price_fields(bars: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Add previous close, daily return, open-to-close change and intraday range to every bar."""
    open_price = as_double("open_price")
    intraday_range = as_double("high_price") - as_double("low_price")
    return with_daily_return(bars, partition_by).withColumns(
        {
            "price_change": round_ties_up(as_double("close_price") - open_price),
            "price_change_pct": open_to_close_pct(),
            "intraday_range": round_ties_up(intraday_range),
            "intraday_range_pct": round_ties_up(percent_of(intraday_range, open_price)),
        }
    )


def rolling_sum(column: str, window: WindowSpec, period: int) -> Column:
    """Sum an exact numeric column over the last ``period`` rows, or all rows so far if fewer.

    Subtracting two cumulative sums costs the same for any period, whereas a sliding frame is
    recomputed for every row.
    """

    def cumulative_sum(offset: int) -> Column:
        return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, offset))

    return cumulative_sum(0) - F.coalesce(cumulative_sum(-period), F.lit(0))


def _filter_recent_with_fallback(
    df: DataFrame, is_recent: Column, coverage: DataFrame
) -> DataFrame:
    """Keep recent rows, plus the full history of stocks flagged ``lacks`` in ``coverage``."""
    fallback_stocks = coverage.filter("lacks AND stock_id IS NOT NULL").select(
        "stock_id"
    )
    id_rows = fallback_stocks.orderBy("stock_id").limit(MAX_FILTER_STOCKS + 1).collect()
    if len(id_rows) > MAX_FILTER_STOCKS:
        older_rows = filter_by_stocks(
            df.filter(~is_recent), materialize(fallback_stocks, "lacking-stocks")
        )
        return df.filter(is_recent).unionByName(older_rows)
    if id_rows:
        is_recent |= F.expr(
            f"stock_id IN ({', '.join(f'{row.stock_id}L' for row in id_rows)})"
        )
    return df.filter(is_recent)
