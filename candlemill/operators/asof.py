"""Point-in-time (as-of) lookups on stock data.

Spark has no as-of join, and a range join would pair each lookup with its stock's entire history.
Instead, lookups are unioned with the bars, sorted by date and resolved with running aggregates.
This takes a single shuffle regardless of period length.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from candlemill.functions.dates import time_literal
from candlemill.functions.returns import as_double
from candlemill.functions.rounding import rounded_ratio
from candlemill.operators.series import CLOSE_SERIES
from candlemill.operators.skew import top_n_per_key, salt_hot_keys, salted_join
from candlemill.session import compute_num_partitions
from candlemill.tables import PRICE_TYPE

# A stock with more lookups than this has its history replicated across several tasks.
LOOKUPS_PER_REPLICA = 5000
# An overview task holds its bars and snapshots in four sort orders at once.
OVERVIEW_ROWS_PER_TASK = 250_000

DAYS_IN_52_WEEKS = 364
OVERVIEW_FIGURES = ("week_52_high", "week_52_low", "moving_avg_50", "moving_avg_200")

# Sort order of timeline rows with the same date.
_BEFORE_BARS, _BAR, _AFTER_BARS = range(3)


def moving_average_asof(prices: DataFrame, lookups: DataFrame) -> DataFrame:
    """For each lookup, average its stock's last ``time_period`` closes as of ``end_date``.

    Adds ``bars_used`` and ``moving_average``. A period that is null or exceeds the history uses all
    bars; a period below 1 uses none. Cost is independent of the period, because the sum is the
    difference of two running totals.
    """
    salted_lookups, bars = salt_hot_keys(
        lookups,
        CLOSE_SERIES.only(prices),
        ["stock_id"],
        "lookup_id",
        LOOKUPS_PER_REPLICA,
    )
    timeline = _build_timeline(
        bars, salted_lookups.withColumn("price_date", F.col("end_date")), _AFTER_BARS
    )
    is_lookup = F.col("kind") == _AFTER_BARS
    bars_used = F.when(
        is_lookup, F.greatest(F.least("bars_so_far", "time_period"), F.lit(0))
    )

    # A second sort places each lookup just before the first bar of its period.
    period_start_window = Window.partitionBy("stock_id", "_salt").orderBy(
        F.col("bars_so_far") - F.col("bars_used"), "kind"
    )
    preceding_sum = F.sum("close_price").over(
        period_start_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    period_sum = (F.col("total") - F.coalesce(preceding_sum, F.lit(0))).cast("double")
    return (
        _with_running_totals(timeline, "_salt")
        .withColumn("bars_used", bars_used.otherwise(0))
        .withColumn("moving_average", F.try_divide(period_sum, "bars_used"))
        .filter(is_lookup)
        .select(*lookups.columns, "bars_used", "moving_average")
    )


def valuation_history(prices: DataFrame, overview: DataFrame) -> DataFrame:
    """Compute each bar's valuation metrics from the latest company snapshot as of its date.

    Snapshots are used whole: null fields are not forward-filled from older snapshots.
    """
    fundamentals = F.struct(
        "overview_date", "shares_outstanding", "eps", "dividend_per_share"
    )
    snapshots = top_n_per_key(
        overview, ["stock_id", "overview_date"], [F.desc("overview_id")]
    ).select(
        "stock_id",
        F.col("overview_date").alias("price_date"),
        fundamentals.alias("snapshot"),
    )
    bars = prices.select("stock_id", "price_date", "close_price")
    timeline = _build_timeline(bars, snapshots, _BEFORE_BARS)

    close = as_double("close_price")
    earnings = as_double("snapshot.eps")
    dividend = as_double("snapshot.dividend_per_share")
    return (
        timeline.withColumn(
            "snapshot", F.last("snapshot", True).over(_cumulative_window(timeline))
        )
        .filter(F.col("kind") == _BAR)
        .select(
            "stock_id",
            "price_date",
            "snapshot.overview_date",
            (close * F.col("snapshot.shares_outstanding")).alias("market_value"),
            F.when(earnings > 0, close / earnings).alias("price_to_earnings"),
            F.when(close > 0, 100 * dividend / close).alias("dividend_yield_pct"),
        )
    )


def refresh_overview(
    overview: DataFrame, prices: DataFrame, run_time: datetime
) -> DataFrame:
    """Recompute each snapshot's 52-week range and 50- and 200-bar moving averages as of its date.

    Dates are bucketed into 52-week blocks, so any 52-week period is a suffix of one block plus a
    prefix of the next. A marker row for each part reads its running min and max, which is far
    cheaper than rescanning a sliding frame for every bar.
    """
    endpoints = F.array(
        _marker(F.date_sub("overview_date", DAYS_IN_52_WEEKS - 1), _BEFORE_BARS),
        _marker(F.col("overview_date"), _AFTER_BARS),
    )
    markers = (
        overview.select("stock_id", "overview_date")
        .distinct()
        .select("*", F.inline(endpoints))
    )
    bars = prices.select(
        "stock_id",
        *CLOSE_SERIES.order(prices),
        "high_price",
        "low_price",
        "close_price",
    )
    num_partitions = compute_num_partitions(
        prices.select().union(overview.select()), OVERVIEW_ROWS_PER_TASK
    )
    timeline = _build_timeline(bars, markers).repartition(num_partitions, "stock_id")
    timeline = _with_running_totals(timeline).withColumn(
        "block", F.floor(F.unix_date("price_date") / DAYS_IN_52_WEEKS)
    )

    block_window = Window.partitionBy("stock_id", "block")
    prefix_window = block_window.orderBy("price_date", "kind")
    suffix_window = block_window.orderBy(F.desc("price_date"), F.desc("kind"))
    is_end_marker = F.col("kind") == _AFTER_BARS

    def aggregate_in_block(agg: Column) -> Column:
        return F.when(is_end_marker, agg.over(prefix_window)).otherwise(
            agg.over(suffix_window)
        )

    def compute_moving_average(period: int) -> Column:
        position_window = Window.partitionBy("stock_id").orderBy("bars_so_far")
        preceding_window = position_window.rangeBetween(
            Window.unboundedPreceding, -period
        )
        period_sum = F.col("total") - F.coalesce(
            F.sum("close_price").over(preceding_window), F.lit(0)
        )
        return F.when(
            is_end_marker,
            rounded_ratio(period_sum, F.least("bars_so_far", F.lit(period)), 4),
        )

    metrics = (
        timeline.select(
            "stock_id",
            "overview_date",
            aggregate_in_block(F.max("high_price")).alias("high"),
            aggregate_in_block(F.min("low_price")).alias("low"),
            compute_moving_average(50).alias("mean_50"),
            compute_moving_average(200).alias("mean_200"),
        )
        .filter(F.col("overview_date").isNotNull())
        .groupBy("stock_id", "overview_date")
        .agg(
            F.max("high").alias("week_52_high"),
            F.min("low").alias("week_52_low"),
            F.max("mean_50").cast(PRICE_TYPE).alias("moving_avg_50"),
            F.max("mean_200").cast(PRICE_TYPE).alias("moving_avg_200"),
        )
    )
    snapshots = overview.drop(*OVERVIEW_FIGURES)
    refreshed = salted_join(
        snapshots, metrics, ["stock_id", "overview_date"], "left", row_id="overview_id"
    )
    return refreshed.withColumn("updated_at", time_literal(run_time))


def _marker(price_date: Column, kind: int) -> Column:
    return F.struct(price_date.alias("price_date"), F.lit(kind).alias("kind"))


def _build_timeline(
    bars: DataFrame, markers: DataFrame, kind: int | None = None
) -> DataFrame:
    """Union bars with dated markers. If ``kind`` is None, ``markers`` must have that column."""
    if kind is not None:
        markers = markers.withColumn("kind", F.lit(kind))
    return bars.withColumn("kind", F.lit(_BAR)).unionByName(
        markers, allowMissingColumns=True
    )


def _cumulative_window(timeline: DataFrame, *extra_keys: str) -> WindowSpec:
    date_col, *tiebreakers = CLOSE_SERIES.order(timeline)
    window = Window.partitionBy("stock_id", *extra_keys).orderBy(
        date_col, "kind", *tiebreakers
    )
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _with_running_totals(timeline: DataFrame, *extra_keys: str) -> DataFrame:
    window = _cumulative_window(timeline, *extra_keys)
    return timeline.withColumns(
        {
            "bars_so_far": F.count("close_price").over(window),
            "total": F.sum("close_price").over(window),
        }
    )
