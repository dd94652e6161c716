"""Backtest technical signals as trading strategies.

A strategy is either fully invested or in cash, so its position depends only on its last order. The
backtest can therefore use a few cumulative windows instead of a loop over bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.returns import as_double
from candlemill.functions.signals import signal_score
from candlemill.operators.indicators import with_indicators
from candlemill.operators.research import SCREENED_SIGNALS
from candlemill.operators.series import CLOSE_SERIES


def backtest_signals(prices: DataFrame) -> DataFrame:
    """Backtest each signal with an initial capital of 1, on stocks whose closes are all positive.

    A bullish signal buys with all available cash, and a bearish signal closes the position. Orders
    are filled at the next close, with no transaction costs. ``worst_peak_ratio`` is the lowest
    ratio of wealth to its running peak (1 minus the maximum drawdown), and ``hold_wealth`` is the
    final value of buying and holding from the first close.
    """
    history_window = CLOSE_SERIES.history(prices)
    full_window = history_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tradable = (
        CLOSE_SERIES.only(prices)
        .withColumn("bar", F.row_number().over(history_window))
        .withColumn("least", F.min("close_price").over(full_window))
        .filter(F.col("least") > 0)
        .drop("least")
    )
    scores = [signal_score(F.col(name)).alias(name) for name in SCREENED_SIGNALS]
    orders = (
        with_indicators(tradable)
        .select("stock_id", "bar", as_double("close_price").alias("close"), *scores)
        # Shuffle before unpivot multiplies the rows; the windows and aggregation reuse the partitioning.
        .repartition("stock_id")
        .unpivot(
            ["stock_id", "bar", "close"], list(SCREENED_SIGNALS), "signal_name", "order"
        )
    )

    signal_window = Window.partitionBy("stock_id", "signal_name").orderBy("bar")
    cumulative_window = signal_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = signal_window.rowsBetween(Window.unboundedPreceding, -1)
    last_order = F.last(F.nullif("order", F.lit(0)), True).over(preceding_window)
    close, entry_price, is_long, was_long = map(
        F.col, ("close", "paid", "holds", "held")
    )
    is_entry = is_long & ~was_long
    is_exit = was_long & ~is_long
    cash = F.product(F.when(is_exit, close / entry_price).otherwise(1.0)).over(
        cumulative_window
    )
    return (
        orders.withColumn("holds", last_order.eqNullSafe(1))
        .withColumn("held", F.lag("holds", 1, False).over(signal_window))
        .withColumn(
            "paid", F.last(F.when(is_entry, close), True).over(cumulative_window)
        )
        .withColumn(
            "wealth", cash * F.when(is_long, close / entry_price).otherwise(1.0)
        )
        .withColumn("peak", F.max("wealth").over(cumulative_window))
        .groupBy("stock_id", "signal_name")
        .agg(
            F.count_if(is_entry).alias("trades"),
            F.count_if(is_exit & (close > entry_price)).alias("winning_trades"),
            F.max_by("holds", "bar").alias("is_holding"),
            F.max_by("wealth", "bar").alias("final_wealth"),
            F.min(F.col("wealth") / F.col("peak")).alias("worst_peak_ratio"),
            (F.max_by(close, "bar") / F.min_by(close, "bar")).alias("hold_wealth"),
        )
    )
