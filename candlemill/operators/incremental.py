"""Incremental indicator computation for new bars and bars affected by corrections.

Both paths use the standard indicator pass, so their results match a full recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators.indicators import with_indicators
from candlemill.operators.series import CLOSE_SERIES, filter_by_stocks, exclude_stocks
from candlemill.operators.skew import top_n_per_key
from candlemill.session import materialize
from candlemill.tables import BAR_INDICATORS, BAR_KEY, INDICATOR_STATES


def compute_incremental_indicators(
    prices: DataFrame, incoming: DataFrame, states: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Compute indicators for the ``incoming`` bars dated after their stock's last stored date.

    Args:
        incoming: One bar per stock and day. Backfilled or restated bars are ignored, since they
            would change rows that are already published.
        states: State saved by previous calls. A stock resumes from its state if that state covers
            exactly its stored closes; otherwise its full history is reprocessed.

    Returns:
        The new bars with their indicators, and the updated states.
    """
    is_incoming = F.col("is_incoming")
    price_date = F.col("price_date")
    stored_rows = _get_history_or_state(prices, states).withColumn(
        "is_incoming", F.lit(False)
    )
    incoming_rows = CLOSE_SERIES.only(incoming).withColumns(
        {"is_incoming": F.lit(True), "checksum": _checksum()}
    )
    combined = stored_rows.unionByName(incoming_rows, allowMissingColumns=True)
    window = CLOSE_SERIES.history(combined)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    closes = (
        combined.withColumn(
            "last_stored",
            F.max(F.when(~is_incoming, price_date)).over(unbounded_window),
        )
        .filter(
            ~is_incoming | F.coalesce(price_date > F.col("last_stored"), F.lit(True))
        )
        .withColumns(
            {
                "state": F.lag("state").over(window),
                "is_last": F.lead(price_date).over(window).isNull(),
                "checksum": F.bit_xor("checksum").over(unbounded_window),
            }
        )
        .filter(F.col("close_price").isNotNull())
        .drop("last_stored")
    )
    computed = with_indicators(closes, resumable=True).filter(
        is_incoming | F.col("is_last")
    )
    computed = materialize(computed, "new-indicators")
    return (
        computed.filter(is_incoming).select(*BAR_INDICATORS.columns),
        computed.filter("is_last").select(*INDICATOR_STATES.columns),
    )


def filter_new_bars(bars: DataFrame, prices: DataFrame) -> DataFrame:
    """Keep bars dated after their stock's last stored date, or all of them if it has no history."""
    last_dates = prices.groupBy("stock_id").agg(
        F.max("price_date").alias("last_stored")
    )
    is_new = F.coalesce(F.col("price_date") > F.col("last_stored"), F.lit(True))
    return bars.join(last_dates, "stock_id", "left").filter(is_new).drop("last_stored")


def first_changed_days(corrected: DataFrame) -> DataFrame:
    """Return each stock's ``first_changed_date``, the earliest date whose close was changed.

    Args:
        corrected: The changed bars, as returned by ``apply_corrections``.
    """
    changed = corrected.filter(F.col("close_price") != F.col("stored_close"))
    return changed.groupBy("stock_id").agg(
        F.min("price_date").alias("first_changed_date")
    )


def recompute_indicators(
    prices: DataFrame,
    corrected: DataFrame,
    extra_bars: DataFrame,
    pending_stocks: DataFrame,
) -> DataFrame:
    """Recompute the indicators of each affected stock, starting at its ``first_changed_date``.

    Args:
        corrected: Changes not yet written to ``prices``, as returned by ``apply_corrections``.
        extra_bars: Additional bars, used only for dates that are missing from ``prices``.
        pending_stocks: Other stocks to recompute, each with one or more ``first_changed_date``.
    """
    affected = (
        first_changed_days(corrected).unionByName(pending_stocks).groupBy("stock_id")
    )
    affected = affected.agg(F.min("first_changed_date").alias("first_changed_date"))
    affected = materialize(affected, "affected-stocks")
    stored = (
        CLOSE_SERIES.only(prices)
        .join(affected, "stock_id")
        .join(
            corrected.selectExpr("price_id", "close_price AS new_close"),
            "price_id",
            "left",
        )
        .withColumn("close_price", F.coalesce("new_close", "close_price"))
        .drop("new_close")
    )
    extra = CLOSE_SERIES.only(extra_bars).join(affected, "stock_id")
    extra = top_n_per_key(
        extra.join(stored, list(BAR_KEY), "anti"), BAR_KEY, ["close_price"]
    )
    recomputed = with_indicators(stored.unionByName(extra, allowMissingColumns=True))
    return recomputed.drop("price_id").filter(
        F.col("price_date") >= F.col("first_changed_date")
    )


def _checksum() -> Column:
    return F.xxhash64("price_date", "close_price")


def _get_history_or_state(prices: DataFrame, states: DataFrame | None) -> DataFrame:
    """Return each stock's saved state row if it is up to date, otherwise its stored closes."""
    closes = CLOSE_SERIES.only(prices).withColumns(
        {"checksum": _checksum(), "state": F.lit(None).cast("string")}
    )
    if states is None:
        return closes
    actual = closes.groupBy("stock_id").agg(
        F.array(F.count("*"), F.bit_xor("checksum")).alias("stored")
    )
    processed_count = F.get_json_object("state", "$.seen").cast("bigint")
    expected = states.select(
        "stock_id", F.array(processed_count, "checksum").alias("seen")
    )
    mismatched = actual.join(expected, "stock_id", "full").filter(
        "stored IS DISTINCT FROM seen"
    )
    stale = materialize(mismatched.select("stock_id"), "stale-stocks")
    return filter_by_stocks(closes, stale).unionByName(
        exclude_stocks(states, stale), allowMissingColumns=True
    )
