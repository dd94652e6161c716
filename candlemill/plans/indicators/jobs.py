"""Jobs that compute technical indicators over the full history or update them incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import cleaning, incremental, indicators, price_changes
from candlemill.operators.series import CLOSE_SERIES
from candlemill.plans import stages
from candlemill.plans.context import DEFAULT_RUN_TIME, open_target
from candlemill.session import run_concurrently, materialize
from candlemill.sources.delimited import WIDE_LAYOUT, read_delimited
from candlemill.sources.warehouse import Warehouse, read_table, read_tables
from candlemill.tables import (
    BAR_INDICATORS,
    BAR_KEY,
    CLEAN_BARS,
    DAILY_PRICES,
    HANDLED_CORRECTIONS,
    INDICATOR_STATES,
    LATE_BARS,
    PENDING_REPAIRS,
    PRICE_CORRECTIONS,
    RAW_PRICES,
)

# Subset of columns returned by the incremental jobs; the table stores all nineteen indicators.
SUMMARY_COLUMNS = (
    "close_price",
    "sma_50",
    "sma_200",
    "ema_12",
    "ema_26",
    "macd_line",
    "macd_signal",
    "rsi",
    "bb_upper",
    "bb_lower",
)


def compute_sma_signals(spark: SparkSession, source: str) -> DataFrame:
    """Compute the 10, 20, 50 and 200-bar simple moving averages with trend and cross signals."""
    return _drop_input_columns(indicators.sma(_read_closes(spark, source)))


def compute_ema_series(spark: SparkSession, source: str) -> DataFrame:
    """Compute the 12 and 26-bar exponential moving averages over each stock's full history."""
    return _drop_input_columns(indicators.ema(_read_closes(spark, source)))


def compute_macd_signals(spark: SparkSession, source: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram, with bullish and bearish signals."""
    return _drop_input_columns(indicators.macd(_read_closes(spark, source)))


def compute_rsi_signals(spark: SparkSession, source: str) -> DataFrame:
    """Compute the 14-bar relative strength index, with overbought and oversold signals."""
    return _drop_input_columns(indicators.rsi(_read_closes(spark, source)))


def compute_bollinger_bands(spark: SparkSession, source: str) -> DataFrame:
    """Compute 20-bar Bollinger bands at two standard deviations, with width and close position."""
    return _drop_input_columns(
        indicators.with_bollinger_bands(_read_closes(spark, source))
    )


def compute_indicator_table(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    encoding: str = "utf-8",
) -> DataFrame:
    """Clean the raw bars, add all indicators and write 31-column semicolon-delimited files.

    Returns a DataFrame read back from the written files.
    """
    warehouse = open_target(spark, target)
    with warehouse.release() as txn:
        stages.clean(txn, read_table(spark, source, RAW_PRICES))
        wide = indicators.build_indicator_table(txn.read(CLEAN_BARS))
        stages.write_staging_files(txn, stages.WIDE_FILES, wide, WIDE_LAYOUT, encoding)
    return read_delimited(
        spark, warehouse.folders(stages.WIDE_FILES), WIDE_LAYOUT, encoding
    )


def append_new_indicators(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append indicators for the raw bars that are newer than each stock's stored history.

    A stock's series combines its stored closes, those appended by earlier runs and the new ones,
    so bars may arrive in any number of batches. Each stock's indicator state is persisted in the
    target for later runs to resume from. A bar that arrives after a later one was appended goes to
    ``late_bars`` for ``repair_indicators``. Returns the rows appended by this run.
    """
    prices, raw = read_tables(spark, source, DAILY_PRICES, RAW_PRICES)
    incoming = cleaning.dedupe_bars(cleaning.valid_bars(raw))
    warehouse = open_target(spark, target)
    history, states = CLOSE_SERIES.only(prices), None
    if warehouse.holds(INDICATOR_STATES):
        states = warehouse.read(INDICATOR_STATES)
    if has_indicator_table := warehouse.holds(BAR_INDICATORS):
        prior_closes = incremental.filter_new_bars(
            warehouse.read(BAR_INDICATORS), prices
        )
        prior_closes = materialize(CLOSE_SERIES.only(prior_closes), "appended-closes")
        history = history.unionByName(prior_closes, allowMissingColumns=True)
    new_rows, new_states = incremental.compute_incremental_indicators(
        history, incoming, states
    )

    with warehouse.release() as txn:
        appended, _ = run_concurrently(
            spark,
            lambda: txn.append(BAR_INDICATORS, new_rows),
            lambda: txn.merge(INDICATOR_STATES, new_states, ["stock_id"]),
        )
        if has_indicator_table:
            processed = prior_closes.union(CLOSE_SERIES.only(new_rows)).union(
                txn.read(LATE_BARS)
            )
            new_bars = incremental.filter_new_bars(incoming, prices)
            txn.append(LATE_BARS, new_bars.join(processed, list(BAR_KEY), "left_anti"))
    return appended.read().select(*BAR_KEY, *SUMMARY_COLUMNS)


def repair_indicators(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Recompute and upsert the indicators affected by corrections or late-arriving bars.

    Can run before or after ``apply_price_corrections``: pending corrections are applied here
    without persisting the prices, and those already applied are tracked in ``PENDING_REPAIRS``.
    Prices come from the target if it has any, otherwise from the source. Returns each affected
    stock's rows from its first changed date onward.
    """
    warehouse = open_target(spark, target)
    price_store = (
        warehouse if warehouse.holds(DAILY_PRICES) else Warehouse(spark, source)
    )
    prices = price_store.read(DAILY_PRICES)
    handled = price_store.read_or_empty(HANDLED_CORRECTIONS)
    pending = read_table(spark, source, PRICE_CORRECTIONS).join(
        handled, "correction_id", "anti"
    )
    corrected, _ = price_changes.apply_corrections(prices, pending, DEFAULT_RUN_TIME)

    late_bars = warehouse.read_or_empty(LATE_BARS)
    extra_closes = CLOSE_SERIES.only(warehouse.read_or_empty(BAR_INDICATORS)).union(
        late_bars
    )
    repair_keys = price_store.read_or_empty(PENDING_REPAIRS).union(
        late_bars.select(*BAR_KEY)
    )
    recomputed = incremental.recompute_indicators(
        prices, corrected, extra_closes, repair_keys
    )
    with warehouse.release() as txn:
        merge_result = txn.merge(BAR_INDICATORS, recomputed, BAR_KEY)
        if warehouse.holds(PENDING_REPAIRS):
            txn.replace(PENDING_REPAIRS, repair_keys.limit(0))
    return merge_result.changed.read().select(
        *BAR_KEY, "first_changed_date", *SUMMARY_COLUMNS
    )


def _read_closes(spark: SparkSession, source: str) -> DataFrame:
    return CLOSE_SERIES.only(read_table(spark, source, DAILY_PRICES))


def _drop_input_columns(df: DataFrame) -> DataFrame:
    return df.drop(CLOSE_SERIES.tie_break, CLOSE_SERIES.value)
