"""Compute changes to stored bars: requested corrections and upserts from new extractions.

Both return only the changed rows, so only the affected monthly partitions need to be rewritten.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.dates import time_literal
from candlemill.functions.rounding import to_decimal
from candlemill.operators.cleaning import dedupe_bars
from candlemill.operators.constraints import any_violation, price_violations
from candlemill.operators.series import derive_price_fields, with_stock_columns
from candlemill.operators.skew import top_n_per_key
from candlemill.session import materialize, compute_num_partitions
from candlemill.sources.warehouse import rebalance_by_partition
from candlemill.tables import (
    BAR_KEY,
    DAILY_PRICES,
    DERIVED_PRICE_FIELDS,
    OHLCV,
    PRICE_CORRECTIONS,
)

# Maximum number of corrections collected into a single row.
CHUNK_SIZE = 2000
# Maximum number of bars per task when deriving returns and price changes.
BARS_PER_TASK = 500_000

_REQUEST_ORDER = ("corrected_at", "correction_id")


def compute_bar_upserts(
    prices: DataFrame,
    stocks: DataFrame,
    valid_bars: DataFrame,
    first_id: int,
    run_time: datetime,
) -> DataFrame:
    """Return the rows to upsert into ``prices``, using the latest extraction of each bar.

    ``outcome`` is ``INSERTED`` or ``UPDATED``. New ids start at ``first_id``, are not consecutive,
    and are stable only once written. Bars for stocks missing from the master list are dropped.
    """
    latest = with_stock_columns(dedupe_bars(valid_bars, latest_wins=True), stocks)
    incoming = latest.select(*BAR_KEY, F.struct(*OHLCV).alias("new"))
    is_new = F.col("price_id").isNull()
    now = time_literal(run_time)
    new_id = F.monotonically_increasing_id() + first_id
    return (
        incoming.join(prices, list(BAR_KEY), "left")
        .filter(is_new | ~F.col("new").eqNullSafe(F.struct(*OHLCV)))
        .transform(rebalance_by_partition, DAILY_PRICES.filed_by)
        .withColumns(
            {
                **{name: F.col("new")[name] for name in OHLCV},
                "price_id": F.coalesce("price_id", new_id),
                "created_at": F.when(is_new, now).otherwise(F.col("created_at")),
                "updated_at": now,
                "outcome": F.when(is_new, "INSERTED").otherwise("UPDATED"),
            }
        )
        .select(*prices.columns, "outcome")
    )


def apply_corrections(
    prices: DataFrame,
    corrections: DataFrame,
    run_time: datetime,
    chunk_size: int = CHUNK_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Apply corrections to each bar in order, rejecting those that violate a price constraint.

    Returns:
        A tuple of the corrected bars, with ``corrections_applied`` and ``stored_close``,
        and the rejected or unmatched corrections, with their ``reason``.
    """
    chunks = _replay_corrections(prices, corrections.distinct(), chunk_size)
    is_matched = F.col("price_id").isNotNull()
    patch = F.col("patch")

    latest_values = {
        name: F.max_by(patch[name], F.when(patch[name].isNotNull(), F.col("chunk")))
        for name in OHLCV
    }
    patches = (
        chunks.filter(is_matched)
        .groupBy(*prices.columns)
        .agg(
            _as_struct(latest_values).alias("patch"),
            F.sum(F.size("requests") - F.size("refused")).alias("corrections_applied"),
        )
        .filter(F.col("corrections_applied") > 0)
    )
    corrected_bars = patches.withColumns(
        {
            **{name: F.coalesce(patch[name], name) for name in OHLCV},
            "stored_close": F.col("close_price"),
            "updated_at": time_literal(run_time),
        }
    ).drop("patch")

    rejected_requests = F.filter(
        "requests",
        lambda request: ~is_matched
        | F.array_contains("refused", request["correction_id"]),
    )
    reason = F.when(is_matched, "BREAKS_PRICE_RULES").otherwise("UNKNOWN_BAR")
    rejected = chunks.select(
        *BAR_KEY, reason.alias("reason"), F.inline(rejected_requests)
    )
    return corrected_bars, rejected.select(*PRICE_CORRECTIONS.columns, "reason")


def drop_superseded_versions(
    versions: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop stored bars that are superseded by an upsert, as indicated by the ``outcome`` column.

    Unlike a join on id, this needs no shuffle if already partitioned by ``partition_cols`` and stock.
    """
    window = Window.partitionBy(*partition_cols, *BAR_KEY, "price_id").orderBy(
        F.desc("outcome")
    )
    return (
        versions.withColumn("_age", F.rank().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def with_stored_price_fields(
    prices: DataFrame, upserts: DataFrame | None = None
) -> DataFrame:
    """Recompute returns and changes in their storage types; ``is_different`` flags changed bars.

    Values that overflow their type cannot be stored. The bar is kept, and ``too_wide`` lists each
    original value and its rejection reason for quarantine. The result is partitioned by month.

    Args:
        upserts: Staged output of ``compute_bar_upserts`` to merge into ``prices``.
    """
    versions = prices.withColumn("outcome", F.lit(None).cast("string"))
    if upserts is None:
        bars = _partition_by_month_with_previous_close(versions)
    else:
        bars = drop_superseded_versions(
            _partition_by_month_with_previous_close(versions.unionByName(upserts)),
            ["_month"],
        )
    is_stale = F.col("stored") != F.struct(*DERIVED_PRICE_FIELDS)
    cast_fields = {
        c: to_decimal(F.col(c), DAILY_PRICES.columns[c]) for c in DERIVED_PRICE_FIELDS
    }
    overflows = [
        F.when(
            F.col(name).isNotNull() & value.isNull(),
            _as_struct(
                {"rejected_value": F.col(name), "reason": F.lit(f"TOO_WIDE {name}")}
            ),
        )
        for name, value in cast_fields.items()
    ]
    return (
        derive_price_fields(
            bars.withColumn("stored", F.struct(*DERIVED_PRICE_FIELDS)), ["_month"]
        )
        .filter(F.trunc("price_date", "month").eqNullSafe(F.col("_month")))
        .withColumns({**cast_fields, "too_wide": F.array_compact(F.array(*overflows))})
        .withColumn("is_different", is_stale | F.col("outcome").isNotNull())
        .select(*prices.columns, "too_wide", "is_different")
    )


def _partition_by_month_with_previous_close(versions: DataFrame) -> DataFrame:
    """Partition bars by ``_month`` and stock, adding a row with the previous close to each group.

    A single shuffle then covers both the return calculation and the month-partitioned write.
    """
    keys = ["_month", "stock_id"]
    order = ["price_date", "price_id", "outcome"]
    bars = versions.withColumn("_month", F.trunc("price_date", "month"))
    last_bars = top_n_per_key(
        bars.select(*keys, *order, "close_price"), keys, list(map(F.desc, order))
    )
    next_month = F.lead("_month").over(Window.partitionBy("stock_id").orderBy("_month"))
    prev_closes = last_bars.withColumn("_month", next_month).filter(
        F.col("_month").isNotNull()
    )
    num_partitions = compute_num_partitions(versions, BARS_PER_TASK)
    return bars.unionByName(prev_closes, allowMissingColumns=True).repartitionByRange(
        num_partitions, *keys
    )


def _replay_corrections(
    prices: DataFrame, corrections: DataFrame, chunk_size: int
) -> DataFrame:
    """Return each bar's corrections in bounded chunks, with each chunk's patch and rejected ids.

    Most bars have a single chunk. Multiple chunks are replayed in parallel from an assumed initial
    state, then replayed with the actual output of the preceding chunks until the states converge.
    Each iteration finalises at least one more chunk, and in practice nearly all of them, because
    a few corrections are enough to overwrite any earlier state.
    """
    has_hot_keys = (
        not corrections.groupBy(*BAR_KEY)
        .count()
        .filter(F.col("count") > chunk_size)
        .isEmpty()
    )
    target_bars = prices.join(
        corrections.select(*BAR_KEY).distinct(), list(BAR_KEY), "left_semi"
    )
    if has_hot_keys:
        order = (*BAR_KEY, *_REQUEST_ORDER)
        corrections = corrections.repartitionByRange(*order).sortWithinPartitions(
            *order
        )
    chunk_id = (
        F.expr(f"monotonically_increasing_id() div {chunk_size}")
        if has_hot_keys
        else F.lit(0)
    )
    sorted_requests = F.sort_array(F.collect_list(F.struct(*_REQUEST_ORDER, *OHLCV)))
    chunks = (
        corrections.withColumn("chunk", chunk_id)
        .groupBy(*BAR_KEY, "chunk")
        .agg(sorted_requests.alias("requests"))
        .join(target_bars, list(BAR_KEY), "left")
        .withColumn("inherited", _empty_patch())
    )
    chunks = materialize(_replay_chunks(chunks), "corrections")

    preceding_window = (
        Window.partitionBy(*BAR_KEY, "price_id")
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_patch = {
        name: F.last(F.col("patch")[name], True).over(preceding_window)
        for name in OHLCV
    }
    while has_hot_keys:
        stale_chunks = (
            chunks.filter(F.col("price_id").isNotNull())
            .withColumn("actual", _as_struct(prior_patch))
            .filter(~F.col("actual").eqNullSafe(F.col("inherited")))
            .select("price_id", "chunk", "actual")
        )
        if stale_chunks.isEmpty():
            break
        to_replay = chunks.drop("inherited").join(stale_chunks, ["price_id", "chunk"])
        unchanged = chunks.join(stale_chunks, ["price_id", "chunk"], "left_anti")
        replayed = _replay_chunks(to_replay.withColumnRenamed("actual", "inherited"))
        chunks = materialize(unchanged.unionByName(replayed), "corrections")
    return chunks


def _replay_chunks(chunks: DataFrame) -> DataFrame:
    """Apply each chunk's corrections, starting from the stored bar plus its ``inherited`` patch."""

    def apply_request(state: Column, request: Column) -> Column:
        patch = {
            name: F.coalesce(request[name], state["patch"][name]) for name in OHLCV
        }
        bar = {
            name: F.coalesce(patch[name], F.col("inherited")[name], name)
            for name in OHLCV
        }
        rejected_ids = F.array_append(state["refused"], request["correction_id"])
        rejected_state = _as_struct({"patch": state["patch"], "refused": rejected_ids})
        accepted_state = _as_struct(
            {"patch": _as_struct(patch), "refused": state["refused"]}
        )
        return F.when(any_violation(price_violations(bar)), rejected_state).otherwise(
            accepted_state
        )

    initial_state = _as_struct(
        {"patch": _empty_patch(), "refused": F.array().cast("array<bigint>")}
    )
    final_state = F.inline(
        F.array(F.aggregate("requests", initial_state, apply_request))
    )
    return chunks.drop("patch", "refused").select("*", final_state)


def _empty_patch() -> Column:
    return _as_struct(
        {name: F.lit(None).cast(DAILY_PRICES.columns[name]) for name in OHLCV}
    )


def _as_struct(fields: Mapping[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
