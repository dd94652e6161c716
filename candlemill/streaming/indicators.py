"""Indicators over a stream of bars, with each stock's running state in Spark's state store."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from candlemill.functions.dates import epoch_micros
from candlemill.functions.returns import as_double
from candlemill.operators.indicators import STANDARD_PERIODS, finalise_indicators
from candlemill.operators.running import IndicatorPeriods, RunningState
from candlemill.operators.series import CLOSE_SERIES
from candlemill.tables import PRICE_TYPE, to_ddl

# Each pandas group adds milliseconds of overhead and a stock gets only one bar per day, so stocks
# with adjacent ids share a group. Changing this value invalidates existing checkpoints.
STOCKS_PER_GROUP = 32

_STATE_SCHEMA = """
    stocks array<struct<
        stock_id: bigint, newest_day: int,
        seen: bigint, tail: array<double>, levels: map<string, double>
    >>
"""
_BAR_COLUMNS = {"stock_id": "bigint", "price_date": "int", "close_price": "double"}


def compute_running_indicators(
    bars: DataFrame,
    arrival: str | None = None,
    periods: IndicatorPeriods = STANDARD_PERIODS,
) -> DataFrame:
    """Emit each bar once, with the same indicator values as the batch operator.

    A bar ``is_late`` if a bar with a later date arrived before it. Late bars get no indicators and
    do not update the state, since that would change rows already emitted. A stock's state holds
    at most 200 closes. It never expires, because that would silently reset the averages.

    Args:
        arrival: Timestamp column that orders bars within a micro-batch, nulls last. If omitted,
            bars are ordered by date, so a bar can only be late relative to an earlier batch.
    """
    order = ["stock_id", *([arrival] if arrival else []), *CLOSE_SERIES.order(bars)]
    # Primitive numeric types map to native pandas dtypes; dates and decimals would be objects.
    numeric_columns = {
        "price_date": F.unix_date("price_date"),
        "neighbours": F.expr(f"stock_id div {STOCKS_PER_GROUP}"),
    }
    if arrival:
        numeric_columns[arrival] = F.coalesce(
            epoch_micros(F.col(arrival)), F.lit(2**63 - 1)
        )
    numeric_bars = bars.select(*order, as_double("close_price")).withColumns(
        numeric_columns
    )
    output_columns = {
        **_BAR_COLUMNS,
        "is_late": "boolean",
        **dict.fromkeys(periods.outputs, "double"),
    }
    unrounded = numeric_bars.groupBy("neighbours").applyInPandasWithState(
        partial(_update_group_state, order=order, periods=periods),
        outputStructType=to_ddl(output_columns),
        stateStructType=_STATE_SCHEMA,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return finalise_indicators(unrounded, periods).withColumns(
        {
            "price_date": F.date_from_unix_date("price_date"),
            "close_price": F.col("close_price").cast(PRICE_TYPE),
        }
    )


def _update_group_state(
    key: tuple[int],
    pieces: Iterable[pd.DataFrame],
    saved: GroupState,
    *,
    order: list[str],
    periods: IndicatorPeriods,
) -> Iterator[pd.DataFrame]:
    """Process one micro-batch for a group of stocks. Assumes at most one bar per stock and day."""
    bars = pd.concat(pieces)
    sort_indices = np.lexsort([bars[name].to_numpy() for name in reversed(order)])
    columns = {name: bars[name].to_numpy()[sort_indices] for name in _BAR_COLUMNS}
    stock_ids, days, closes = columns.values()
    is_late = np.ones(len(bars), bool)
    indicator_values = {name: np.full(len(bars), np.nan) for name in periods.outputs}
    state_by_stock = (
        {entry[0]: tuple(entry) for entry in saved.get[0]} if saved.exists else {}
    )

    for start, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(stock_ids)) + 1), len(bars)]
    ):
        stock_id = int(stock_ids[start])
        _, latest_day, *state_fields = state_by_stock.get(
            stock_id, (stock_id, days[start])
        )
        running_max_day = np.maximum(
            np.maximum.accumulate(days[start:stop]), latest_day
        )
        on_time_indices = start + np.flatnonzero(days[start:stop] == running_max_day)

        state = RunningState(*state_fields)
        for name, computed in state.advance(closes[on_time_indices], periods).items():
            indicator_values[name][on_time_indices] = computed
        is_late[on_time_indices] = False
        state_by_stock[stock_id] = (
            stock_id,
            int(running_max_day[-1]),
            state.seen,
            state.tail,
            state.levels,
        )

    saved.update((list(state_by_stock.values()),))
    yield pd.DataFrame({**columns, "is_late": is_late, **indicator_values})
