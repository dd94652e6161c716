"""Apply insert, update and delete requests to the stock master list.

Requests are ordered by ``changed_at``, then ``change_id``. Their net effect is computed with
aggregations, so a heavily skewed symbol is never replayed in a single task.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.constraints import check_keys
from candlemill.operators.edits import apply_updates, assign_keys, with_defaults
from candlemill.operators.skew import top_n_per_key, salted_join, with_previous_non_null
from candlemill.session import materialize
from candlemill.tables import STOCK_CHANGES, STOCK_DETAIL_COLUMNS, STOCKS

# Maximum length, in code points, of each string column in the master list.
MAX_LENGTHS = {
    "symbol": 10,
    "company_name": 255,
    "sector": 100,
    "industry": 100,
    "exchange": 50,
    "currency": 3,
}

_REQUEST_ORDER = ("changed_at", "change_id")
_DUPLICATE_SYMBOL_REASON = "ALREADY_STORED symbol"


def check_new_stocks(stocks: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every master list constraint violation in the insert requests."""
    return check_keys(
        _filter_by_change_type(changes, "INSERT").withColumns(_insert_values()),
        row_id="change_id",
        unique=["symbol"],
        required=["symbol"],
        max_lengths=MAX_LENGTHS,
        stored=stocks,
    )


def insert_stocks(
    stocks: DataFrame, changes: DataFrame, max_id: int, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the new master list rows, and the rejected requests with their reasons.

    The first valid request for an unused symbol wins. New ids follow ``max_id`` in request order.
    """
    requests = _with_is_stored(
        _filter_by_change_type(changes, "INSERT"), stocks
    ).withColumn(
        "reason",
        F.coalesce(
            _insert_rejection_reason(),
            F.when(F.col("is_stored"), _DUPLICATE_SYMBOL_REASON),
        ),
    )
    deduplicated = top_n_per_key(
        requests.filter(F.col("reason").isNull()), ["symbol"], _REQUEST_ORDER
    )
    accepted = assign_keys(
        deduplicated.withColumns(_insert_values()), max_id, "stock_id", _REQUEST_ORDER
    )

    rejected = requests.join(
        accepted.select("change_id"), "change_id", "left_anti"
    ).select(
        *STOCK_CHANGES.columns,
        F.coalesce("reason", F.lit("REPEATED symbol")).alias("reason"),
    )
    return with_defaults(accepted, STOCKS, run_time), rejected


def update_stocks(
    stocks: DataFrame, changes: DataFrame, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the full updated master list, and the rejected or unmatched requests.

    The last write wins for each column. Any stock with an accepted request has ``updated_at`` set
    to ``run_time``, even if no value changed.
    """
    requests = _filter_by_change_type(changes, "UPDATE")
    valid = requests.filter(_detail_length_violation().isNull())
    updated = apply_updates(
        stocks, valid, ["symbol"], [*STOCK_DETAIL_COLUMNS], _REQUEST_ORDER, run_time
    )

    reason = F.when(~F.col("is_stored"), "UNKNOWN symbol").otherwise(
        _detail_length_violation()
    )
    validated = (
        _with_is_stored(requests, stocks).withColumn("reason", reason).drop("is_stored")
    )
    return updated, validated.filter(F.col("reason").isNotNull())


def stocks_to_delete(stocks: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the ``stock_id`` of each stock whose symbol matches a delete request."""
    symbols = _filter_by_change_type(changes, "DELETE").select("symbol").distinct()
    return stocks.join(symbols, "symbol", "left_semi").select("stock_id")


class ReplayResult(NamedTuple):
    """A change feed's result: the updated master list, deleted stock ids and rejected requests."""

    stocks: DataFrame
    deleted: DataFrame
    refused: DataFrame


def replay_changes(
    stocks: DataFrame, changes: DataFrame, max_id: int, run_time: datetime
) -> ReplayResult:
    """Apply inserts, updates and deletes to the master list as if they ran sequentially.

    A symbol exists after any valid insert, even one rejected as a duplicate, and is absent after
    any delete. Each request is therefore validated against the latest such request before it, and
    only requests after a symbol's last delete affect the result. A reinserted symbol is a new stock
    with a new id.
    """
    change_type = F.col("change_type")
    exists_before = F.coalesce("was_listed", "is_stored")
    exists_after = F.when(change_type == "DELETE", False).when(
        (change_type == "INSERT") & _insert_rejection_reason().isNull(), True
    )
    reason = (
        F.when(~change_type.isin("INSERT", "UPDATE", "DELETE"), "UNKNOWN change_type")
        .when(
            change_type == "INSERT",
            F.coalesce(
                _insert_rejection_reason(),
                F.when(exists_before, _DUPLICATE_SYMBOL_REASON),
            ),
        )
        .when(~exists_before, "UNKNOWN symbol")
        .when(change_type == "UPDATE", _detail_length_violation())
    )
    requests = _with_is_stored(changes, stocks)
    validated = with_previous_non_null(
        requests, "was_listed", exists_after, _REQUEST_ORDER, ["symbol"]
    )
    validated = materialize(validated.withColumn("reason", reason), "judged-requests")

    sequence_key = F.struct(*_REQUEST_ORDER)
    accepted = validated.filter(F.col("reason").isNull())
    deletions = (
        _filter_by_change_type(accepted, "DELETE")
        .groupBy("symbol")
        .agg(F.max(sequence_key).alias("deleted"))
    )
    effective_changes = salted_join(
        accepted, deletions, ["symbol"], "left", "change_id"
    )
    effective_changes = effective_changes.filter(
        F.col("deleted").isNull() | (sequence_key > F.col("deleted"))
    )
    inserts = _filter_by_change_type(effective_changes, "INSERT").withColumns(
        _insert_values()
    )
    new_stocks = assign_keys(inserts, max_id, "stock_id", _REQUEST_ORDER)
    current_stocks = stocks.join(deletions, "symbol", "left_anti").select(
        *stocks.columns
    )
    current_stocks = current_stocks.unionByName(
        with_defaults(new_stocks, STOCKS, run_time)
    )
    updates = _filter_by_change_type(effective_changes, "UPDATE")
    return ReplayResult(
        apply_updates(
            current_stocks,
            updates,
            ["symbol"],
            [*STOCK_DETAIL_COLUMNS],
            _REQUEST_ORDER,
            run_time,
        ),
        stocks.join(deletions, "symbol", "left_semi").select("stock_id"),
        validated.filter(F.col("reason").isNotNull()),
    )


def _filter_by_change_type(changes: DataFrame, change_type: str) -> DataFrame:
    return changes.filter(F.col("change_type") == change_type)


def _is_given(name: str) -> Column:
    return F.array_contains("given_fields", name)


def _insert_values() -> dict[str, Column]:
    """Return the request's value, even null, for columns in ``given_fields``, else the default."""
    return {
        name: F.when(_is_given(name), F.col(name)).otherwise(STOCKS.defaults.get(name))
        for name in STOCK_DETAIL_COLUMNS
    }


def _insert_rejection_reason() -> Column:
    return F.coalesce(
        F.when(F.col("symbol").isNull(), "NOT_NULL symbol"),
        F.when(F.length("symbol") > MAX_LENGTHS["symbol"], "TOO_LONG symbol"),
        _detail_length_violation(),
    )


def _detail_length_violation() -> Column:
    return F.coalesce(
        *(
            F.when(_is_given(name) & (F.length(name) > limit), f"TOO_LONG {name}")
            for name, limit in MAX_LENGTHS.items()
            if name in STOCK_DETAIL_COLUMNS
        )
    )


def _with_is_stored(requests: DataFrame, stocks: DataFrame) -> DataFrame:
    symbols = stocks.select("symbol", F.lit(True).alias("is_stored")).distinct()
    flagged = salted_join(requests, symbols, ["symbol"], "left", row_id="change_id")
    return flagged.withColumn("is_stored", F.col("is_stored").isNotNull())
