"""Spark SQL interface to the warehouse: six tables, three views and two functions."""

from __future__ import annotations

import logging
import threading
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.operators import monitoring, reports
from candlemill.operators.series import CLOSE_SERIES
from candlemill.sources.warehouse import Warehouse
from candlemill.tables import DAILY_PRICES, RUN_LOG, STOCKS, WAREHOUSE_TABLES

VIEW_NAMES = ("vw_latest_prices", "vw_stock_performance", "vw_etl_execution_summary")

# Running count and sum of a stock's closes as of a given bar.
_TOTALS_TYPE = "STRUCT<bars: BIGINT, total: DECIMAL(25,4), price_date: DATE>"

_LATEST_PRICE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION get_latest_price(wanted_symbol STRING)
RETURNS TABLE (symbol STRING, price_date DATE, close_price DECIMAL(15,4), daily_return DOUBLE)
RETURN SELECT * FROM latest_price_by_symbol WHERE symbol = wanted_symbol
"""

# Every subquery uses equality predicates so that Spark plans an equi-join. An inequality would
# pair every distinct argument with the bars of all stocks.
_LAST_BAR_COPIES = 16
_MOVING_AVERAGE_FUNCTIONS = f"""
CREATE OR REPLACE TEMPORARY FUNCTION totals_if_reached(totals {_TOTALS_TYPE}, end_date DATE)
RETURNS {_TOTALS_TYPE}
RETURN CASE WHEN totals.price_date <= end_date THEN totals END;

CREATE OR REPLACE TEMPORARY FUNCTION totals_by_day(wanted_stock BIGINT, end_date DATE, pick INT)
RETURNS {_TOTALS_TYPE}
RETURN coalesce(
    (SELECT max(totals) FROM close_totals_by_day WHERE stock_id = wanted_stock AND day = end_date),
    totals_if_reached(
        (SELECT max(totals) FROM last_close_totals WHERE stock_id = wanted_stock AND copy = pick),
        end_date
    )
);

CREATE OR REPLACE TEMPORARY FUNCTION mean_of_newest(
    wanted_stock BIGINT, reached {_TOTALS_TYPE}, period INT
)
RETURNS DOUBLE
RETURN try_divide(
    CAST(
        reached.total - coalesce(
            (
                SELECT max(totals.total) FROM close_totals
                WHERE stock_id = wanted_stock AND bars = reached.bars - period
            ),
            0
        ) AS DOUBLE
    ),
    greatest(least(reached.bars, period), 0)
);

CREATE OR REPLACE TEMPORARY FUNCTION calculate_moving_average(
    wanted_stock BIGINT, end_date DATE, period INT
)
RETURNS DOUBLE
RETURN mean_of_newest(
    wanted_stock,
    totals_by_day(wanted_stock, end_date, pmod(hash(end_date, period), {_LAST_BAR_COPIES})),
    period
)
"""


def register_sql_objects(warehouse: Warehouse) -> None:
    """Register the tables, views and functions in the session, and keep them up to date.

    They are refreshed whenever this process commits to the warehouse location, from a batch job
    or a stream. To pick up loads from other processes, see ``poll_for_loads``.
    """
    _refresh_sql_objects(warehouse, [table.name for table in WAREHOUSE_TABLES])
    warehouse.follow(_refresh_sql_objects)


@contextmanager
def poll_for_loads(warehouse: Warehouse, seconds: float = 10.0) -> Iterator[None]:
    """Register the SQL objects and poll for other processes' loads every ``seconds`` until exit."""
    stop_event = threading.Event()

    def get_table_folders(snapshot: Warehouse) -> dict[str, list[str]]:
        return {table.name: snapshot.folders(table.name) for table in WAREHOUSE_TABLES}

    def poll(seen: dict[str, list[str]]) -> None:
        while not stop_event.wait(seconds):
            try:
                latest = Warehouse(warehouse.spark, warehouse.root.location)
                current = get_table_folders(latest)
                _refresh_sql_objects(
                    latest, [name for name in current if current[name] != seen[name]]
                )
                seen = current
            except Exception:
                logging.getLogger(__name__).exception(
                    "The views may be stale; trying again."
                )

    poller = threading.Thread(
        target=poll, args=[get_table_folders(warehouse)], daemon=True
    )
    register_sql_objects(warehouse)
    poller.start()
    try:
        yield
    finally:
        stop_event.set()
        poller.join()


def register_latest_price(stocks: DataFrame, prices: DataFrame) -> None:
    """Register the table-valued function ``get_latest_price(symbol)``."""
    latest_prices = reports.get_latest_price_by_symbol(stocks, prices, for_few=True)
    latest_prices.createOrReplaceTempView("latest_price_by_symbol")
    prices.sparkSession.sql(_LATEST_PRICE_FUNCTION)


def register_moving_average(prices: DataFrame) -> None:
    """Register the SQL function ``calculate_moving_average(stock_id, end_date, period)``.

    Each call subtracts two running totals, so its cost is independent of period and history length.
    One total is looked up by date and the other by row number. To limit skew, lookups for a hot
    stock are distributed by date, and those past its last bar are salted across copies of that bar.
    """
    stock_window = CLOSE_SERIES.history(prices)
    cumulative_window = stock_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = prices.select(
        "stock_id",
        "price_date",
        F.row_number().over(stock_window).cast("bigint").alias("bars"),
        F.sum("close_price").over(cumulative_window).alias("total"),
        F.lead("price_date").over(stock_window).alias("next_date"),
    ).withColumn("totals", F.struct("bars", "total", "price_date"))
    days = F.explode(F.sequence("price_date", F.date_sub("next_date", 1))).alias("day")
    salt = F.explode(F.sequence(F.lit(0), F.lit(_LAST_BAR_COPIES - 1))).alias("copy")
    views = {
        "close_totals": running_totals.select("stock_id", "totals", "bars"),
        "close_totals_by_day": running_totals.filter("next_date > price_date").select(
            "*", days
        ),
        "last_close_totals": running_totals.filter("next_date IS NULL").select(
            "*", salt
        ),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    for statement in _MOVING_AVERAGE_FUNCTIONS.split(";"):
        prices.sparkSession.sql(statement)


def _refresh_sql_objects(warehouse: Warehouse, changed: Collection[str]) -> None:
    """Re-register the SQL objects that depend on any of the ``changed`` tables."""
    read = warehouse.read_or_empty
    for table in WAREHOUSE_TABLES:
        if table.name in changed:
            read(table).createOrReplaceTempView(table.name)
    latest, performance, executions = VIEW_NAMES
    if RUN_LOG.name in changed:
        monitoring.run_summary(read(RUN_LOG)).createOrReplaceTempView(executions)
    if STOCKS.name in changed or DAILY_PRICES.name in changed:
        stocks, prices = read(STOCKS), read(DAILY_PRICES)
        reports.get_latest_prices(stocks, prices).createOrReplaceTempView(latest)
        reports.stock_performance(stocks, prices).createOrReplaceTempView(performance)
        register_latest_price(stocks, prices)
        register_moving_average(prices)
