"""Data quality jobs that check staged and stored data for gaps, duplicates and violations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators import cleaning, constraints, master_list, quality, series
from candlemill.operators.edits import next_id
from candlemill.plans.context import DEFAULT_RUN_TIME, open_target
from candlemill.sources.warehouse import Warehouse, read_table, read_tables
from candlemill.tables import (
    BAR_KEY,
    DAILY_PRICES,
    DERIVED_PRICE_FIELDS,
    MARKET_OVERVIEW,
    OHLC,
    QUALITY_LOG,
    RAW_PRICES,
    RUN_LOG,
    STAGED_RUNS,
    STOCK_CHANGES,
    STOCK_FACT_TABLES,
    STOCKS,
    TECHNICAL_INDICATORS,
    WAREHOUSE_TABLES,
    Table,
)

_VIOLATION_COLUMNS = ("stock_id", "symbol", "price_date", *OHLC, "extraction_timestamp")
_RUN_COLUMNS = (
    "execution_id",
    "job_name",
    "transformation_name",
    "start_time",
    "end_time",
    "duration_seconds",
    "status",
)


def table_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows in each of the six warehouse tables."""
    return quality.count_table_rows(
        _read_tables_by_name(Warehouse(spark, source), *WAREHOUSE_TABLES)
    )


def null_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count null open, close and volume values in the stored prices."""
    return quality.count_nulls(read_table(spark, source, DAILY_PRICES))


def quality_summary(spark: SparkSession, source: str) -> DataFrame:
    """Report five summary metrics on warehouse completeness."""
    return quality.summarize_quality(*read_tables(spark, source, STOCKS, DAILY_PRICES))


def find_duplicate_bar_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate (stock, date) keys in the raw bars."""
    return quality.find_duplicate_keys(read_table(spark, source, RAW_PRICES))


def nonpositive_prices(spark: SparkSession, source: str) -> DataFrame:
    """List the raw bars of known stocks that have a zero or negative price."""
    stocks, raw_bars = read_tables(spark, source, STOCKS, RAW_PRICES)
    return quality.find_nonpositive_prices(stocks, raw_bars).select(*_VIOLATION_COLUMNS)


def ohlc_violations(spark: SparkSession, source: str) -> DataFrame:
    """List the raw bars of known stocks whose high or low contradicts their other prices."""
    stocks, raw_bars = read_tables(spark, source, STOCKS, RAW_PRICES)
    return quality.find_ohlc_violations(stocks, raw_bars).select(*_VIOLATION_COLUMNS)


def check_price_constraints(spark: SparkSession, source: str) -> DataFrame:
    """Report the price table constraints that each raw bar would violate."""
    bars = read_table(spark, source, RAW_PRICES).drop("symbol")
    return constraints.check_constraints(bars, constraints.price_violations(bars))


def check_run_constraints(spark: SparkSession, source: str) -> DataFrame:
    """List stored and staged run log rows with a negative duration."""
    warehouse = Warehouse(spark, source)
    stored, staged = (
        read(table).select(F.lit(table.name).alias("table_name"), *_RUN_COLUMNS)
        for table, read in (
            (RUN_LOG, warehouse.read),
            (STAGED_RUNS, warehouse.read_or_empty),
        )
    )
    runs = stored.union(staged)
    return constraints.check_constraints(runs, constraints.run_violations(runs))


def check_stock_keys(spark: SparkSession, source: str) -> DataFrame:
    """Check pending stock inserts for missing, conflicting, duplicate and overlong values."""
    return master_list.check_new_stocks(
        *read_tables(spark, source, STOCKS, STOCK_CHANGES)
    )


def check_price_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find stored bars with a duplicate (stock, date) key or a return that overflows its type."""
    return constraints.check_keys(
        series.derive_price_fields(read_table(spark, source, DAILY_PRICES)),
        row_id="price_id",
        unique=BAR_KEY,
        required=(*BAR_KEY, "close_price"),
        types={name: DAILY_PRICES.columns[name] for name in DERIVED_PRICE_FIELDS},
    )


def check_indicator_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find stored indicator rows that violate key constraints and need a reload."""
    return constraints.check_keys(
        read_table(spark, source, TECHNICAL_INDICATORS),
        row_id="indicator_id",
        unique=(
            "stock_id",
            "indicator_date",
            "indicator_type",
            "time_period",
            "series_type",
        ),
        max_lengths={"indicator_type": 20, "series_type": 20},
        nulls_collide=True,
    )


def check_stored_keys(spark: SparkSession, source: str) -> DataFrame:
    """Check that fundamentals and prices have one row per stock and date."""
    warehouse = Warehouse(spark, source)
    overview, prices = (
        constraints.daily_key_report(warehouse.read(table), date_column).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table, date_column in (
            (MARKET_OVERVIEW, "overview_date"),
            (DAILY_PRICES, "price_date"),
        )
    )
    return overview.union(prices)


def find_orphans(spark: SparkSession, source: str) -> DataFrame:
    """Find rows whose foreign key references a missing stock or execution."""
    warehouse = Warehouse(spark, source)
    return constraints.find_orphans(
        constraints.ForeignKey(
            "stock_id",
            warehouse.read(STOCKS),
            _read_tables_by_name(warehouse, *STOCK_FACT_TABLES, RAW_PRICES),
        ),
        constraints.ForeignKey(
            "execution_id",
            warehouse.read(RUN_LOG),
            _read_tables_by_name(warehouse, QUALITY_LOG),
        ),
    )


def write_quality_log(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    execution_id: int = 0,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run null, duplicate and range checks on raw and stored bars, and log the results.

    Returns the six rows appended to the quality log.
    """
    warehouse = open_target(spark, target)
    check_results = quality.build_quality_log(
        _read_tables_by_name(Warehouse(spark, source), RAW_PRICES, DAILY_PRICES),
        execution_id,
        next_id(warehouse.read_or_empty(QUALITY_LOG), "quality_id"),
        run_time,
    )
    with warehouse.release() as txn:
        appended = txn.append(QUALITY_LOG, check_results)
    return appended.read().drop("check_description", "error_details")


def missing_trading_days(spark: SparkSession, source: str) -> DataFrame:
    """List the gaps in each stock's stored history so they can be backfilled."""
    return quality.find_missing_trading_days(read_table(spark, source, DAILY_PRICES))


def restated_bars(spark: SparkSession, source: str) -> DataFrame:
    """Find bars that changed between extractions and report the change in close price."""
    return quality.find_restated_bars(
        cleaning.valid_bars(read_table(spark, source, RAW_PRICES))
    )


def approx_feed_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Estimate daily and cumulative stock and bar counts by extraction date."""
    return quality.estimate_feed_coverage(read_table(spark, source, RAW_PRICES))


def _read_tables_by_name(warehouse: Warehouse, *tables: Table) -> dict[str, DataFrame]:
    return {table.name: warehouse.read(table) for table in tables}
