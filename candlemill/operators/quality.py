"""Data quality checks for staged and stored bars. Related counts share a single table scan."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.functions.dates import time_literal
from candlemill.functions.rounding import rounded_mean, rounded_ratio
from candlemill.operators.constraints import any_violation, price_violations
from candlemill.operators.series import with_symbol
from candlemill.tables import BAR_KEY, OHLC, OHLCV

REQUIRED_COLUMNS = ("open_price", "close_price", "volume")

CHECK_DESCRIPTIONS = {
    "NULL_CHECK": "Open, close and volume are present",
    "DUPLICATE_CHECK": "A stock has one bar a day",
    "RANGE_CHECK": "Prices are positive and between low and high, and volume is not negative",
}

# 2^14 HyperLogLog registers estimate a distinct count with a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("record_count"))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def count_nulls(prices: DataFrame, table_name: str = "daily_prices") -> DataFrame:
    """Count nulls in the open, close and volume columns, including zero counts."""
    counts = [
        F.count_if(F.col(name).isNull()).alias(f"{table_name} - {name}")
        for name in REQUIRED_COLUMNS
    ]
    return prices.agg(*counts).unpivot([], None, "check_name", "null_count")


def summarize_quality(stocks: DataFrame, prices: DataFrame) -> DataFrame:
    """Return five warehouse completeness metrics, with values cast to strings."""
    per_stock = prices.groupBy("stock_id").agg(
        F.count("*").alias("bars"),
        F.count_if(_has_missing_values()).alias("incomplete"),
    )
    stock_metrics = {
        "Total Stocks": F.count("*"),
        "Active Stocks": F.count_if("is_active"),
    }
    price_metrics = {
        "Total Price Records": _sum_or_zero("bars"),
        "Avg Records per Stock": rounded_mean("bars", 2),
        "Price Records with NULLs": _sum_or_zero("incomplete"),
    }

    def to_metric_rows(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
        metric_cols = [
            value.cast("string").alias(name) for name, value in metrics.items()
        ]
        return df.agg(*metric_cols).unpivot([], None, "metric", "metric_value")

    return to_metric_rows(stocks, stock_metrics).unionByName(
        to_metric_rows(per_stock, price_metrics)
    )


def find_duplicate_keys(bars: DataFrame) -> DataFrame:
    """Return the (stock, date) keys that appear in more than one row."""
    key_counts = bars.groupBy(*BAR_KEY).agg(F.count("*").alias("duplicate_count"))
    return key_counts.filter(F.col("duplicate_count") > 1)


def find_nonpositive_prices(stocks: DataFrame, bars: DataFrame) -> DataFrame:
    """Return bars of known stocks with a non-positive price, using the master list's symbol."""
    # Use one predicate per column so that Parquet statistics can skip row groups with no matches.
    invalid_bars = bars.filter(" OR ".join(f"{name} <= 0" for name in OHLC))
    return with_symbol(invalid_bars, stocks)


def find_ohlc_violations(stocks: DataFrame, bars: DataFrame) -> DataFrame:
    """Return bars of known stocks whose high or low is inconsistent with their other prices."""
    violations = price_violations(bars)
    invalid_bars = bars.filter(
        violations["chk_high_low"]
        | violations["chk_high_is_highest"]
        | violations["chk_low_is_lowest"]
    )
    return with_symbol(invalid_bars, stocks)


def build_quality_log(
    tables: Mapping[str, DataFrame],
    execution_id: int,
    first_id: int,
    run_time: datetime,
) -> DataFrame:
    """Run null, duplicate and range checks on each bar table and return one log row per check."""
    logs = [
        _run_quality_checks(bars).withColumns(
            {
                "table_name": F.lit(name),
                "quality_id": F.col("place").cast("bigint")
                + (first_id + table_index * len(CHECK_DESCRIPTIONS)),
            }
        )
        for table_index, (name, bars) in enumerate(tables.items())
    ]
    checked = F.col("records_checked")
    failed = F.col("records_failed")
    return (
        reduce(DataFrame.unionByName, logs)
        .drop("place")
        .withColumns(
            {
                "execution_id": F.lit(execution_id).cast("bigint"),
                "records_passed": checked - failed,
                "failure_percentage": rounded_ratio(failed * 100, checked, 2).cast(
                    "decimal(5,2)"
                ),
                "error_details": F.lit(None).cast("string"),
                "check_timestamp": time_literal(run_time),
            }
        )
    )


def find_missing_trading_days(prices: DataFrame) -> DataFrame:
    """Find gaps in each stock's history: ranges of missing dates on which other stocks traded."""
    # The calendar has one row per date, which keeps the unpartitioned window and broadcasts small.
    date_window = Window.orderBy("price_date")
    calendar = (
        prices.select("price_date")
        .distinct()
        .select(
            "price_date",
            F.struct(
                F.row_number().over(date_window).alias("number"),
                F.lag("price_date").over(date_window).alias("previous"),
                F.lead("price_date").over(date_window).alias("next"),
            ).alias("day"),
        )
    )
    prev_date = F.lag("price_date").over(
        Window.partitionBy("stock_id").orderBy("price_date")
    )
    missing_days = F.col("resumed.number") - F.col("stopped.number") - 1
    return (
        prices.select(*BAR_KEY, prev_date.alias("last_seen"))
        .filter(F.datediff("price_date", "last_seen") > 1)
        .join(F.broadcast(calendar.toDF("last_seen", "stopped")), "last_seen")
        .join(F.broadcast(calendar.toDF("price_date", "resumed")), "price_date")
        .filter(missing_days > 0)
        .select(
            "stock_id",
            F.col("stopped.next").alias("gap_start"),
            F.col("resumed.previous").alias("gap_end"),
            missing_days.cast("bigint").alias("missing_days"),
        )
    )


def find_restated_bars(valid_bars: DataFrame) -> DataFrame:
    """Find bars that differ between extractions and report the range of their close prices.

    Versions and extraction timestamps are first deduplicated separately, which spreads hot keys
    (frequently extracted bars) across partitions before the final aggregation.
    """
    close = F.col("least_close")
    extracted_at = F.col("extraction_timestamp")
    deduplicated = (
        valid_bars.withColumn("close", F.col("close_price"))
        .groupingSets(
            [[*BAR_KEY, *OHLCV], [*BAR_KEY, "extraction_timestamp"]],
            *BAR_KEY,
            *OHLCV,
            "extraction_timestamp",
        )
        .agg(F.min("close").alias("least_close"))
    )
    return (
        deduplicated.groupBy(*BAR_KEY)
        .agg(
            F.count("close_price").alias("version_count"),
            F.count(extracted_at).alias("extraction_count"),
            F.min_by(close, extracted_at).alias("first_close"),
            F.max_by(close, extracted_at).alias("last_close"),
            (F.max(close) - F.min(close)).cast("decimal(15,4)").alias("close_spread"),
        )
        .filter(F.col("version_count") > 1)
    )


def estimate_feed_coverage(raw_bars: DataFrame) -> DataFrame:
    """Estimate distinct stocks and bars per extraction date, and cumulative distinct bars.

    Builds a small HyperLogLog sketch per day. A running union of the sketches gives the
    cumulative count without rescanning the bars.
    """
    bar_hash = F.when(F.col("price_date").isNotNull(), F.xxhash64(*BAR_KEY))
    daily = raw_bars.groupBy(
        F.col("extraction_timestamp").cast("date").alias("extraction_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("stock_id", _HLL_LG_CONFIG_K).alias("stocks"),
        F.hll_sketch_agg(bar_hash, _HLL_LG_CONFIG_K).alias("bars"),
    )
    cumulative_sketch = F.hll_union_agg("bars").over(Window.orderBy("extraction_date"))
    return daily.select(
        "extraction_date",
        "row_count",
        F.hll_sketch_estimate("stocks").alias("approx_stocks"),
        F.hll_sketch_estimate("bars").alias("approx_bars"),
        F.hll_sketch_estimate(cumulative_sketch).alias("approx_bars_to_date"),
    )


def summarize_ingestion(bars: DataFrame, failed_responses: DataFrame) -> DataFrame:
    """Count successful and failed responses, ingested bars and distinct dates per stock."""
    combined = bars.select(
        "stock_id", "response_id", "price_date", "extraction_timestamp"
    ).unionByName(
        failed_responses.select("stock_id", "reason"), allowMissingColumns=True
    )
    return combined.groupBy("stock_id").agg(
        F.count_distinct("response_id").alias("good_replies"),
        F.count("reason").alias("failed_replies"),
        F.count("response_id").alias("bar_count"),
        F.count_distinct("price_date").alias("day_count"),
        F.max("extraction_timestamp").alias("last_good_extraction"),
    )


def _has_missing_values() -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS))


def _sum_or_zero(column: str | Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _run_quality_checks(bars: DataFrame) -> DataFrame:
    key_counts = bars.groupBy(*BAR_KEY).agg(
        F.count("*").alias("copies"),
        F.count_if(_has_missing_values()).alias("incomplete"),
        F.count_if(any_violation(price_violations(bars))).alias("out_of_range"),
    )
    totals = key_counts.agg(
        _sum_or_zero("copies").alias("records_checked"),
        _sum_or_zero("incomplete").alias("NULL_CHECK"),
        _sum_or_zero(
            F.when(F.col("price_date").isNotNull(), F.col("copies") - 1)
        ).alias("DUPLICATE_CHECK"),
        _sum_or_zero("out_of_range").alias("RANGE_CHECK"),
    )
    check_results = [
        F.struct(
            F.lit(index).alias("place"),
            F.lit(check_type).alias("check_type"),
            F.lit(description).alias("check_description"),
            F.col(check_type).alias("records_failed"),
        )
        for index, (check_type, description) in enumerate(CHECK_DESCRIPTIONS.items())
    ]
    return totals.select("records_checked", F.inline(F.array(*check_results)))
