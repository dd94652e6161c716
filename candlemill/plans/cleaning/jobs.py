"""Jobs that validate and clean raw bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators import cleaning, series
from candlemill.plans import stages
from candlemill.plans.context import open_target
from candlemill.sources import delimited
from candlemill.sources.warehouse import read_table
from candlemill.tables import (
    BAR_KEY,
    CLEAN_BARS,
    DAILY_PRICES,
    OHLCV,
    RAW_PRICES,
    REJECTED_BARS,
)


def preview_clean_bars(spark: SparkSession, source: str) -> DataFrame:
    """Clean the source's raw bars and return them without writing anything."""
    return cleaning.clean_bars(
        cleaning.valid_bars(read_table(spark, source, RAW_PRICES))
    )


def clean_daily_bars(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Log invalid raw bars, deduplicate the rest by stock and day, and add changes and returns."""
    warehouse = open_target(spark, target)
    with warehouse.release() as release:
        stages.clean(release, read_table(spark, source, RAW_PRICES))
    return warehouse.read(CLEAN_BARS)


def flag_raw_bars(
    spark: SparkSession,
    source: str,
    *,
    first_year: int = cleaning.DEFAULT_YEAR_RANGE[0],
    last_year: int = cleaning.DEFAULT_YEAR_RANGE[1],
) -> DataFrame:
    """Return all validation results for each raw bar, including the optional date-range rule."""
    raw_bars = read_table(spark, source, RAW_PRICES)
    return cleaning.validate_bars(raw_bars, (first_year, last_year)).drop(*OHLCV)


def rejected_bars(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append invalid raw bars and their failed rules to the reject log, and return the log."""
    warehouse = open_target(spark, target)
    with warehouse.release() as release:
        release.append(
            REJECTED_BARS,
            cleaning.filter_invalid_bars(read_table(spark, source, RAW_PRICES)),
        )
    return warehouse.read(REJECTED_BARS).select(
        "stock_id", "symbol", "price_date", "close_price", "validation_message"
    )


def export_clean_price_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    encoding: str = "utf-8",
) -> DataFrame:
    """Write clean bars to semicolon-delimited files, then read back and return the data lines."""
    layout = delimited.CLEAN_LAYOUT
    warehouse = open_target(spark, target)
    with warehouse.release() as release:
        bars = preview_clean_bars(spark, source)
        stages.write_staging_files(release, stages.CLEAN_FILES, bars, layout, encoding)

    lines = delimited.read_lines(spark, warehouse.folders(stages.CLEAN_FILES), encoding)
    fields = F.split("line_text", delimited.SEPARATOR, 4)
    return delimited.filter_data_lines(lines, layout).select(
        fields[0].cast("bigint").alias("stock_id"),
        fields[2].cast("date").alias("price_date"),
        "line_text",
    )


def derive_price_fields(spark: SparkSession, source: str) -> DataFrame:
    """Compute the previous close, daily return, change and intraday range for each stored bar."""
    return series.derive_price_fields(read_table(spark, source, DAILY_PRICES)).select(
        *BAR_KEY,
        "previous_close",
        "price_change",
        "price_change_pct",
        "intraday_range",
        "intraday_range_pct",
        "daily_return",
    )
