"""Jobs that fetch quotes and parse API responses and staging files into raw bars."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.operators import reports
from candlemill.operators.edits import assign_keys
from candlemill.operators.skew import salted_join
from candlemill.plans import stages
from candlemill.plans.context import DEFAULT_RUN_TIME, open_target
from candlemill.session import repartition_if_small
from candlemill.sources import delimited, quotes
from candlemill.sources.replies import classify_responses
from candlemill.sources.warehouse import read_table, read_tables
from candlemill.tables import (
    API_RESPONSES,
    EXTRACTED_BARS,
    FAILED_REPLIES,
    RAW_PRICES,
    STOCKS,
    UNREADABLE_LINES,
    Table,
)

EXAMPLE_URL = "https://quotes.example/query"
LIVE_REQUEST_LIMITS = quotes.RequestLimits(calls_per_minute=60, attempts=3)

SUCCESSFUL_RESPONSES = Table(
    "good_replies", {"response_id": "bigint", "stock_id": "bigint"}
)


def active_universe(spark: SparkSession, source: str) -> DataFrame:
    """Return the active stocks to fetch quotes for, ordered by symbol."""
    return reports.get_active_universe(read_table(spark, source, STOCKS)).orderBy(
        "symbol"
    )


def build_quote_requests(
    spark: SparkSession,
    source: str,
    *,
    base_url: str = EXAMPLE_URL,
    output_size: str = "compact",
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Build one daily-series request per active stock, without the access key."""
    universe = reports.get_active_universe(read_table(spark, source, STOCKS))
    return quotes.build_requests(universe, base_url, run_time, output_size)


def fetch_and_archive_responses(
    requests: DataFrame,
    connection: quotes.Connection,
    target: str | None = None,
    *,
    access_key: str | None = None,
    limits: quotes.RequestLimits = quotes.RequestLimits(),
) -> DataFrame:
    """Send ``requests`` through ``connection`` and append the responses to the target's archive.

    Returns this run's responses, including failures. They are read back from storage so that
    downstream actions do not resend the requests.
    """
    warehouse = open_target(requests.sparkSession, target)
    responses = quotes.fetch_responses(requests, connection, access_key, limits)
    keyed_responses = assign_keys(
        responses, warehouse.read_or_empty(API_RESPONSES), "response_id"
    )
    with warehouse.release() as release:
        return release.append(API_RESPONSES, keyed_responses).read()


def fetch_live_quotes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    base_url: str,
    access_key: str,
    output_size: str = "compact",
    calls_per_minute: float = LIVE_REQUEST_LIMITS.calls_per_minute,
    attempts: int = LIVE_REQUEST_LIMITS.attempts,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Fetch and archive each active stock's daily series over HTTP, respecting rate limits."""
    requests = build_quote_requests(
        spark, source, base_url=base_url, output_size=output_size, run_time=run_time
    )
    limits = quotes.RequestLimits(calls_per_minute=calls_per_minute, attempts=attempts)
    return fetch_and_archive_responses(
        requests, quotes.HttpConnection(), target, access_key=access_key, limits=limits
    )


def extract_daily_bars(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Parse active stocks' responses into raw bars, staged as a table and as delimited files."""
    stocks, responses = read_tables(spark, source, STOCKS, API_RESPONSES)
    warehouse = open_target(spark, target)
    with warehouse.release() as release:
        stages.extract(release, responses, stocks)
        bars = release.read(EXTRACTED_BARS)
        stages.write_staging_files(
            release, stages.RAW_FILES, bars, delimited.RAW_LAYOUT
        )
    return bars


def failed_replies(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine responses with no usable series, flagging whether the stock has a successful one.

    A reload would leave stocks that have no successful response without any bars.
    """
    responses = classify_responses(
        repartition_if_small(read_table(spark, source, API_RESPONSES))
    )
    has_failed = F.col("reason").isNotNull()
    classified = responses.withColumn(
        "json_response", F.when(has_failed, F.col("json_response"))
    )
    with open_target(spark, target).release() as release:
        successful, failed = release.split(
            classified, has_failed, SUCCESSFUL_RESPONSES, FAILED_REPLIES
        )

    successful_stocks = (
        successful.read().select("stock_id", F.lit(True).alias("is_served")).distinct()
    )
    return salted_join(
        failed.read(), successful_stocks, ["stock_id"], "left", "response_id"
    ).select(
        "response_id",
        "stock_id",
        "symbol",
        "extraction_timestamp",
        "http_status_code",
        "reason",
        F.col("is_served").isNotNull().alias("has_good_reply"),
    )


def import_raw_price_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    encoding: str = "utf-8",
    line_end: str | None = None,
) -> DataFrame:
    """Append semicolon-delimited files to the raw prices table, quarantining malformed lines.

    Here ``source`` is the directory containing the text files. Returns the parsed bars.
    """
    lines = delimited.read_lines(spark, source, encoding, line_end)
    with open_target(spark, target).release() as release:
        bars, _ = release.split(
            delimited.parse_lines(lines, delimited.RAW_LAYOUT),
            set_aside=F.col("reason").isNotNull(),
            table=RAW_PRICES,
            quarantine=UNREADABLE_LINES,
            append_to=(RAW_PRICES, UNREADABLE_LINES),
        )
    return bars.read()
