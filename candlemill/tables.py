"""Explicit schemas for every table that the jobs read or write. Schemas are never inferred.

A *bar* is one stock's open, high, low, close and volume on one trading day.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

PRICE_TYPE = "decimal(15,4)"
TIMESTAMP_TYPE = "timestamp_ntz"

BAR_KEY = ("stock_id", "price_date")
OHLC = ("open_price", "high_price", "low_price", "close_price")
OHLCV = (*OHLC, "volume")
DERIVED_PRICE_FIELDS = ("price_change", "price_change_pct", "daily_return")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and SQL types as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        columns: Ordered mapping of column name to SQL type.
        filed_by: Partition column name and the integer SQL expression for it, for large tables.
        sorted_by: Sort order within each file, if guaranteed.
        defaults: Non-null default values for columns omitted on insert.
    """

    name: str
    columns: Mapping[str, str]
    filed_by: tuple[str, str] | None = None
    sorted_by: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def id_column(self) -> str:
        """The first column, which is the surrogate key in warehouse tables."""
        return next(iter(self.columns))

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return to_ddl(self.columns)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that select the declared columns and cast them to their declared types."""
        return [
            f"CAST({name} AS {sql_type}) AS {name}"
            for name, sql_type in self.columns.items()
        ]


def _columns_of_type(sql_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, sql_type)


def partition_by_month(date_column: str) -> tuple[str, str]:
    """Return a spec that partitions by the month of a date column, e.g. ``month=202506``."""
    return "month", f"year({date_column}) * 100 + month({date_column})"


_OHLCV_COLUMNS = {**_columns_of_type(PRICE_TYPE, *OHLC), "volume": "bigint"}
_AUDIT_COLUMNS = _columns_of_type(TIMESTAMP_TYPE, "created_at", "updated_at")
_RUN_COUNTERS = (
    "records_read",
    "records_processed",
    "records_inserted",
    "records_updated",
    "records_rejected",
)
_CHECK_COUNTERS = ("records_checked", "records_passed", "records_failed")

STOCK_DETAIL_COLUMNS = {
    **_columns_of_type(
        "string", "company_name", "sector", "industry", "exchange", "currency"
    ),
    "is_active": "boolean",
}

INDICATOR_COLUMNS = {
    **_columns_of_type("double", "sma_10", "sma_20", "sma_50", "sma_200"),
    **_columns_of_type("string", "trend_signal", "cross_signal"),
    **_columns_of_type(
        "double", "ema_12", "ema_26", "macd_line", "macd_signal", "macd_histogram"
    ),
    "macd_signal_interpretation": "string",
    "rsi": "double",
    "rsi_signal": "string",
    **_columns_of_type("double", "bb_middle", "bb_upper", "bb_lower", "bb_width"),
    "bb_position": "string",
}

# The six warehouse tables.

STOCKS = Table(
    "stocks",
    {
        "stock_id": "bigint",
        "symbol": "string",
        **STOCK_DETAIL_COLUMNS,
        **_AUDIT_COLUMNS,
    },
    defaults={"currency": "USD", "is_active": True},
)

DAILY_PRICES = Table(
    "daily_prices",
    {
        "price_id": "bigint",
        "stock_id": "bigint",
        "price_date": "date",
        **_columns_of_type(PRICE_TYPE, *OHLC, "adjusted_close"),
        "volume": "bigint",
        "daily_return": "decimal(10,6)",
        "price_change": PRICE_TYPE,
        "price_change_pct": "decimal(10,4)",
        **_AUDIT_COLUMNS,
    },
    filed_by=partition_by_month("price_date"),
)

TECHNICAL_INDICATORS = Table(
    "technical_indicators",
    {
        "indicator_id": "bigint",
        "stock_id": "bigint",
        "indicator_date": "date",
        "indicator_type": "string",
        "indicator_value": PRICE_TYPE,
        "time_period": "int",
        "series_type": "string",
        "created_at": TIMESTAMP_TYPE,
    },
    filed_by=partition_by_month("indicator_date"),
)

MARKET_OVERVIEW = Table(
    "market_overview",
    {
        "overview_id": "bigint",
        "stock_id": "bigint",
        "overview_date": "date",
        "market_cap": "bigint",
        "pe_ratio": "decimal(10,4)",
        "peg_ratio": "decimal(10,4)",
        "book_value": PRICE_TYPE,
        "dividend_per_share": "decimal(10,4)",
        "dividend_yield": "decimal(10,6)",
        "eps": "decimal(10,4)",
        "revenue_per_share": PRICE_TYPE,
        "profit_margin": "decimal(10,6)",
        **_columns_of_type(
            PRICE_TYPE, "week_52_high", "week_52_low", "moving_avg_50", "moving_avg_200"
        ),
        "shares_outstanding": "bigint",
        **_AUDIT_COLUMNS,
    },
)

RUN_LOG = Table(
    "etl_execution_log",
    {
        "execution_id": "bigint",
        **_columns_of_type(
            "string", "job_name", "transformation_name", "execution_type"
        ),
        **_columns_of_type(TIMESTAMP_TYPE, "start_time", "end_time"),
        "duration_seconds": "int",
        "status": "string",
        **_columns_of_type("bigint", *_RUN_COUNTERS),
        **_columns_of_type(
            "string", "error_message", "error_stacktrace", "server_name"
        ),
        "created_at": TIMESTAMP_TYPE,
        "run_id": "string",
        "attempt": "int",
    },
    defaults=dict.fromkeys(_RUN_COUNTERS, 0),
)

QUALITY_LOG = Table(
    "data_quality_log",
    {
        "quality_id": "bigint",
        "execution_id": "bigint",
        **_columns_of_type("string", "table_name", "check_type", "check_description"),
        **_columns_of_type("bigint", *_CHECK_COUNTERS),
        "failure_percentage": "decimal(5,2)",
        "error_details": "string",
        "check_timestamp": TIMESTAMP_TYPE,
    },
)

STOCK_FACT_TABLES = (DAILY_PRICES, TECHNICAL_INDICATORS, MARKET_OVERVIEW)
WAREHOUSE_TABLES = (STOCKS, *STOCK_FACT_TABLES, RUN_LOG, QUALITY_LOG)

# Input tables.

API_RESPONSES = Table(
    "api_responses",
    {
        "response_id": "bigint",
        "stock_id": "bigint",
        "symbol": "string",
        "extraction_timestamp": TIMESTAMP_TYPE,
        "http_status_code": "bigint",
        "response_time_ms": "bigint",
        "json_response": "string",
    },
)

_RAW_BAR_COLUMNS = {
    "stock_id": "bigint",
    "symbol": "string",
    "price_date": "string",
    **_OHLCV_COLUMNS,
    "extraction_timestamp": TIMESTAMP_TYPE,
}

EXTRACTED_BARS = Table("extracted_bars", {"response_id": "bigint", **_RAW_BAR_COLUMNS})

# Bars from all ingestion paths: API extracts, plus rows appended by file imports.
RAW_PRICES = Table("raw_prices", _RAW_BAR_COLUMNS)

STAGING_LINES = Table(
    "staging_lines", {"file_name": "string", "line_no": "bigint", "line_text": "string"}
)

STAGED_RUNS = Table(
    "staged_runs",
    {
        "execution_id": "bigint",
        **_columns_of_type(
            "string", "job_name", "transformation_name", "execution_type"
        ),
        **_columns_of_type(TIMESTAMP_TYPE, "start_time", "end_time"),
        "duration_seconds": "int",
        **_columns_of_type("string", "status", "server_name"),
    },
)

STOCK_CHANGES = Table(
    "stock_changes",
    {
        "change_id": "bigint",
        "change_type": "string",
        "symbol": "string",
        **STOCK_DETAIL_COLUMNS,
        "given_fields": "array<string>",
        "changed_at": TIMESTAMP_TYPE,
    },
)

PRICE_CORRECTIONS = Table(
    "price_corrections",
    {
        "correction_id": "bigint",
        "stock_id": "bigint",
        "price_date": "date",
        **_OHLCV_COLUMNS,
        "corrected_at": TIMESTAMP_TYPE,
    },
)

PRICE_LOOKUPS = Table(
    "price_lookups",
    {
        "lookup_id": "bigint",
        "symbol": "string",
        "stock_id": "bigint",
        "end_date": "date",
        "time_period": "int",
    },
)

# Outputs of the pipeline stages and incremental jobs.

CLEAN_BARS = Table(
    "clean_bars",
    {
        "stock_id": "bigint",
        "symbol": "string",
        "price_date": "date",
        **_columns_of_type("double", *OHLC),
        "volume": "bigint",
        **_columns_of_type("double", *DERIVED_PRICE_FIELDS),
        "extraction_timestamp": TIMESTAMP_TYPE,
    },
)

WIDE_INDICATORS = Table("wide_indicators", {**CLEAN_BARS.columns, **INDICATOR_COLUMNS})

BAR_INDICATORS = Table(
    "bar_indicators",
    {
        "stock_id": "bigint",
        "price_date": "date",
        "close_price": PRICE_TYPE,
        **INDICATOR_COLUMNS,
    },
    filed_by=partition_by_month("price_date"),
)

IMPORTED_BARS = Table("imported_bars", _RAW_BAR_COLUMNS)

CHANGED_BARS = Table("changed_bars", {**DAILY_PRICES.columns, "outcome": "string"})

NUMERIC_INDICATOR_COLUMNS = tuple(
    name for name, sql_type in INDICATOR_COLUMNS.items() if sql_type == "double"
)

# Values are stored as integers scaled by 10,000, which take half the storage of doubles.
RECOMPUTED_INDICATORS = Table(
    "recomputed_indicators",
    {
        **BAR_INDICATORS.columns,
        **_columns_of_type("bigint", *NUMERIC_INDICATOR_COLUMNS),
    },
)

INDICATOR_STATES = Table(
    "indicator_states",
    {
        "stock_id": "bigint",
        "price_date": "date",
        "checksum": "bigint",
        "state": "string",
    },
)

VALID_BARS = Table(
    "valid_bars",
    {**RAW_PRICES.columns, "price_date": "date"},
    filed_by=partition_by_month("price_date"),
)

PRICE_ARCHIVE = Table(
    "price_archive",
    DAILY_PRICES.columns,
    filed_by=("year", "year(price_date)"),
    sorted_by=BAR_KEY,
)

LATEST_SNAPSHOT = Table(
    "latest_snapshot",
    {
        "stock_id": "bigint",
        "symbol": "string",
        "price_date": "date",
        "close_price": PRICE_TYPE,
        "volume": "bigint",
        "rsi_date": "date",
        "rsi": PRICE_TYPE,
    },
    filed_by=("shard", "pmod(stock_id div 4096, 256)"),
)

RUN_MONITOR = Table(
    "run_monitor",
    {
        "job_name": "string",
        "run_date": "date",
        **_columns_of_type("bigint", "total_runs", "failed_runs", "unfinished_runs"),
        **_columns_of_type("bigint", "records_processed", "records_rejected"),
        "max_duration_seconds": "int",
    },
    filed_by=partition_by_month("run_date"),
)

# Tracking tables that make maintenance idempotent: processed requests and pending repairs.

HANDLED_CORRECTIONS = Table("handled_corrections", {"correction_id": "bigint"})

HANDLED_STOCK_CHANGES = Table("handled_stock_changes", {"change_id": "bigint"})

PENDING_REPAIRS = Table(
    "pending_repairs", {"stock_id": "bigint", "first_changed_date": "date"}
)

# Quarantine tables: rejected records and their rejection reasons.

FAILED_REPLIES = Table("failed_replies", {**API_RESPONSES.columns, "reason": "string"})

UNREADABLE_LINES = Table(
    "unreadable_lines", _columns_of_type("string", "file_path", "line_text", "reason")
)

REJECTED_BARS = Table(
    "rejected_bars", {**RAW_PRICES.columns, "validation_message": "string"}
)

# A value that overflows its column is stored as null, with the original in ``rejected_value``.
_REJECTION = {"rejected_value": "double", "reason": "string"}

REJECTED_PRICES = Table("rejected_prices", {**DAILY_PRICES.columns, **_REJECTION})

REJECTED_INDICATORS = Table(
    "rejected_indicators", {**TECHNICAL_INDICATORS.columns, **_REJECTION}
)

REJECTED_PRICE_FIELDS = Table(
    "rejected_price_fields",
    {"price_id": "bigint", "stock_id": "bigint", "price_date": "date", **_REJECTION},
)

REJECTED_STOCK_CHANGES = Table(
    "refused_stock_changes", {**STOCK_CHANGES.columns, "reason": "string"}
)

REJECTED_CORRECTIONS = Table(
    "refused_corrections", {**PRICE_CORRECTIONS.columns, "reason": "string"}
)

EXCLUDED_FROM_SNAPSHOT = Table(
    "hidden_from_snapshot", LATEST_SNAPSHOT.columns, filed_by=LATEST_SNAPSHOT.filed_by
)

LATE_BARS = Table(
    "late_bars", {"stock_id": "bigint", "price_date": "date", "close_price": PRICE_TYPE}
)
