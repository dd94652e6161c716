"""Edge-case tests for rounding, dates and number formatting."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from candlemill.functions import dates, rounding, signals, text
from tests.support import assert_same_rows


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, sql_type, cases):
        input_df = spark.createDataFrame([(value,) for value in cases], f"x {sql_type}")
        results = input_df.select(column_fn(F.col("x"))).collect()
        assert [row[0] for row in results] == list(cases.values())

    return assert_cases


def test_ties_round_towards_positive_infinity(check):
    check(
        lambda x: rounding.round_ties_up(x, 0), "double", {2.5: 3, -2.5: -2, None: None}
    )


def test_rounding_uses_binary_value_and_does_not_overflow(check):
    check(
        lambda x: rounding.round_ties_up(x, 2),
        "double",
        {1.005: 1.0, 1e19: 1e19, -1e19: -1e19},
    )


def test_to_decimal_returns_nearest_value_or_null_on_overflow(check):
    max_value = "99999999999.9999"
    cases = {
        0.1: Decimal("0.1"),
        -1.0001: Decimal("-1.0001"),
        float(max_value): Decimal(max_value),
    }
    overflow_cases = {1e11: None, 1e30: None}
    check(
        lambda x: rounding.to_decimal(x, "decimal(15,4)"),
        "double",
        cases | overflow_cases,
    )


def test_rounded_mean_avoids_double_rounding(spark):
    prices_df = spark.range(30001).select(
        F.expr("IF(id = 0, 1.0049, 1.0050)").alias("price")
    )
    assert prices_df.agg(F.round(F.avg("price"), 2)).first()[0] == Decimal("1.01")
    assert prices_df.agg(rounding.rounded_mean("price", 2)).first()[0] == Decimal(
        "1.00"
    )


def test_parses_only_valid_dates_in_strict_iso_format(check):
    invalid_inputs = [
        "2025-02-29",
        "2025-1-02",
        " 2025-01-02",
        "2025-01-02\n",
        "0000-01-01",
        "２025-01-02",
        None,
    ]
    valid_cases = {
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    check(dates.parse_iso_date, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_timestamps_ignore_session_time_zone(spark, check):
    dst_gap_ts = datetime(2025, 3, 9, 2, 30, 0, 120999)
    tz_aware_ts = datetime(2025, 7, 1, 2, tzinfo=timezone(timedelta(hours=2)))
    literals_df = spark.range(1).select(
        dates.time_literal(dst_gap_ts), dates.time_literal(tz_aware_ts)
    )
    assert tuple(literals_df.first()) == (dst_gap_ts, datetime(2025, 7, 1))
    check(
        text.format_timestamp, "timestamp_ntz", {dst_gap_ts: "2025/03/09 02:30:00.120"}
    )
    check(dates.epoch_millis, "date", {date(1970, 1, 2): 86_400_000})
    check(dates.epoch_micros, "timestamp_ntz", {dst_gap_ts: 1_741_487_400_120_999})


def test_formats_numbers_for_staging_files(check):
    check(
        text.format_decimal_point,
        "double",
        {10.0: "10", 0.5: "0.5", 0.0001: "0.0001", 2e7: "20000000"},
    )
    check(
        text.format_decimal_comma,
        "double",
        {0.0: "0,0", -1.25: "-1,25", 1e17: f"{10**17},0", None: None},
    )


def test_formats_numbers_for_dashboards(check):
    cases = {
        1.005: "1.01",
        -1.005: "-1.01",
        -0.004: "0.00",
        1234567.0: "1234567.00",
        None: None,
    }
    check(lambda x: text.format_fixed_decimals(x, 2), "double", cases)


def test_rsi_thresholds_are_inclusive_in_tables_and_exclusive_on_dashboards(check):
    check(
        signals.rsi_signal, "double", {30.0: "OVERSOLD", 70.0: "OVERBOUGHT", None: None}
    )
    check(
        signals.rsi_zone,
        "double",
        {30.0: "Neutral", 70.0: "Neutral", 70.01: "Overbought"},
    )


@pytest.mark.parametrize(
    "other", [[1.0, 2.0], [1.0, 1.0, 2.0], [1.0, 2.0, None], [1, 2, 2 + 1e-15]]
)
def test_assert_same_rows_detects_small_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"x": [1.0, 2.0, 2.0]}), pa.table({"x": other}))
