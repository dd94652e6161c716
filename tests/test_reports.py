"""Test parameters and result ordering for reports, dashboards and data quality checks."""

import pytest

from candlemill import tables
from candlemill.plans.dashboards import jobs as dashboards
from candlemill.plans.quality import jobs as quality
from candlemill.plans.reports import jobs as reports
from candlemill.sources.warehouse import read_table
from tests.support import FETCHED_AT, day, export_parquet, history, make_stock, values


@pytest.fixture
def market(source):
    company_names = {"A": "Émile 100% (Pty)", "B": "emile.co", "C": None}
    stocks = [
        make_stock(n, symbol, company_name=company_names[symbol])
        for n, symbol in enumerate(company_names)
    ]
    prices = (
        history(0, [50] * 39 + [99])
        + history(1, [100] * 40)
        + history(2, [1] * 39 + [9])
    )
    export_parquet(source, tables.STOCKS, stocks)
    export_parquet(source, tables.DAILY_PRICES, prices)
    export_parquet(source, tables.TECHNICAL_INDICATORS, [])
    return source


def collect_column(df, column="symbol"):
    return [row[column] for row in df.collect()]


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("", "CAB"),
        ("éMILE", "A"),
        ("0% (p", "A"),
        ("e.c", "B"),
        ("e_c", ""),
        ("n/a", "CAB"),
        ("AÉ", ""),
    ],
)
def test_search_matches_literal_text_and_sorts_numerically(spark, market, text, found):
    result_df = dashboards.search_comparison(
        spark, market, text=text, sort_by="close_price", descending=False
    )
    assert values(result_df, "sort_position", "symbol") == list(
        enumerate(found, start=1)
    )


def test_rejects_unknown_sort_column(spark, market):
    with pytest.raises(ValueError, match="sort_by"):
        dashboards.search_comparison(spark, market, sort_by="luck")


@pytest.mark.parametrize(
    ("period", "days"), [("1day", 2), ("1month", 31), ("1year", 40), ("?", 15)]
)
def test_chart_period_includes_start_date(spark, market, period, days):
    chart_df = dashboards.build_price_history_chart(
        spark, market, as_of=day(39), period=period
    )
    assert chart_df.count() == 3 * days


def test_recent_prices_filters_symbols_and_applies_per_stock_or_overall_limit(
    spark, market
):
    per_stock_df = reports.recent_prices(spark, market, symbols=["C", "B"], per_stock=2)
    assert values(per_stock_df, "symbol") == ["B", "B", "C", "C"]
    overall_df = reports.recent_prices(spark, market, symbols=["C", "B"], limit=41)
    assert collect_column(overall_df) == ["B"] * 40 + ["C"]
    assert collect_column(overall_df, "price_date")[-2:] == [day(0), day(39)]


def test_rankings_are_sorted_descending(spark, market):
    assert collect_column(reports.ytd_performance(spark, market, as_of=day(39))) == [
        "C",
        "A",
        "B",
    ]
    assert collect_column(reports.return_volatility(spark, market, as_of=day(39))) == [
        "C",
        "A",
        "B",
    ]


def test_only_negative_duration_violates_run_log_constraint(spark, source):
    runs = [
        {"start_time": FETCHED_AT, "duration_seconds": seconds}
        for seconds in (None, 0, -1)
    ]
    export_parquet(source, tables.RUN_LOG, runs)
    violations_df = quality.check_run_constraints(spark, source)
    assert values(violations_df, "duration_seconds", "broken_rules") == [
        (-1, "chk_execution_duration")
    ]


def test_stored_bars_are_checked_for_duplicate_keys_and_overflowing_returns(
    spark, source
):
    duplicate_bar = history(1, [5])[0] | {"price_id": 7}
    export_parquet(
        source,
        tables.DAILY_PRICES,
        [*history(0, [1, 101, 102]), *history(1, [5]), duplicate_bar],
    )
    violations_df = quality.check_price_keys(spark, source)
    assert values(violations_df, "price_id", "column_name", "violation") == [
        (1, "daily_return", "TOO_WIDE"),
        (7, "stock_id,price_date", "REPEATED"),
        (100_000, "stock_id,price_date", "REPEATED"),
    ]


def test_quality_log_appends_rows_with_new_ids(spark, small_sample, target):
    for execution_id in (11, 12):
        quality.write_quality_log(
            spark, small_sample, target, execution_id=execution_id
        )
    log_rows = values(
        read_table(spark, target, tables.QUALITY_LOG), "quality_id", "execution_id"
    )
    assert log_rows == list(enumerate([11] * 6 + [12] * 6, start=1))
