"""Tests for validation, deduplication and derived columns, using deliberately dirty bars."""

from datetime import timedelta

from candlemill.operators import cleaning
from candlemill.plans.cleaning import jobs
from candlemill.tables import OHLC, RAW_PRICES
from tests.support import FETCHED_AT, export_parquet, make_df, make_raw_bar, values

SYMBOL = "Invalid symbol format; "
PRICES = "Negative/zero prices; "
ORDER = "Invalid OHLC relationship; "
VOLUME = "Invalid volume; "
DATE = "Invalid date; "

VALIDATION_CASES = [
    ({}, None),
    (dict.fromkeys(OHLC, 10), None),
    ({"volume": 0}, None),
    ({"volume": None}, None),
    ({"price_date": "2019-12-31"}, None),
    *(
        ({"symbol": bad}, SYMBOL)
        for bad in ("abc", "ABCDEF", "AB.C", None, "ABC\n", "", "É")
    ),
    ({"low_price": 0}, PRICES),
    ({"low_price": -1}, PRICES),
    ({"high_price": 10.2}, ORDER),
    ({"close_price": 0}, PRICES + ORDER),
    ({"close_price": None}, PRICES + ORDER),
    (dict.fromkeys(OHLC), PRICES),
    ({"volume": -1}, VOLUME),
    *(({"price_date": bad}, DATE) for bad in ("02/01/2025", "2025-02-31", None)),
    (
        {"symbol": "a", "open_price": -1, "volume": -1, "price_date": ""},
        SYMBOL + PRICES + ORDER + VOLUME + DATE,
    ),
]


def test_each_bar_is_either_valid_or_rejected_with_reasons(spark):
    rows = [
        make_raw_bar(stock_id=i, **overrides)
        for i, (overrides, _) in enumerate(VALIDATION_CASES)
    ]
    raw_df = make_df(spark, RAW_PRICES, rows)
    valid = [
        (stock_id, None) for stock_id in values(cleaning.valid_bars(raw_df), "stock_id")
    ]
    rejected = values(
        cleaning.filter_invalid_bars(raw_df), "stock_id", "validation_message"
    )
    assert sorted(valid + rejected) == list(
        enumerate(message for _, message in VALIDATION_CASES)
    )


def test_date_range_is_validated_when_specified(spark):
    days = ["2019-12-31", "2020-01-01", "2026-12-31", "2025-02-31", "2025-13-01"]
    raw_df = make_df(spark, RAW_PRICES, [make_raw_bar(price_date=day) for day in days])
    assert values(
        cleaning.filter_invalid_bars(raw_df, (2020, 2026)),
        "price_date",
        "validation_message",
    ) == [
        ("2019-12-31", "Date out of range; "),
        ("2025-02-31", DATE),
        ("2025-13-01", "Date out of range; " + DATE),
    ]


def test_deduplication_is_independent_of_input_order(spark):
    versions = [
        make_raw_bar(
            open_price=9.5, extraction_timestamp=FETCHED_AT + timedelta(days=1)
        ),
        make_raw_bar(volume=None, symbol="A"),
        make_raw_bar(volume=5, symbol="C"),
        make_raw_bar(volume=5, symbol="B"),
        make_raw_bar(open_price=10.1, volume=1),
        make_raw_bar(low_price=0, extraction_timestamp=FETCHED_AT - timedelta(days=1)),
    ]
    for rows in (versions, versions[::-1] * 2):
        valid_df = cleaning.valid_bars(make_df(spark, RAW_PRICES, rows).repartition(3))
        assert values(cleaning.dedupe_bars(valid_df), "symbol", "volume") == [("B", 5)]
        assert values(
            cleaning.dedupe_bars(valid_df, latest_wins=True), "open_price"
        ) == [9.5]


def test_daily_returns_skip_invalid_bars_and_start_at_zero(spark):
    rows = [
        make_raw_bar(price_date="2025-01-02", close_price=10),
        make_raw_bar(price_date="2025-01-03", close_price=99),
        make_raw_bar(price_date="2025-02-06", close_price=11, open_price=9),
    ]
    clean_df = cleaning.clean_bars(
        cleaning.valid_bars(make_df(spark, RAW_PRICES, rows))
    )
    assert values(clean_df, "daily_return", "price_change", "price_change_pct") == [
        (0, 0, 0),
        (10, 2, 22.2222),
    ]


def test_rerun_overwrites_clean_bars_and_appends_to_reject_log(spark, source, target):
    export_parquet(
        source,
        RAW_PRICES,
        [make_raw_bar(price_date="1066-10-14"), make_raw_bar(volume=-1)],
    )
    jobs.clean_daily_bars(spark, source, target)
    assert jobs.clean_daily_bars(spark, source, target).count() == 1
    assert (
        values(jobs.rejected_bars(spark, source, target), "validation_message")
        == [VOLUME] * 3
    )
