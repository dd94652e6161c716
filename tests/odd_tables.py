"""Small synthetic market dataset that covers edge cases for the tests.

It adds cases missing from the sample tables: zero and negative stored closes, future-dated bars,
duplicate dates and snapshots, line breaks in names, and boundary values for numeric types.
"""

import json
import random
from datetime import date, datetime, timedelta

from candlemill import tables
from tests.support import export_parquet, make_raw_bar

TODAY = date(2025, 6, 30)
INPUT_TABLES = (
    *tables.WAREHOUSE_TABLES,
    tables.API_RESPONSES,
    tables.RAW_PRICES,
    tables.STOCK_CHANGES,
    tables.PRICE_CORRECTIONS,
    tables.PRICE_LOOKUPS,
    tables.STAGING_LINES,
    tables.STAGED_RUNS,
)

SYMBOLS = [
    "A",
    "UP",
    "BRK.B",
    "c d",
    "É~*",
    "FLAT",
    "THIN",
    "WILD",
    "OLD",
    "NONE",
    "ONE",
    "\U0001d400",
]
NAMES = [
    None,
    "",
    " padded ",
    'Say "hi", Ltd',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "商事 Group",
    "a\\",
]
SECTORS = [None, "Energy", "energy", "Energy "]
STOCK_IDS = [*range(1, len(SYMBOLS) + 1), 2**40]

# Maps stock_id to (number of bars, days from the last bar to TODAY).
HISTORIES = {
    1: (330, 0),
    2: (260, -200),
    3: (60, 3),
    4: (45, 0),
    5: (36, 1),
    6: (70, 0),
}
HISTORIES |= {
    7: (4, 0),
    8: (90, 0),
    9: (30, 400),
    11: (1, 0),
    12: (52, 2),
    2**40: (40, 0),
}


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    prices = _generate_prices(rng)
    rows_by_table = {
        tables.STOCKS: _generate_stocks(rng),
        tables.DAILY_PRICES: prices,
        tables.TECHNICAL_INDICATORS: _generate_indicators(rng),
        tables.MARKET_OVERVIEW: _generate_overviews(rng),
        tables.RUN_LOG: _generate_job_executions(rng),
        tables.QUALITY_LOG: _generate_quality_checks(rng),
        tables.API_RESPONSES: _generate_api_responses(rng),
        tables.RAW_PRICES: _generate_raw_bars(rng, prices),
        tables.STOCK_CHANGES: _generate_stock_changes(rng),
        tables.PRICE_CORRECTIONS: _generate_corrections(rng, prices),
        tables.PRICE_LOOKUPS: _generate_lookups(rng),
    }
    rows_by_table[tables.STAGED_RUNS] = rows_by_table[tables.RUN_LOG][:30] * 2
    rows_by_table[tables.STAGING_LINES] = _generate_staging_lines()
    for table, rows in rows_by_table.items():
        rng.shuffle(rows)
        export_parquet(folder, table, rows)


def write_empty_tables(folder):
    for table in INPUT_TABLES:
        export_parquet(folder, table, [])


def _value_or_null(rng, value, non_null_rate=0.85):
    return value if rng.random() < non_null_rate else None


def _random_timestamp(rng):
    """Pick from a small set of timestamps so that ties are common. Some fall in a DST gap."""
    base = rng.choice(
        [datetime(2025, 3, 9, 2, 30), datetime(2025, 5, 31), datetime(2025, 7, 2)]
    )
    return base + rng.choice([0, 0, 1, -1, 1500, 2_700_000_000]) * timedelta(
        microseconds=1
    )


def _generate_stocks(rng):
    return [
        {
            "stock_id": stock_id,
            "symbol": symbol,
            "company_name": NAMES[stock_id % len(NAMES)],
            "sector": SECTORS[stock_id % len(SECTORS)],
            "industry": {5: None, 11: "Mills "}.get(stock_id, "Mills"),
            "is_active": {9: False, 12: None}.get(stock_id, True),
            "updated_at": _value_or_null(rng, _random_timestamp(rng)),
        }
        for stock_id, symbol in zip(STOCK_IDS, SYMBOLS)
    ]


def _generate_close_price(rng, stock_id, bar_index):
    if stock_id == 6:
        return 33.33
    if stock_id == 7:
        return 100 if bar_index < 3 else 100.0001
    if stock_id == 8:
        return rng.choice([0, -1.5, 0.0001, 2, 2, 2.005, 3, 900])
    return round(
        50 + abs(bar_index % 160 - 80) / 4 + rng.gauss(0, 1), rng.choice([2, 4])
    )


def _generate_prices(rng):
    rows = []
    for stock_id, (num_bars, days_ago) in HISTORIES.items():
        for bar_index in range(num_bars):
            day = TODAY - timedelta(days=days_ago + num_bars - 1 - bar_index)
            for _ in range(
                rng.choices([0, 1, 2], [3, 95, 2])[0] if num_bars > 4 else 1
            ):
                close = _generate_close_price(rng, stock_id, bar_index)
                loaded_at = datetime.combine(day, datetime.min.time())
                rows.append(
                    {
                        "price_id": 3 * len(rows) - 50,
                        "stock_id": stock_id,
                        "price_date": day,
                        "open_price": rng.choice(
                            [None, 0, close, round(close + 0.005, 4)]
                        ),
                        "high_price": _value_or_null(rng, round(close + 1, 4)),
                        "low_price": _value_or_null(rng, round(close - 1, 4)),
                        "close_price": close,
                        "volume": (
                            None
                            if stock_id == 4
                            else rng.choice([None, 0, 7, -2, 2**62])
                        ),
                        "created_at": _value_or_null(
                            rng,
                            loaded_at + timedelta(days=rng.choice([0] * 9 + [20])),
                            0.97,
                        ),
                    }
                )
    return rows


def _generate_indicators(rng):
    specs = [
        ("SMA", 50),
        ("sma", 200),
        ("Sma", 50),
        ("SMA", 200),
        ("SMA", None),
        ("SMA", 10),
    ]
    specs += [
        ("RSI", 14),
        ("rSi", None),
        (" rsi", 14),
        ("a label of over twenty signs", 1),
    ]
    return [
        {
            "indicator_id": i,
            "stock_id": rng.choice([1, 1, 1, 2, 3, 9, 10, 2**40]),
            "indicator_date": TODAY
            - timedelta(days=rng.choice([-3, 0, 1, 30, 31, 90, 91, 99])),
            **dict(zip(("indicator_type", "time_period"), rng.choice(specs))),
            "indicator_value": rng.choice([30, 70, 29.96, 70.04, 50.25, -0.04]),
            "series_type": _value_or_null(rng, "close"),
            "created_at": _value_or_null(rng, _random_timestamp(rng)),
        }
        for i in range(400)
    ]


def _generate_overviews(rng):
    return [
        {
            "overview_id": i,
            "stock_id": rng.choice([1, 2, 8, 9, 10, 2**40]),
            "overview_date": TODAY
            + timedelta(days=rng.choice([-900, -50, -37, -36, 0, 40, 363, 364])),
            "eps": rng.choice([None, 0, -1, 2.5]),
            "dividend_per_share": rng.choice([None, 0, 0.37]),
            "shares_outstanding": rng.choice([None, 1000, 2**62]),
        }
        for i in range(60)
    ]


def _generate_job_executions(rng):
    return [
        {
            "execution_id": i,
            "job_name": rng.choice(["load", "Load", "load ", f"rare {i % 7}"]),
            "transformation_name": rng.choice([None, "clean"]),
            "start_time": _random_timestamp(rng),
            "duration_seconds": rng.choice([None, None, 0, 1, 2, -3, 2**31 - 1]),
            "status": rng.choice(["SUCCESS", "FAILED", "RUNNING", "WARNING", "failed"]),
            "records_processed": rng.choice([None, 2**31 - 1]),
            "error_message": _value_or_null(rng, "broke\nbadly"),
            "created_at": _value_or_null(rng, _random_timestamp(rng)),
        }
        for i in range(80)
    ]


def _generate_quality_checks(rng):
    return [
        {
            "quality_id": i,
            "execution_id": _value_or_null(rng, rng.randrange(90)),
            "table_name": rng.choice(["daily_prices", "Daily_Prices"]),
            "check_type": rng.choice(["NULL_CHECK", f"OTHER_{i % 9}"]),
            "records_checked": rng.choice([None, 0, 2**31 - 1]),
            "records_failed": rng.choice([None, 0, 1, -1]),
            "failure_percentage": rng.choice([None, None, 0, 0.01, 999.99]),
            "check_timestamp": _value_or_null(rng, _random_timestamp(rng), 0.5),
        }
        for i in range(90)
    ]


def _generate_api_responses(rng):
    def make_response_body():
        series = {}
        for days_ago in range(rng.choice([0, 3, 60])):
            close = rng.choice(
                [f"{20 + rng.random():.5f}"] * 12 + [None, "-", "", 20.5]
            )
            fields = {
                "1. open": "20.2",
                "2. high": "22",
                "3. low": "19",
                "4. close": close,
            }
            series[str(TODAY - timedelta(days=days_ago))] = fields | {
                "5. volume": str(days_ago - 1)
            }
        return json.dumps({"Time Series (Daily)": series}, indent=rng.choice([None, 1]))

    invalid_bodies = [
        None,
        "",
        "<html>",
        '{"Time Series (Daily)": {"2025-',
        '{"note": "later"}',
        "[]",
    ]
    return [
        {
            "response_id": i,
            "stock_id": rng.choice([1, 1, 2, 3, 6, 9, 12, 2**40]),
            "symbol": rng.choice(["A", "A", "UP", "BRK.B"]),
            "extraction_timestamp": _random_timestamp(rng),
            "http_status_code": rng.choice([200] * 6 + [None, 500]),
            "json_response": (
                rng.choice(invalid_bodies) if i % 4 == 0 else make_response_body()
            ),
        }
        for i in range(60)
    ]


def _generate_raw_bars(rng, prices):
    overrides = [{"symbol": bad} for bad in (None, "", "abc", "ABC\n", "ABCDEF")]
    overrides += [
        {"price_date": bad} for bad in (None, "2025-02-30", "2025-1-2", "2025-01-02 ")
    ]
    overrides += [
        {"price_date": "1970-01-01"},
        {"low_price": 0},
        {"high_price": 1},
        {"volume": -1},
    ]
    overrides += [
        {"open_price": None},
        {"close_price": None},
        {"volume": None},
        {"symbol": "AB"},
    ]
    rows = [
        make_raw_bar(
            stock_id=rng.choice([1, 1, 1, 2, 10, 2**40]),
            price_date=str(TODAY + timedelta(days=rng.randrange(-40, 30))),
            close_price=rng.choice([9, 10, 10.0001, 10.25, 11]),
            extraction_timestamp=_random_timestamp(rng),
        )
        | (rng.choice(overrides) if rng.random() < 0.25 else {})
        for _ in range(900)
    ]
    rows += [
        make_raw_bar(
            stock_id=3,
            price_date=f"2025-07-0{day}",
            **dict.fromkeys(tables.OHLC, price),
        )
        for day, price in enumerate([1, 100.9999, 1, 101, 0.0001, 50000], start=1)
    ]
    rows += [
        make_raw_bar(**{name: bar[name] for name in ("stock_id", *tables.OHLCV)})
        | {"price_date": str(bar["price_date"])}
        for bar in rng.sample(prices, 60)
    ]
    return rows + rows[:40]


def _generate_stock_changes(rng):
    symbols = [
        None,
        "",
        "NEW",
        "new",
        "NEW ",
        "ELEVENSIGNS",
        "\U0001d400" * 10,
        "UP",
        "A",
        "OLD",
    ]
    return [
        {
            "change_id": i,
            "change_type": rng.choice(["INSERT", "UPDATE"] * 6 + ["DELETE", "delete"]),
            "symbol": rng.choice(symbols),
            "company_name": rng.choice([None, "x" * 255, "x" * 256, f"Name {i}"]),
            "sector": rng.choice(SECTORS),
            "currency": rng.choice([None, "EUR", "\U0001d400" * 3, "EURO"]),
            "is_active": rng.choice([None, True, False]),
            "given_fields": rng.sample(
                list(tables.STOCK_DETAIL_COLUMNS), rng.randrange(5)
            ),
            "changed_at": _random_timestamp(rng),
        }
        for i in range(120)
    ]


def _generate_corrections(rng, prices):
    bars = [
        *rng.sample(prices, 25),
        {"stock_id": 10, "price_date": TODAY, "close_price": 5},
    ]
    rows = []
    for i in range(150):
        bar = rng.choice(bars)
        candidates = [
            round(bar["close_price"] + offset, 4) for offset in (-2, -0.5, 0, 0.5, 2)
        ]
        rows.append(
            {
                "correction_id": i,
                "stock_id": bar["stock_id"],
                "price_date": bar["price_date"],
                **{
                    name: _value_or_null(rng, rng.choice(candidates), 0.3)
                    for name in tables.OHLC
                },
                "volume": rng.choice([None, None, None, 5, 6, -1]),
                "corrected_at": _random_timestamp(rng),
            }
        )
    return rows + rows[:10]


def _generate_lookups(rng):
    return [
        {
            "lookup_id": i,
            "symbol": rng.choice([*SYMBOLS, None, "a", "A "]),
            "stock_id": _value_or_null(rng, rng.choice([*STOCK_IDS, 99])),
            "end_date": _value_or_null(
                rng, TODAY - timedelta(days=rng.choice([-9, 0, 5, 40, 999]))
            ),
            "time_period": rng.choice([None, 0, -5, 1, 3, 20, 2**31 - 1, -(2**31)]),
        }
        for i in range(200)
    ]


def _generate_staging_lines():
    lines = [
        "1;A;2025-09-01;1;2;1;1.5;1.000;2025/09/02 08:00:00.000",
        "1;A;2025-09-01;1;2;1;1.25;7;",
        "1;A;2025-09-02;1;2;1;.5;7;",
        "11;ONE;2025-09-02;1;2;1;2;;",
        ";A;2025-09-03;1;2;1;2;7;",
        "too;few",
        "",
        None,
    ]
    return [
        {"file_name": "odd.csv", "line_no": n, "line_text": t}
        for n, t in enumerate(lines, 1)
    ]
