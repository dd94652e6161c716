"""Tests for staging files and the spreadsheet export. The malformed lines are synthetic."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from candlemill.plans.cleaning import jobs as cleaning_jobs
from candlemill.plans.dashboards.jobs import export_comparison_csv
from candlemill.plans.extraction.jobs import import_raw_price_files
from candlemill.sources import delimited
from candlemill.sources.spreadsheets import read_labelled_csv, write_labelled_csv
from candlemill.sources.warehouse import Warehouse, read_table
from candlemill.tables import RAW_PRICES, UNREADABLE_LINES
from tests.support import assert_same_rows, make_df, make_raw_bar, values

HEADER = delimited.build_header_line(delimited.RAW_LAYOUT)
FIELDS = [
    "1",
    "ABC",
    "2025-01-02",
    "10",
    "11",
    "9",
    "10.5",
    "1000",
    "2025/07/01 12:00:00.000",
]


def make_line(**overrides):
    return ";".join((dict(zip(delimited.RAW_LAYOUT, FIELDS)) | overrides).values())


def import_lines(spark, source, target, lines):
    Path(source).mkdir()
    Path(source, "bars.csv").write_bytes("\r\n".join([HEADER, *lines]).encode())
    return import_raw_price_files(spark, source, target)


def read_part_files(folder):
    return [
        path.read_bytes() for path in Path(folder.removeprefix("file:")).glob("part-*")
    ]


def test_well_formed_lines_are_parsed_into_typed_bars(spark, source, target):
    cases = [
        (make_line(), {}),
        (make_line(), {}),
        (";".join(f'"{field}"' for field in FIELDS), {}),
        (make_line(symbol='"A;""É"""'), {"symbol": 'A;"É"'}),
        (
            make_line(symbol=" a\\ ", price_date="#soon"),
            {"symbol": " a\\ ", "price_date": "#soon"},
        ),
        (make_line(symbol='""', volume=""), {"symbol": None, "volume": None}),
        (
            make_line(stock_id="-1.000", volume="2.776.699"),
            {"stock_id": -1000, "volume": 2776699},
        ),
        (
            make_line(open_price="1,072.5", low_price=".5"),
            {"open_price": 1072.5, "low_price": 0.5},
        ),
        (make_line(low_price="-.00005"), {"low_price": Decimal("-0.0001")}),
        (make_line(extraction_timestamp=""), {"extraction_timestamp": None}),
        (
            make_line(extraction_timestamp="2025/03/09 02:30:00.001"),
            {"extraction_timestamp": datetime(2025, 3, 9, 2, 30, 0, 1000)},
        ),
        (";" * 8, dict.fromkeys(RAW_PRICES.columns)),
    ]
    bars_df = import_lines(
        spark, source, target, [line for line, _ in cases] + ["", "  ", HEADER]
    )
    assert_same_rows(
        bars_df,
        make_df(
            spark, RAW_PRICES, [make_raw_bar(**overrides) for _, overrides in cases]
        ),
    )
    assert read_table(spark, target, UNREADABLE_LINES).isEmpty()


def test_malformed_lines_are_quarantined_with_raw_text(spark, source, target):
    invalid_fields = {
        "close_price": ["n/a", " 10", "1e3", "+1", ".", ",", "100000000000"],
        "volume": ["1,5", "-", str(2**63)],
        "extraction_timestamp": [
            "2025-07-01 12:00:00.000",
            "2025/02/30 12:00:00.000",
            "2025/07/01",
        ],
    }
    expected = dict.fromkeys(
        [make_line() + ";", "1;ABC", make_line(symbol='"open')], "WRONG_FIELD_COUNT"
    )
    for name, fields in invalid_fields.items():
        expected |= {
            make_line(**{name: field}): f"UNREADABLE {name}" for field in fields
        }

    assert import_lines(spark, source, target, expected).isEmpty()
    quarantine_df = read_table(spark, target, UNREADABLE_LINES)
    assert dict(values(quarantine_df, "line_text", "reason")) == expected
    assert values(quarantine_df, "file_path")[0].endswith("bars.csv")


@pytest.mark.parametrize("encoding", ["utf-8", "windows-1252"])
def test_raw_bars_round_trip_with_each_encoding_and_reader(spark, source, encoding):
    bars_df = make_df(
        spark,
        RAW_PRICES,
        [make_raw_bar(symbol=' €É";Š'), make_raw_bar(symbol=None, volume=None)],
    )
    delimited.write_delimited(
        bars_df.coalesce(1), source, delimited.RAW_LAYOUT, encoding
    )
    assert "€É".encode(encoding) in read_part_files(source)[0]
    assert_same_rows(
        delimited.read_delimited(spark, source, delimited.RAW_LAYOUT, encoding), bars_df
    )
    assert_same_rows(import_raw_price_files(spark, source, encoding=encoding), bars_df)


def test_clean_export_overwrites_files_and_round_trips(spark, small_sample, target):
    for _ in range(2):
        cleaning_jobs.export_clean_price_files(
            spark, small_sample, target, encoding="windows-1252"
        )
    (folder,) = Warehouse(spark, target).folders("clean_price_files")

    header = delimited.build_header_line(delimited.CLEAN_LAYOUT).encode()
    for content in read_part_files(folder):
        assert content.startswith(header + b"\r\n")
        assert content.count(b"\n") == content.count(b"\r\n")
    actual_df = delimited.read_delimited(
        spark, folder, delimited.CLEAN_LAYOUT, "windows-1252"
    )
    assert_same_rows(actual_df, cleaning_jobs.preview_clean_bars(spark, small_sample))


def test_read_fails_on_layout_mismatch(spark, source):
    delimited.write_delimited(
        make_df(spark, RAW_PRICES, [make_raw_bar()]), source, delimited.RAW_LAYOUT
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        delimited.read_delimited(spark, source, delimited.CLEAN_LAYOUT).collect()


def test_spreadsheet_export_preserves_special_characters(spark, source):
    texts = [
        "1,234",
        '"',
        ' a "b" ',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "end\r",
        "\\",
        '\\"',
        "#",
        "N/A",
        "商",
    ]
    df = spark.createDataFrame(
        [(text, text) for text in texts], "first string, last string"
    )
    labels = {"first": "Change %", "last": "Daily Return"}
    write_labelled_csv(df, source, labels)
    assert_same_rows(read_labelled_csv(spark, source, labels), df)


def test_comparison_export_has_date_suffix_and_header_labels(
    spark, small_sample, target
):
    export_comparison_csv(spark, small_sample, target)
    (folder,) = Warehouse(spark, target).folders("stock_comparison_2025-06-30")
    header = (
        b"Symbol,Company,Price,Open,High,Low,Change %,Daily Return,RSI,Volume,Date\n"
    )
    assert {content[: len(header)] for content in read_part_files(folder)} == {header}
