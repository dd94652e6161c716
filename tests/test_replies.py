"""Test quote response parsing with synthetic bodies, many intentionally malformed."""

from decimal import Decimal

from candlemill.plans import stages
from candlemill.plans.extraction import jobs
from candlemill.sources.delimited import RAW_LAYOUT, read_delimited
from candlemill.sources.replies import classify_responses, explode_bars
from candlemill.sources.warehouse import Warehouse
from candlemill.tables import API_RESPONSES, FAILED_REPLIES, RAW_PRICES, STOCKS
from tests.support import (
    FETCHED_AT,
    assert_same_rows,
    override_spark_conf,
    make_df,
    values,
)

VALID_RESPONSE_BODY = '{"Time Series (Daily)": {"2025-01-02": {"4. close": "1.5"}}}'


def classify_response_bodies(spark, bodies, status=200):
    common_fields = {
        "stock_id": 1,
        "extraction_timestamp": FETCHED_AT,
        "http_status_code": status,
    }
    rows = [
        common_fields | {"response_id": n, "json_response": body}
        for n, body in enumerate(bodies)
    ]
    return classify_responses(make_df(spark, API_RESPONSES, rows))


def make_time_series_body(series_json):
    return '{"Time Series (Daily)": ' + series_json + "}"


def test_classifies_response_bodies_by_failure_reason(spark):
    malformed = [
        None,
        "",
        " ",
        "null",
        "1",
        '"text"',
        f"[{VALID_RESPONSE_BODY}]",
        "<html></html>",
        "{'a': 1}",
    ]
    malformed += [
        VALID_RESPONSE_BODY[:-1],
        VALID_RESPONSE_BODY[:30],
        VALID_RESPONSE_BODY + "}",
        VALID_RESPONSE_BODY + " x",
        VALID_RESPONSE_BODY + VALID_RESPONSE_BODY,
        f"{VALID_RESPONSE_BODY},{VALID_RESPONSE_BODY}",
    ]
    malformed += [
        VALID_RESPONSE_BODY + "]}",
        '{"a": NaN}',
        '{"a": 1,}',
        make_time_series_body("tru"),
    ]
    malformed += [
        VALID_RESPONSE_BODY + '],"x":[1',
        VALID_RESPONSE_BODY + '],"closed":true} <html>',
        f'{VALID_RESPONSE_BODY}],"values":[{{}},{VALID_RESPONSE_BODY}',
    ]
    missing_series = [
        "{}",
        '{"time series (daily)": {"a": {}}}',
        f'{{"inner": {VALID_RESPONSE_BODY}}}',
    ]
    missing_series += [
        make_time_series_body(value)
        for value in ("null", "1", '""', '"{}"', "[]", '[{"a": {}}]')
    ]
    valid = [
        VALID_RESPONSE_BODY,
        f" \n{VALID_RESPONSE_BODY}\t",
        make_time_series_body('{"no day": 5}'),
        make_time_series_body('{"": null}'),
    ]
    expected = {
        **dict.fromkeys(malformed, "NOT_JSON"),
        **dict.fromkeys(missing_series, "NO_SERIES"),
        make_time_series_body("{ }"): "EMPTY_SERIES",
        **dict.fromkeys(valid),
    }
    assert (
        dict(
            values(classify_response_bodies(spark, expected), "json_response", "reason")
        )
        == expected
    )


def test_rejects_non_200_status_even_with_valid_body(spark):
    for status in (None, 201, 500):
        failed_df = explode_bars(
            classify_response_bodies(spark, [VALID_RESPONSE_BODY], status)
        )
        assert values(failed_df, "reason", "json_response", "price_date") == [
            ("BAD_STATUS", VALID_RESPONSE_BODY, None)
        ]


def test_deduplicates_dates_keeping_last_entry(spark):
    entries = '"b": {"4. close": "3"}, "a": {"4. close": "2"}, "b": {"1. open": "1"}'
    bars_df = explode_bars(
        classify_response_bodies(
            spark,
            [
                make_time_series_body(f"{{{entries}}}"),
                make_time_series_body(f'{{{entries}, "a": 7}}'),
            ],
        )
    )
    assert values(
        bars_df, "response_id", "price_date", "open_price", "close_price"
    ) == [
        (0, "a", None, 2),
        (0, "b", 1, None),
        (1, "a", None, None),
        (1, "b", 1, None),
    ]


def test_invalid_or_overflowing_numbers_parse_as_null(spark):
    expected = {
        '"1.00005"': (Decimal("1.0001"), None),
        '"-1.00005"': (Decimal("-1.0001"), None),
        '"-7"': (-7, -7),
        "12345678.9": (Decimal("12345678.9"), None),
        "42": (42, 42),
        '"100000000000"': (None, 10**11),
        f'"{2**63}"': (None, None),
        '"15e-0001"': (Decimal("1.5"), None),
        **dict.fromkeys(
            ['"1e-1000"', '"-.5E-99999999"', f'"1e-{"9" * 30}"'], (0, None)
        ),
        **dict.fromkeys(
            ['"xe-1000"', '"NaN"', '""', '"1,5"', "null", "true", "[1]"], (None, None)
        ),
    }
    bodies = [
        make_time_series_body(f'{{"d": {{"4. close": {text}, "5. volume": {text}}}}}')
        for text in expected
    ]
    parsed_rows = values(
        explode_bars(classify_response_bodies(spark, bodies)),
        "response_id",
        "close_price",
        "volume",
    )
    assert [row[1:] for row in parsed_rows] == list(expected.values())


def test_extraction_stages_files_and_quarantines_failed_responses(
    spark, small_sample, target
):
    jobs.extract_daily_bars(spark, small_sample, target)
    bars_df = jobs.extract_daily_bars(spark, small_sample, target)

    warehouse = Warehouse(spark, target)
    files_df = read_delimited(spark, warehouse.folders("raw_price_files"), RAW_LAYOUT)
    assert_same_rows(files_df, bars_df.drop("response_id").replace("", None))
    assert_same_rows(warehouse.read(RAW_PRICES), bars_df.drop("response_id"))
    failed_df = warehouse.read(FAILED_REPLIES).drop("reason")
    assert failed_df.count() > 0
    assert failed_df.exceptAll(
        Warehouse(spark, small_sample).read(API_RESPONSES)
    ).isEmpty()


def test_extracted_and_imported_bars_coexist_in_raw_table(
    spark, small_sample, target, tmp_path
):
    extracted_count = jobs.extract_daily_bars(spark, small_sample, target).count()
    (tmp_path / "one.csv").write_text(
        "1;A;1999-01-04;1;2;1;1.5;7;2025/07/01 08:00:00.000\n"
    )
    jobs.import_raw_price_files(spark, str(tmp_path / "one.csv"), target)
    assert Warehouse(spark, target).read(RAW_PRICES).count() == extracted_count + 1
    jobs.extract_daily_bars(spark, small_sample, target)
    assert Warehouse(spark, target).read(RAW_PRICES).count() == extracted_count + 1


def test_responses_are_parsed_before_shuffle_when_broadcast_is_disabled(
    spark, small_sample
):
    warehouse = Warehouse(spark, small_sample)
    with override_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        stock_ids_df = warehouse.read(STOCKS).select("stock_id")
        parsed_df = stages._parse_active_responses(
            warehouse.read(API_RESPONSES), stock_ids_df
        )
        plan = parsed_df._jdf.queryExecution().executedPlan().toString()
    parsing_subplan = plan[plan.index("Generate") : plan.index("FileScan")]
    assert "from_json" in parsing_subplan and "Exchange" not in parsing_subplan
