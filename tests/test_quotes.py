"""Test building quote requests and fetching responses without network access."""

import io
import time
from itertools import pairwise
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from candlemill.plans.extraction import jobs
from candlemill.sources.quotes import RequestLimits, HttpConnection
from candlemill.sources.warehouse import read_table
from candlemill.tables import API_RESPONSES, STOCKS
from tests.support import export_parquet, collect_records, make_stock, values

# Test placeholder, not a real credential.
FAKE_API_KEY = "not-a-real-key"


@pytest.fixture
def requests(spark, source):
    stocks = [
        make_stock(1, "A"),
        make_stock(2, "B"),
        make_stock(3, "é &*"),
        make_stock(4, "D", is_active=None),
    ]
    export_parquet(source, STOCKS, stocks)
    return jobs.build_quote_requests(
        spark, source, base_url="https://q.example/", output_size="full"
    )


def test_symbols_are_form_encoded(requests):
    url_prefix = "https://q.example/?function=TIME_SERIES_DAILY&symbol="
    encoded_symbols = ("%C3%A9+%26*", "A", "B")
    assert values(requests, "api_url") == [
        f"{url_prefix}{symbol}&outputsize=full" for symbol in encoded_symbols
    ]


def test_rejects_unknown_output_size(spark, small_sample):
    with pytest.raises(ValueError, match="output_size"):
        jobs.build_quote_requests(spark, small_sample, output_size="huge")


def test_fetch_continues_after_failure_and_sends_api_key_without_storing_it(
    requests, target
):
    def fake_connection(url, request):
        if request["symbol"] == "B":
            raise OSError(f"cannot reach {url}")
        return (
            200 if url.endswith("&apikey=not-a-real-key") else 401
        ), f"you asked {url}"

    responses_df = jobs.fetch_and_archive_responses(
        requests, fake_connection, target, access_key=FAKE_API_KEY
    )
    assert values(responses_df, "stock_id", "http_status_code") == [
        (1, 200),
        (2, None),
        (3, 200),
    ]
    assert FAKE_API_KEY not in str(collect_records(responses_df))
    assert min(values(responses_df, "response_time_ms")) >= 0


def test_short_api_key_is_redacted_only_outside_time_series(requests, target):
    # Synthetic response in which the fake API key also appears within numeric values.
    series = '"Time Series (Daily)" : {"d": {"4. close": "12345", "5. volume": 912345}}'
    body = f'{{"asked": "key=12345", "took": 912345, {series}, "key": 12345}}'
    responses_df = jobs.fetch_and_archive_responses(
        requests, lambda *_: (200, body), target, access_key="12345"
    )
    assert set(values(responses_df, "json_response")) == {
        f'{{"asked": "key=<access key>", "took": 912345, {series}, "key": "<access key>"}}'
    }


def test_responses_are_fetched_once_and_archived_with_new_ids(spark, requests, target):
    def fake_connection(url, request):
        return 200, str(time.time_ns())

    responses_df = jobs.fetch_and_archive_responses(requests, fake_connection, target)
    assert values(responses_df, "json_response") == values(
        responses_df, "json_response"
    )
    jobs.fetch_and_archive_responses(requests, fake_connection, target)
    assert (
        len(set(values(read_table(spark, target, API_RESPONSES), "response_id"))) == 6
    )


def test_retries_only_transient_http_errors(requests, target):
    statuses_by_symbol = {"A": [429, 503, 200], "B": [404, 200], "é &*": [500] * 9}

    def fake_connection(url, request):
        return statuses_by_symbol[request["symbol"]].pop(0), str(
            len(statuses_by_symbol[request["symbol"]])
        )

    limits = RequestLimits(attempts=3, retry_seconds=0)
    responses_df = jobs.fetch_and_archive_responses(
        requests, fake_connection, target, limits=limits
    )
    assert values(responses_df, "http_status_code", "json_response") == [
        (200, "0"),
        (404, "1"),
        (500, "6"),
    ]


def test_retries_rate_limit_notice_with_http_200(requests, target):
    requested_urls = set()

    def fake_connection(url, request):
        is_retry = url in requested_urls
        requested_urls.add(url)
        return 200, "{}" if is_retry else '{"notice": "Too many calls this minute."}'

    limits = RequestLimits(attempts=2, retry_seconds=0)
    responses_df = jobs.fetch_and_archive_responses(
        requests, fake_connection, target, limits=limits
    )
    assert values(responses_df, "json_response") == ["{}"] * 3


def test_requests_respect_rate_limit(requests, target):
    def fake_connection(url, request):
        return 200, repr(time.monotonic())

    limits = RequestLimits(connections=1, calls_per_minute=200)
    responses_df = jobs.fetch_and_archive_responses(
        requests, fake_connection, target, limits=limits
    )
    request_times = sorted(map(float, values(responses_df, "json_response")))
    assert all(later - earlier > 0.25 for earlier, later in pairwise(request_times))


def test_http_errors_are_returned_as_responses():
    def fake_open_url(url, timeout):
        if url.endswith("busy"):
            raise HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b"wait"))
        return addinfourl(io.BytesIO("café".encode()), {}, url, 200)

    connection = HttpConnection(open_url=fake_open_url)
    assert connection("https://q.example/fine", {}) == (200, "café")
    assert connection("https://q.example/busy", {}) == (429, "wait")


def test_live_job_archives_requests_that_fail_to_send(spark, source, requests):
    responses_df = jobs.fetch_live_quotes(
        spark,
        source,
        base_url="nowhere:",
        access_key=FAKE_API_KEY,
        calls_per_minute=6000,
        attempts=1,
    )
    assert values(responses_df, "http_status_code") == [None] * 3
