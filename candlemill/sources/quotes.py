"""Fetch daily time series from the quote API on the executors."""

from __future__ import annotations

import json
import math
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any
from urllib.parse import quote_plus

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import time_literal
from candlemill.sources.replies import SERIES_FIELD
from candlemill.tables import TIMESTAMP_TYPE

API_FUNCTION = "TIME_SERIES_DAILY"
OUTPUT_SIZES = ("compact", "full")
# The API can also signal rate limiting with status 200 and this message in the body.
RATE_LIMIT_MESSAGE = "Too many calls"

HttpResponse = tuple[int | None, str | None]
# Takes the full URL and the request row. Returns status and body, or raises on a connection error.
Connection = Callable[[str, Mapping[str, Any]], HttpResponse]

_PASSTHROUGH_COLUMNS = ["stock_id", "symbol", "extraction_timestamp"]
_RESPONSE_SCHEMA = (
    f"stock_id bigint, symbol string, extraction_timestamp {TIMESTAMP_TYPE}, "
    "http_status_code bigint, json_response string, response_time_ms bigint"
)
# Response bodies are large, so each task emits them in small batches.
_RESPONSES_PER_BATCH = 64

_KEY_PLACEHOLDER = "<access key>"
_SERIES_START = re.compile(rf'"{re.escape(SERIES_FIELD)}"\s*:\s*(?=\{{)')
_JSON_SCALAR = re.compile(r'"(?:[^"\\]|\\.)*"|[\w.+-]+')


def build_requests(
    universe: DataFrame, base_url: str, run_time: datetime, output_size: str = "compact"
) -> DataFrame:
    """Add each stock's daily series URL, requesting the last 100 bars or, with ``full``, all bars.

    The URL excludes the access key, which ``fetch_responses`` appends at request time.
    """
    if output_size not in OUTPUT_SIZES:
        raise ValueError(
            f"output_size must be one of {OUTPUT_SIZES}, not {output_size!r}."
        )
    url = F.concat(
        F.lit(f"{base_url}?function={API_FUNCTION}&symbol="),
        F.url_encode("symbol"),
        F.lit(f"&outputsize={output_size}"),
    )
    return universe.withColumns(
        {
            "api_url": url,
            "extraction_timestamp": time_literal(run_time),
            "api_function_type": F.lit(API_FUNCTION),
            "transformation_name": F.lit("extract"),
        }
    )


@dataclass(frozen=True)
class HttpConnection:
    """A connection over HTTP or HTTPS.

    Attributes:
        open_url: Sends the request. Override it to use a proxy or custom certificates.
    """

    timeout_seconds: float = 30.0
    open_url: Callable[..., Any] = urllib.request.urlopen

    def __call__(self, url: str, request: Mapping[str, Any]) -> HttpResponse:
        try:
            response = self.open_url(url, timeout=self.timeout_seconds)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class RequestLimits:
    """Concurrency, rate limit and retry settings for API requests.

    Attributes:
        connections: Maximum number of tasks calling the API concurrently. Defaults to one per core.
        calls_per_minute: Rate limit for the whole job, including retries. None means unlimited.
        attempts: Maximum attempts per request on connection errors, rate limiting or server errors.
        retry_seconds: Backoff before the first retry, doubled for each subsequent retry.
    """

    connections: int | None = None
    calls_per_minute: float | None = None
    attempts: int = 1
    retry_seconds: float = 2.0


def _is_retryable(status: int | None, body: str | None) -> bool:
    return (
        status is None
        or status == 429
        or status >= 500
        or RATE_LIMIT_MESSAGE in (body or "")
    )


def _redact_key(body: str, key: str) -> str:
    """Redact the access key from a response body, leaving the time series data unchanged."""

    def redact_text(text: str) -> str:
        return re.sub(
            f"{re.escape(key)}|{re.escape(quote_plus(key))}", _KEY_PLACEHOLDER, text
        )

    def redact_scalar(match: re.Match) -> str:
        if match[0].startswith('"'):
            return redact_text(match[0])
        return f'"{_KEY_PLACEHOLDER}"' if match[0] == key else match[0]

    fully_redacted = redact_text(body)
    series_match = _SERIES_START.search(body)
    if fully_redacted == body or not series_match:
        return fully_redacted
    try:
        json.loads(body)
        _, end = json.JSONDecoder().raw_decode(body, series_match.end())
    except (ValueError, RecursionError):
        return fully_redacted
    outside_series = body[: series_match.start()], body[end:]
    prefix, suffix = (_JSON_SCALAR.sub(redact_scalar, text) for text in outside_series)
    return prefix + body[series_match.start() : end] + suffix


@dataclass
class _RateLimitedClient:
    """A per-task API client that throttles requests to the task's share of the rate limit."""

    connection: Connection
    limits: RequestLimits
    seconds_between_calls: float
    access_key: str | None = field(repr=False)
    next_call: float = 0.0

    def fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                requests = batch.slice(start, _RESPONSES_PER_BATCH)
                statuses, bodies, latencies_ms = zip(
                    *map(self._ask, requests.to_pylist())
                )
                yield (
                    requests.select(_PASSTHROUGH_COLUMNS)
                    .append_column("http_status_code", pa.array(statuses, pa.int64()))
                    .append_column("json_response", pa.array(bodies, pa.string()))
                    .append_column(
                        "response_time_ms", pa.array(latencies_ms, pa.int64())
                    )
                )

    def _ask(self, request: Mapping[str, Any]) -> tuple[int | None, str | None, int]:
        response = self._call(request)
        for retry in range(self.limits.attempts - 1):
            if not _is_retryable(*response[:2]):
                break
            time.sleep(self.limits.retry_seconds * 2**retry)
            response = self._call(request)
        return response

    def _call(self, request: Mapping[str, Any]) -> tuple[int | None, str | None, int]:
        url = request["api_url"]
        if self.access_key:
            url += f"&apikey={quote_plus(self.access_key)}"
        time.sleep(max(0.0, self.next_call - time.monotonic()))
        start_time = time.monotonic()
        self.next_call = start_time + self.seconds_between_calls
        try:
            status, body = self.connection(url, request)
        except Exception:
            # One failed request must not stop the others, and the error message may leak the key.
            status, body = None, None
        if body and self.access_key:
            body = _redact_key(body, self.access_key)
        return status, body, round((time.monotonic() - start_time) * 1000)


def fetch_responses(
    requests: DataFrame,
    connection: Connection,
    access_key: str | None = None,
    limits: RequestLimits = RequestLimits(),
) -> DataFrame:
    """Send each request and return its stock, extraction timestamp, status, body and latency.

    A connection error produces a null status and body. Every action on the result calls the API
    again, so write it to storage once and read it back.
    """
    num_tasks = (
        limits.connections or requests.sparkSession.sparkContext.defaultParallelism
    )
    if limits.calls_per_minute:
        # A task makes about one call per second, so extra tasks would only wait on the rate limit.
        num_tasks = min(num_tasks, math.ceil(limits.calls_per_minute / 60))
    call_interval = (
        60 * num_tasks / limits.calls_per_minute if limits.calls_per_minute else 0.0
    )
    client = _RateLimitedClient(connection, limits, call_interval, access_key)
    return requests.repartition(num_tasks, "stock_id").mapInArrow(
        client.fetch, _RESPONSE_SCHEMA
    )
