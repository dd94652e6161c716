"""Parse the quote API's JSON responses into typed, unvalidated bars.

Each response is parsed within its own row, so there is no shuffle for a large series to skew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.tables import RAW_PRICES

# The API's field names for the time series and for each daily bar.
SERIES_FIELD = "Time Series (Daily)"
DAILY_BAR_FIELDS = {
    "open_price": "1. open",
    "high_price": "2. high",
    "low_price": "3. low",
    "close_price": "4. close",
    "volume": "5. volume",
}

_DAILY_BAR_TYPE = (
    "struct<"
    + ", ".join(f"`{field}`: string" for field in DAILY_BAR_FIELDS.values())
    + ">"
)
_SERIES_TYPE = f"map<string, {_DAILY_BAR_TYPE}>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt_record",
}
_NEGATIVE_EXPONENT_PATTERN = (
    r"(?U)\A[\x00- ]*[+-]?(?:\d++\.?\d*+|\.\d++)[eE]-(\d++)[\x00- ]*\z"
)


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add each response's ``series``, a map from date to bar fields, and any failure ``reason``.

    The reason is the first of ``BAD_STATUS``, ``NOT_JSON``, ``NO_SERIES`` and ``EMPTY_SERIES``
    that applies. Invalid dates or numbers do not fail a response; the cleaning stage handles them.
    """
    body = F.col("json_response")
    digest = F.col("_seal")
    is_status_ok = F.col("http_status_code").eqNullSafe(200)

    def parse_each_bar(series: Column) -> Column:
        return F.transform_values(
            series,
            lambda _, bar: F.from_json(bar, _DAILY_BAR_TYPE, _STRICT_JSON_OPTIONS),
        )

    # Any JSON value parses as a string. If the full schema fails, the looser fallback schemas
    # distinguish a non-object bar, and then a non-object series, from a malformed body.
    content = F.coalesce(
        _parse_json_object(body, digest, _SERIES_TYPE, lambda series: series),
        _parse_json_object(body, digest, "map<string, string>", parse_each_bar),
        _parse_json_object(
            body, digest, "string", lambda _: F.lit(None).cast(_SERIES_TYPE)
        ),
    )
    series = F.col("_content.series")
    reason = (
        F.when(~is_status_ok, "BAD_STATUS")
        .when(F.col("_content").isNull(), "NOT_JSON")
        .when(series.isNull(), "NO_SERIES")
        .when(F.size(series) == 0, "EMPTY_SERIES")
    )
    # The explode blocks predicate pushdown, so downstream filters do not parse the body again.
    exploded_content = F.explode(F.array(F.when(is_status_ok, content)))
    parsed = responses.withColumn("_seal", F.sha2(body, 256)).withColumn(
        "_content", exploded_content
    )
    return parsed.withColumns({"series": series, "reason": reason}).drop(
        "_content", "_seal"
    )


def explode_bars(classified: DataFrame) -> DataFrame:
    """Explode valid responses to one row per day. A failed response keeps one row with its body.

    ``price_date`` is the date key as a string, and the last entry is kept for duplicate keys.
    Fields that are missing, non-numeric or overflow their type become null.
    """
    numeric_columns = {
        name: _parse_number(F.col("_day.members")[field], RAW_PRICES.columns[name])
        for name, field in DAILY_BAR_FIELDS.items()
    }
    return (
        classified.withColumns(
            {
                "json_response": F.when(
                    F.col("reason").isNotNull(), F.col("json_response")
                ),
                "_days": _sort_series_entries(F.col("series")),
            }
        )
        .select("*", F.explode_outer(_deduplicate_days(F.col("_days"))).alias("_day"))
        .withColumns({"price_date": F.col("_day.key"), **numeric_columns})
        .drop("series", "_days", "_day")
    )


def _parse_json_object(
    body: Column,
    digest: Column,
    series_type: str,
    convert_series: Callable[[Column], Column],
) -> Column:
    """Return the converted ``series`` in a struct, or null unless the body is one conforming object.

    ``from_json`` ignores trailing text, so the body is parsed as the middle element of an array,
    between two sentinels holding its ``digest``. A body cannot contain its own digest, so it cannot
    pass validation by closing the array early or injecting another one.
    """
    wrapped_json = F.concat(
        F.lit('{"values":[{"_seal":"'),
        digest,
        F.lit('"},'),
        body,
        F.lit(',{"_seal":"'),
        digest,
        F.lit('"}]}'),
    )
    schema = (
        f"values array<struct<`{SERIES_FIELD}`: {series_type}, _seal: string>>, "
        "_corrupt_record string"
    )

    def unwrap(envelope: Column) -> Column:
        opening, value, closing = (
            F.get(envelope["values"], index) for index in range(3)
        )
        sentinels_match = (opening["_seal"] == digest) & (closing["_seal"] == digest)
        is_well_formed = sentinels_match & envelope["_corrupt_record"].isNull()
        is_single_object = (F.size(envelope["values"]) == 3) & value.isNotNull()
        series = convert_series(value[SERIES_FIELD])
        return F.when(
            is_well_formed & is_single_object, F.struct(series.alias("series"))
        )

    return F.get(
        F.transform(
            F.array(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)), unwrap
        ),
        0,
    )


def _sort_series_entries(series: Column) -> Column:
    """Return the series entries sorted by key, preserving input order for duplicate keys."""
    return F.sort_array(
        F.transform(
            F.map_entries(series),
            lambda day, index: F.struct(
                day["key"].alias("key"),
                index.alias("place"),
                day["value"].alias("members"),
            ),
        )
    )


def _deduplicate_days(days: Column) -> Column:
    return F.filter(
        days, lambda day, index: ~F.get(days, index + 1)["key"].eqNullSafe(day["key"])
    )


def _parse_number(text: Column, sql_type: str) -> Column:
    if not sql_type.startswith("decimal"):
        return text.try_cast(sql_type)
    # Rounding a number with a huge negative exponent can stall a task for minutes. Short-circuit
    # when the exponent exceeds the possible digit count by enough that the result must be zero.
    exponent = F.regexp_extract(text, _NEGATIVE_EXPONENT_PATTERN, 1).try_cast("double")
    rounds_to_zero = text.contains("-") & (exponent > F.length(text) + 5)
    return F.when(rounds_to_zero, F.lit(0).cast(sql_type)).otherwise(
        text.try_cast(sql_type)
    )
