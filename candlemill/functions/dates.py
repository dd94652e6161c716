"""Date and ``timestamp_ntz`` helpers that are independent of the session time zone."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.text import full_match

ISO_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

_MILLIS_PER_DAY = 86_400_000


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def time_literal(moment: datetime) -> Column:
    """Return ``moment`` as a ``timestamp_ntz`` literal, converting aware datetimes to UTC."""
    if moment.tzinfo is not None:
        moment = moment.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def lookback_start_date(as_of: date, days: int) -> Column:
    """Return the start date of a lookback window as a literal, to allow predicate pushdown."""
    return F.lit((as_of - timedelta(days=days)).isoformat()).cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse strictly as ``yyyy-MM-dd``, returning null for other formats and invalid dates."""
    return F.when(
        full_match(text, ISO_DATE_PATTERN) & (text >= "0001"), text.try_cast("date")
    )


def epoch_millis(day: Column) -> Column:
    """Convert a date to epoch milliseconds at midnight UTC."""
    return F.unix_date(day).cast("bigint") * _MILLIS_PER_DAY


def epoch_micros(moment: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to epoch microseconds."""
    elapsed = moment.cast("timestamp_ntz") - time_literal(datetime(1970, 1, 1))
    return (elapsed.cast("decimal(20,6)") * 1_000_000).cast("bigint")
