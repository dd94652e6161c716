"""String matching, and string formatting for numbers and timestamps."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_match(text: Column, pattern: str) -> Column:
    """Match the entire string. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def format_fixed_decimals(number: Column, places: int) -> Column:
    """Format a four-decimal number to exactly ``places`` decimals, rounding ties away from zero."""
    return F.round(number.cast("decimal(30,4)"), places).cast("string")


def format_decimal_point(number: Column) -> Column:
    """Format a four-decimal double without trailing fractional zeros, e.g. 10, 0.5, 10.25."""
    return F.rtrim(F.rtrim(_format_without_exponent(number), F.lit("0")), F.lit("."))


def format_decimal_comma(number: Column) -> Column:
    """Format a four-decimal double with a decimal comma and at least one decimal: 3,0 or -1,25."""
    return F.replace(_format_without_exponent(number), F.lit("."), F.lit(","))


def format_timestamp(moment: Column, keep_micros: bool = False) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy/MM/dd HH:mm:ss.SSS``.

    Sub-millisecond digits are truncated unless ``keep_micros`` is set and they are non-zero.
    Avoids ``date_format``, which uses the session time zone and shifts times in a DST gap.
    """
    timestamp_str = moment.cast("string")
    fraction = F.substring(timestamp_str, 21, 6 if keep_micros else 3)
    return F.concat(
        F.replace(F.substring(timestamp_str, 1, 19), F.lit("-"), F.lit("/")),
        F.lit("."),
        F.rpad(fraction, F.when(F.length(fraction) > 3, 6).otherwise(3), "0"),
    )


def equals_ignore_case(text: Column, label: str) -> Column:
    """Match a short label case-insensitively. Unlike ``lower``, an IN list can be pushed down."""
    case_pairs = zip(label.lower(), label.upper())
    return text.isin(["".join(variant) for variant in product(*case_pairs)])


def _format_without_exponent(number: Column) -> Column:
    # Casting is much faster than format_number, but uses scientific notation outside this range.
    magnitude = F.abs(number)
    return (
        F.when((magnitude >= 1e-3) & (magnitude < 1e7), number.cast("string"))
        .when(magnitude == 0, "0.0")
        .otherwise(F.call_function("format_number", number, F.lit("0.0###")))
    )
