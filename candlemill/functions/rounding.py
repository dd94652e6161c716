"""Rounding helpers for doubles and decimals.

Indicators and returns are doubles, with ties rounded toward positive infinity. Reports use decimal
arithmetic and round once, with ties away from zero.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles of this magnitude or more are integral, and may overflow the bigint ``floor`` returns.
_MIN_INTEGRAL_DOUBLE = 2.0**52


def round_ties_up(value: Column, places: int = 4) -> Column:
    """Round a double as ``floor(value * 10^places + 0.5) / 10^places``.

    Spark's ``round`` differs: it uses the double's decimal string and rounds negative ties down.
    """
    scale = 10.0**places
    shifted = value * scale + 0.5
    return (
        F.when(F.abs(shifted) < _MIN_INTEGRAL_DOUBLE, F.floor(shifted)).otherwise(
            shifted
        )
        / scale
    )


def to_decimal(value: Column, decimal_type: str) -> Column:
    """Convert a double already rounded to four decimals to ``decimal_type``; null on overflow.

    Scaling to an integer is several times faster than a direct cast, which goes through a string.
    """
    unscaled_value = F.rint(value * 10000).try_cast("bigint")
    return (unscaled_value * Decimal("0.0001")).try_cast(decimal_type)


def rounded_ratio(total: Column, count: Column, places: int) -> Column:
    """Divide an exact total by a count and round once; null if the count is 0.

    The cast gives the quotient a scale of at least 14, enough to avoid double-rounding errors.
    """
    return F.round(F.try_divide(total.cast("decimal(28,4)"), count), places)


def rounded_mean(column: str, places: int) -> Column:
    """Return the mean of the non-null values, rounded once.

    ``avg`` of a decimal is already rounded, so rounding again could change the last digit.
    """
    return rounded_ratio(F.sum(column), F.count(column), places)


def wide_sum(column: str) -> Column:
    """Sum a bigint column as ``decimal(38,0)`` to avoid overflow."""
    return F.sum(F.col(column).cast("decimal(38,0)"))
