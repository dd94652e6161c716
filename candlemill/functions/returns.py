"""Price changes as percentages. The order of operations is part of each definition."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlemill.functions.rounding import round_ties_up


def as_double(column: str) -> Column:
    """Cast the named column to double."""
    return F.col(column).cast("double")


def percent_of(part: Column, whole: Column) -> Column:
    """Return ``(part / whole) * 100``, or null if ``whole`` is 0."""
    return F.try_divide(part, whole) * 100


def percent_return(close: Column, previous_close: Column) -> Column:
    """Compute the unrounded percentage return; null unless ``previous_close`` is positive."""
    close = close.cast("double")
    previous_close = previous_close.cast("double")
    return F.when(
        previous_close > 0, percent_of(close - previous_close, previous_close)
    )


def daily_return(close: Column, previous_close: Column) -> Column:
    """Compute the published daily return, rounded to four decimals; 0 if undefined."""
    return F.coalesce(round_ties_up(percent_return(close, previous_close)), F.lit(0.0))


def open_to_close_pct() -> Column:
    """Compute a bar's percentage change from open to close, rounded to four decimals."""
    open_price = as_double("open_price")
    return round_ties_up(percent_of(as_double("close_price") - open_price, open_price))


def exact_return_pct(close: Column, previous_close: Column) -> Column:
    """Compute the return on decimal prices to two decimals; null if ``previous_close`` is 0."""
    return F.round(
        F.try_divide((close - previous_close) * 100, previous_close), 2
    ).cast("decimal(22,2)")
