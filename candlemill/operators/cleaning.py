"""Validating raw bars, and reducing them to one clean bar per stock and day."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import ISO_DATE_PATTERN, parse_iso_date
from candlemill.functions.text import full_match
from candlemill.operators.series import derive_price_fields, flag_known_stocks
from candlemill.operators.skew import top_n_per_key
from candlemill.session import is_broadcastable, materialize
from candlemill.tables import BAR_KEY, CLEAN_BARS, OHLC, RAW_PRICES

SYMBOL_PATTERN = "[A-Z]{1,5}"
DEFAULT_YEAR_RANGE = (2020, 2026)
# About forty years of trading days. A stock with more bars has mostly been fetched over and over.
SKEWED_STOCK_BARS = 10_000

# What the reject log says for each rule, in the order it says it.
REJECTION_MESSAGES = {
    "is_valid_symbol": "Invalid symbol format",
    "is_positive_prices": "Negative/zero prices",
    "is_valid_ohlc_relationship": "Invalid OHLC relationship",
    "is_valid_volume": "Invalid volume",
    "is_valid_date_range": "Date out of range",
    "is_valid_date": "Invalid date",
    "is_known": "Unknown stock",
}

YearRange = tuple[int, int] | None


def bar_rules(years: YearRange = None) -> dict[str, Column]:
    """Return each rule's outcome by name. A null text fails, and a null number counts as 0.

    Args:
        years: The first and last acceptable year; None leaves the date-range rule out.
    """
    day = F.col("price_date")
    opening, high, low, close = (F.coalesce(name, F.lit(0)) for name in OHLC)
    rules = {
        "is_valid_symbol": full_match(F.col("symbol"), SYMBOL_PATTERN),
        "is_valid_date": parse_iso_date(day).isNotNull(),
        **({"is_valid_date_range": _is_date_in_range(day, *years)} if years else {}),
        "is_valid_price_format": close > 0,
        "is_positive_prices": F.least(opening, high, low, close) > 0,
        "is_valid_ohlc_relationship": opening.between(low, high)
        & close.between(low, high),
        "is_valid_volume": F.coalesce("volume", F.lit(0)) >= 0,
    }
    return {name: F.coalesce(rule, F.lit(False)) for name, rule in rules.items()}


def validate_bars(raw: DataFrame, years: YearRange = None) -> DataFrame:
    """Add one flag per rule, and ``is_valid_row`` for all of them together."""
    rules = bar_rules(years)
    return raw.withColumns(rules).withColumn(
        "is_valid_row", reduce(and_, map(F.col, rules))
    )


def valid_bars(raw: DataFrame, years: YearRange = None) -> DataFrame:
    """Keep the bars that pass every rule, with ``price_date`` as a date."""
    passing = raw.select(*RAW_PRICES.columns).filter(
        reduce(and_, bar_rules(years).values())
    )
    return passing.withColumn("price_date", F.col("price_date").try_cast("date"))


def filter_invalid_bars(
    raw: DataFrame, years: YearRange = None, stocks: DataFrame | None = None
) -> DataFrame:
    """Keep the other bars unchanged, with a ``validation_message`` naming each broken rule.

    With ``stocks``, it is also a rule that the master list has the bar's stock.
    """
    rules = bar_rules(years)
    if stocks is not None:
        raw, rules["is_known"] = flag_known_stocks(raw, stocks), F.col("is_known")
    texts = [
        F.when(~rules[name], f"{text}; ")
        for name, text in REJECTION_MESSAGES.items()
        if name in rules
    ]
    return raw.filter(~reduce(and_, rules.values())).select(
        *RAW_PRICES.columns, F.concat_ws("", *texts).alias("validation_message")
    )


def dedupe_order(latest_wins: bool = False) -> list[Column]:
    """Return the order in which versions of one bar are preferred; it never depends on arrival."""
    fetched = F.col("extraction_timestamp")
    return [
        fetched.desc() if latest_wins else fetched.asc(),
        *map(F.asc, OHLC),
        F.asc_nulls_last("volume"),
        F.asc("symbol"),
    ]


def dedupe_bars(valid: DataFrame, latest_wins: bool = False) -> DataFrame:
    """Keep one bar per stock and day: the earliest extraction, or with ``latest_wins`` the latest.

    The shuffle is by stock and day, so a stock that is fetched at all hours spreads out.
    """
    return top_n_per_key(valid, BAR_KEY, dedupe_order(latest_wins))


def select_bars_to_upsert(valid: DataFrame, held: DataFrame) -> DataFrame:
    """Return the best of the ``valid`` bars for each day where ``held`` has none or a worse one."""
    offered = dedupe_bars(valid)
    rivals = held.join(valid.select(*BAR_KEY).distinct(), list(BAR_KEY), "left_semi")
    contest = offered.withColumn("_offered", F.lit(True)).unionByName(
        rivals.withColumn("_offered", F.lit(False))
    )
    winners = top_n_per_key(contest, BAR_KEY, [*dedupe_order(), "_offered"])
    return winners.filter("_offered").drop("_offered")


def clean_bars(valid: DataFrame) -> DataFrame:
    """Turn valid bars into the twelve-column clean layout, with price changes and daily returns.

    On a large input a job runs first, which counts each stock's bars.
    """
    bars = _dedupe_by_stock(valid).withColumns(
        {name: F.col(name).cast("double") for name in OHLC}
    )
    return derive_price_fields(bars).select(*CLEAN_BARS.columns)


def _dedupe_by_stock(valid: DataFrame) -> DataFrame:
    """Give the rows of ``dedupe_bars`` within the shuffle by stock that a history needs anyway.

    Only busy stocks are first thinned day by day, so that none of them fills a task. A small
    input, or one with too many busy stocks to broadcast, goes day by day as a whole.
    """
    if is_broadcastable(valid):
        return dedupe_bars(valid)
    counts = valid.groupBy(F.col("stock_id").alias("busy_id")).count()
    busy = materialize(
        counts.filter(F.col("count") > SKEWED_STOCK_BARS).drop("count"), "busy-stocks"
    )
    if not is_broadcastable(busy):
        return dedupe_bars(valid)
    is_busy = F.col("stock_id").eqNullSafe(F.col("busy_id"))
    thinned = dedupe_bars(valid.join(F.broadcast(busy), is_busy, "left_semi"))
    others = valid.join(F.broadcast(busy), is_busy, "left_anti")
    return dedupe_bars(others.union(thinned).repartition("stock_id"))


def _is_date_in_range(day: Column, first_year: int, last_year: int) -> Column:
    def part(start: int, length: int) -> Column:
        return F.substring(day, start, length).try_cast("int")

    return (
        full_match(day, ISO_DATE_PATTERN)
        & part(1, 4).between(first_year, last_year)
        & part(6, 2).between(1, 12)
        & part(9, 2).between(1, 31)
    )
