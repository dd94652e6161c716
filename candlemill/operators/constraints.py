"""Check, unique and foreign key constraints for the warehouse, as Parquet enforces none itself."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.operators.skew import salted_join
from candlemill.tables import OHLC


def price_violations(
    bar: DataFrame | Column | Mapping[str, Column],
) -> dict[str, Column]:
    """Map each price constraint to its violation condition. A null comparison is not a violation.

    Args:
        bar: Any object that exposes a bar's prices and volume by column name.
    """
    open_, high, low, close = (bar[name] for name in OHLC)
    return {
        "chk_positive_prices": F.least(open_, high, low, close) <= 0,
        "chk_high_low": high < low,
        "chk_high_is_highest": high < F.greatest(open_, close),
        "chk_low_is_lowest": low > F.least(open_, close),
        "chk_positive_volume": bar["volume"] < 0,
    }


def run_violations(runs: DataFrame) -> dict[str, Column]:
    """Map each run log constraint to its violation condition."""
    return {"chk_execution_duration": runs["duration_seconds"] < 0}


def any_violation(violations: Mapping[str, Column]) -> Column:
    """Return a non-null boolean column that is true if any constraint is violated."""
    return F.coalesce(reduce(or_, violations.values()), F.lit(False))


def check_constraints(df: DataFrame, violations: Mapping[str, Column]) -> DataFrame:
    """Return the invalid rows, with the names of the violated constraints in ``broken_rules``."""
    names = [F.when(is_violated, name) for name, is_violated in violations.items()]
    return df.filter(any_violation(violations)).withColumn(
        "broken_rules", F.concat_ws(",", *names)
    )


def check_keys(
    df: DataFrame,
    row_id: str,
    unique: Sequence[str],
    required: Sequence[str] = (),
    max_lengths: Mapping[str, int] | None = None,
    types: Mapping[str, str] | None = None,
    stored: DataFrame | None = None,
    nulls_collide: bool = False,
) -> DataFrame:
    """Return ``row_id``, ``column_name`` and ``violation`` for each constraint violation in ``df``.

    Args:
        unique: Unique key columns. All rows that share a key are reported as ``REPEATED``.
        required: Non-nullable columns. Nulls are reported as ``NOT_NULL``.
        max_lengths: Length limits in code points. Longer strings are reported as ``TOO_LONG``.
        types: Target SQL types. Numbers that overflow them are reported as ``TOO_WIDE``.
        stored: The table's existing rows. Conflicting keys are reported as ``ALREADY_STORED``.
        nulls_collide: Whether keys are compared with null-safe equality. If false, a key that
            contains a null is never a duplicate.
    """
    # Wrap the key in a struct to make the comparison null-safe.
    key = F.struct(*unique).alias("_unique")
    keys = df.select(*unique, F.lit(False).alias("is_stored"))
    if stored is not None:
        keys = keys.unionByName(stored.select(*unique, F.lit(True).alias("is_stored")))
    duplicate_keys = (
        (keys if nulls_collide else keys.dropna())
        .groupBy(key)
        .agg(
            F.bool_or("is_stored").alias("_is_stored"),
            F.count_if(~F.col("is_stored")).alias("_offered"),
        )
        .filter(F.col("_offered") + F.col("_is_stored").cast("int") > 1)
    )

    key_name = ",".join(unique)
    checks = [
        *((name, "NOT_NULL", F.col(name).isNull()) for name in required),
        (key_name, "ALREADY_STORED", F.col("_is_stored")),
        (key_name, "REPEATED", F.col("_offered") > 1),
    ]
    for name, limit in (max_lengths or {}).items():
        checks.append((name, "TOO_LONG", F.length(name) > limit))
    for name, sql_type in (types or {}).items():
        overflows = F.col(name).isNotNull() & F.col(name).try_cast(sql_type).isNull()
        checks.append((name, "TOO_WIDE", overflows))

    violations = [
        F.when(
            is_violated,
            F.struct(F.lit(name).alias("column_name"), F.lit(code).alias("violation")),
        )
        for name, code, is_violated in checks
    ]
    return salted_join(
        df.select("*", key), duplicate_keys, ["_unique"], "left", row_id
    ).select(row_id, F.inline(F.array_compact(F.array(*violations))))


def daily_key_report(df: DataFrame, date_column: str) -> DataFrame:
    """Report duplicate (stock, date) key statistics for each stock."""
    is_duplicate = F.col("count") > 1
    return (
        df.groupBy("stock_id", date_column)
        .count()
        .groupBy("stock_id")
        .agg(
            F.sum("count").alias("records_checked"),
            F.count("*").alias("key_count"),
            F.count_if(is_duplicate).alias("repeated_keys"),
            F.sum(F.when(is_duplicate, F.col("count")).otherwise(0)).alias(
                "records_failed"
            ),
            F.min(F.when(is_duplicate, F.col(date_column))).alias(
                "first_repeated_date"
            ),
        )
    )


class ForeignKey(NamedTuple):
    """A column that references ``parent`` from the ``children`` tables, which are keyed by name."""

    column: str
    parent: DataFrame
    children: Mapping[str, DataFrame]


def find_orphans(*foreign_keys: ForeignKey) -> DataFrame:
    """Count orphan rows per child table and missing parent id, ignoring null foreign keys.

    Child rows are aggregated by id before the join, so hot keys cannot skew it.
    """

    def count_orphans(key: ForeignKey) -> DataFrame:
        child_ids = [
            child.select(F.lit(name).alias("child_table"), key.column)
            for name, child in key.children.items()
        ]
        return (
            reduce(DataFrame.unionByName, child_ids)
            .filter(F.col(key.column).isNotNull())
            .groupBy("child_table", key.column)
            .count()
            .join(key.parent.select(key.column), key.column, "left_anti")
            .select(
                "child_table",
                F.lit(key.column).alias("key_column"),
                F.col(key.column).alias("missing_id"),
                F.col("count").alias("orphan_rows"),
            )
        )

    return reduce(DataFrame.unionByName, map(count_orphans, foreign_keys))
