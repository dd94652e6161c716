"""Database-style insert and update helpers: column defaults, surrogate keys and audit timestamps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.functions.dates import time_literal
from candlemill.operators.skew import with_row_number
from candlemill.tables import Table

TIMESTAMP_COLUMNS = ("created_at", "updated_at", "check_timestamp")


def with_defaults(df: DataFrame, table: Table, run_time: datetime) -> DataFrame:
    """Conform ``df`` to the table's schema, filling in missing columns.

    Missing audit timestamps are set to ``run_time``. Other missing columns get the table's default,
    or null if there is none. Nulls in existing columns are preserved.
    """
    defaults = {
        **table.defaults,
        **dict.fromkeys(TIMESTAMP_COLUMNS, time_literal(run_time)),
    }
    missing = {
        name: F.lit(defaults.get(name))
        for name in table.columns
        if name not in df.columns
    }
    return df.withColumns(missing).selectExpr(*table.casts)


def next_id(existing: DataFrame, column: str) -> int:
    """Return the smallest positive id greater than every existing id."""
    return max(existing.agg(F.max(column)).first()[0] or 0, 0) + 1


def assign_keys(
    df: DataFrame,
    existing: DataFrame | int,
    column: str,
    order: Sequence[str] | None = None,
) -> DataFrame:
    """Assign surrogate keys greater than those of ``existing``, a table or its maximum id.

    With ``order``, ids are consecutive and follow that order, at the cost of a sort. Otherwise
    they have gaps and are nondeterministic until the rows are written.
    """
    first_id = existing + 1 if isinstance(existing, int) else next_id(existing, column)
    if order is None:
        return df.withColumn(column, F.monotonically_increasing_id() + first_id)
    return with_row_number(df, column, order).withColumn(
        column, F.col(column) + (first_id - 1)
    )


def apply_updates(
    df: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    order: Sequence[str],
    run_time: datetime,
) -> DataFrame:
    """Update each of ``columns`` in ``df`` to the latest value set by a change, including null.

    A change sets the columns in its ``given_fields``, or all of them if that column is absent.
    Every matched row has ``updated_at`` set to ``run_time``, even if no value changes.
    """

    def get_latest_update(name: str) -> Column:
        update = F.struct(*order, F.col(name).alias("value"))
        if "given_fields" in changes.columns:
            update = F.when(F.array_contains("given_fields", name), update)
        return F.max(update).alias(name)

    patches = changes.groupBy(*key).agg(
        F.struct(*map(get_latest_update, columns)).alias("_patch")
    )
    patch = F.col("_patch")
    new_values = {
        name: F.when(patch[name].isNotNull(), patch[name]["value"]).otherwise(
            F.col(name)
        )
        for name in columns
    }
    updated_at = F.when(patch.isNotNull(), time_literal(run_time)).otherwise(
        F.col("updated_at")
    )
    patched = df.join(patches, list(key), "left").withColumns(
        {**new_values, "updated_at": updated_at}
    )
    return patched.select(*df.columns)
