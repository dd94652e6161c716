"""Skew-safe joins and window operations that keep tasks balanced when the data has hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.session import is_broadcastable, materialize

# A key outside the 10,000 most frequent accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
ROWS_PER_SALT = 1000
# Salts are hash-partitioned, so with only a few they would often collide in the same task.
FEWEST_SALTS, MOST_SALTS = 128, 10_000


def top_n_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Return the top ``n`` rows for each key.

    Spark also applies the row number limit before the shuffle, so a hot key shuffles at most
    ``n`` rows per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def salt_hot_keys(
    df: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    row_id: str | None,
    rows_per_salt: int,
    min_salts: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt`` to both DataFrames so that a shuffle on key and salt produces balanced tasks.

    The keys in ``df`` are counted first. Each hot key, including null, gets a number of salts
    proportional to its row count. Only the matching rows in ``other`` are replicated, once per
    salt.

    Args:
        row_id: A column that varies among rows with the same key. If None, rows are salted by
            input partition alone, which also works for exact duplicates.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(df.schema[name].dataType) for name in on)
    ).alias("_key")
    required_salts = F.ceil(F.col("count") / rows_per_salt)
    num_salts = F.least(F.greatest(required_salts, F.lit(min_salts)), F.lit(MOST_SALTS))
    hot_key_counts = (
        df.groupBy(key_hash)
        .count()
        .filter(required_salts > 1)
        .orderBy(F.desc("count"), "_key")
    )
    hot_keys = F.broadcast(
        hot_key_counts.limit(MAX_HOT_KEYS).select("_key", num_salts.alias("_salts"))
    )

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = (
            side.select("*", key_hash)
            .join(hot_keys, "_key", "left")
            .fillna({"_salts": 1})
        )
        return joined.select(*side.columns, salt.alias("_salt"))

    # Unlike a random number, this hash gives a row the same salt when its task is retried.
    row_hash = F.xxhash64(F.spark_partition_id(), *([row_id] if row_id else []))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    return add_salt(df, F.pmod(row_hash, "_salts")), add_salt(other, all_salts)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    row_id: str | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a lookup table with about one row per key.

    Uses a plain join if either side is within the session's broadcast threshold, and salts hot
    keys otherwise. Adaptive query execution (AQE) also handles skewed joins, but only when both
    sides come directly from a shuffle, and not in every micro-batch.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        row_id: See ``salt_hot_keys``.
    """
    if is_broadcastable(lookup) or is_broadcastable(df):
        return df.join(lookup, list(on), how)
    left, right = salt_hot_keys(df, lookup, on, row_id, ROWS_PER_SALT, FEWEST_SALTS)
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def with_row_number(
    df: DataFrame,
    output_column: str,
    order: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in ``order``, globally or within groups of any size.

    Rows are range-partitioned evenly and each partition is numbered independently. A group that
    spans several partitions is offset by its row count in the preceding ones. The ``partition_by``
    columns must not be null.
    """
    partitioned = df.repartitionByRange(*partition_by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    # Range bounds are sampled, so materialize to give counting and numbering the same partitions.
    partitioned = materialize(partitioned, "ranges")

    range_window = Window.partitionBy(*partition_by).orderBy("_range")
    offsets = (
        partitioned.groupBy(*partition_by, "_range")
        .count()
        .withColumn("_shift", F.sum("count").over(range_window) - F.col("count"))
        .filter(F.col("_shift") > 0)
        .drop("count")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by, "_range").orderBy(*order)
    )
    return (
        partitioned.withColumn(output_column, row_number)
        # Broadcasts at most one row per partition: only its first group can have started earlier.
        .join(F.broadcast(offsets), [*partition_by, "_range"], "left")
        .withColumn(
            output_column, F.col(output_column) + F.coalesce("_shift", F.lit(0))
        )
        .select(*df.columns, output_column)
    )


def with_previous_non_null(
    df: DataFrame,
    output_column: str,
    value: Column,
    order: Sequence[str],
    partition_by: Sequence[str],
) -> DataFrame:
    """Add the last non-null ``value`` from the preceding rows, within groups of any size.

    As in ``with_row_number``, range partitions are processed independently. A group that spans
    several partitions carries its last value forward from the preceding ones. The ``partition_by``
    columns must not be null.
    """
    partitioned = df.withColumn("_value", value).repartitionByRange(
        *partition_by, *order
    )
    partitioned = materialize(
        partitioned.withColumn("_range", F.spark_partition_id()), "ranges"
    )

    def previous_non_null(key: Sequence[str], order_by: Sequence[str]) -> Column:
        window = Window.partitionBy(*key).orderBy(*order_by)
        return F.last("_value", True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    sort_key = F.when(F.col("_value").isNotNull(), F.struct(*order))
    boundary_values = (
        partitioned.groupBy(*partition_by, "_range")
        .agg(F.max_by("_value", sort_key).alias("_value"))
        .select(
            *partition_by,
            "_range",
            previous_non_null(partition_by, ["_range"]).alias("_inherited"),
        )
        .filter(F.col("_inherited").isNotNull())
    )
    return (
        partitioned.withColumn(
            output_column, previous_non_null([*partition_by, "_range"], order)
        )
        # Broadcasts at most one row per partition: only its first group can have started earlier.
        .join(F.broadcast(boundary_values), [*partition_by, "_range"], "left")
        .withColumn(output_column, F.coalesce(output_column, "_inherited"))
        .select(*df.columns, output_column)
    )


def top_n_rows(
    df: DataFrame, output_column: str, order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the global top ``n`` rows, with a 1-based row number prepended as ``output_column``.

    Each task keeps only its local top ``n``, so only ``n`` rows reach the unpartitioned window.
    """
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias(output_column), "*")
