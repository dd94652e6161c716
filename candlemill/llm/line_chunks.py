"""Multi-line deduplication with content-defined chunking, using only built-in Spark functions.

A rolling hash is computed over a text's line hashes, and a chunk ends at each local minimum.
Boundaries depend only on nearby lines, so a shared passage is chunked the same way at any offset,
except at its edges. Those edges, short passages and runs of identical lines do not fill a whole
chunk, so sliding windows of the minimum duplicate length are matched as well. Chunks and windows
with matching hashes are then compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.corpus import (
    NON_WHITESPACE,
    passthrough_columns,
    with_doc_key,
    null_to_empty,
    select_keyed_documents,
    settle,
    sparse_join,
)
from candlemill.operators.skew import salted_join

_RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed_lines", "n_removed_chunks")


def split_line_chunks(docs: DataFrame, window: int = 2, radius: int = 1) -> DataFrame:
    """Split each text into content-defined chunks of LF-delimited lines, without a shuffle.

    Args:
        window: The number of lines covered by the rolling hash.
        radius: A boundary's hash must be the minimum within this many lines on either side. Chunks
            have more than ``radius`` lines if the text does, and ``2 * radius + 1`` on average.

    Returns:
        ``doc_id``, ``first_line`` (zero-based), ``n_lines`` and ``chunk``. Null text is treated as
        empty.
    """
    if window < 1 or radius < 1:
        raise ValueError("window and radius must be at least 1.")
    lines, hashes, rolling, boundaries = map(
        F.col, ("lines", "hashes", "rolling", "cuts")
    )

    rolling_expr = hashes
    for lag in range(1, window):
        rolling_expr = F.zip_with(
            rolling_expr, _shift_right(hashes, lag), _rolling_hash_step(lag)
        )

    def get_boundary(value: Column, index: Column) -> Column:
        is_local_min = (index >= radius) & (index < F.size(rolling) - radius - 1)
        for step in range(1, radius + 1):
            is_local_min &= (value < F.get(rolling, index - step)) & (
                value <= F.get(rolling, index + step)
            )
        return F.when(is_local_min, index + 1)

    chunks = F.zip_with(
        F.array_prepend(boundaries, 0),
        F.array_append(boundaries, F.size(lines)),
        _chunk_struct,
    )
    return (
        docs.select("doc_id", F.split(null_to_empty("text"), "\n").alias("lines"))
        .withColumn("hashes", F.transform(lines, lambda line: F.xxhash64(line)))
        .withColumn("rolling", rolling_expr)
        .withColumn("cuts", F.array_compact(F.transform(rolling, get_boundary)))
        # The array is never empty, but plain inline makes Spark recompute it for an emptiness check.
        .select("doc_id", F.inline_outer(chunks))
    )


def build_line_windows(docs: DataFrame, size: int = 2) -> DataFrame:
    """Return every sliding window of ``size`` non-blank lines, including blank lines between them.

    If a text has leading or trailing blank lines, its first or last window is emitted again with
    those lines included.

    Returns:
        The same columns as ``split_line_chunks``.
    """
    if size < 1:
        raise ValueError("size must be at least 1.")
    lines, non_blank, starts, ends = map(F.col, ("lines", "filled", "firsts", "ends"))
    line_indices = F.transform(
        lines, lambda line, index: F.when(line.rlike(NON_WHITESPACE), index)
    )
    n_windows = F.greatest(F.size(non_blank) - size + 1, F.lit(0))
    head = F.when(F.get(starts, 0) > 0, _chunk_struct(F.lit(0), F.get(ends, 0)))
    last_start = F.get(starts, n_windows - 1)
    last_end = F.get(ends, n_windows - 1)
    tail = F.when(last_end < F.size(lines), _chunk_struct(last_start, F.size(lines)))
    windows = F.concat(F.zip_with(starts, ends, _chunk_struct), F.array(head, tail))
    return (
        docs.select("doc_id", F.split(null_to_empty("text"), "\n").alias("lines"))
        .withColumn("filled", F.array_compact(line_indices))
        .withColumn("firsts", F.slice(non_blank, 1, n_windows))
        .withColumn(
            "ends",
            F.transform(F.slice(non_blank, size, n_windows), lambda last: last + 1),
        )
        .select("doc_id", F.inline_outer(windows))
        .filter(F.col("chunk").isNotNull())
    )


def find_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1, min_lines: int = 2
) -> DataFrame:
    """Find chunks and windows that duplicate an earlier one in ``doc_id`` and line order.

    Results may overlap. Together they cover every duplicate passage from its first to its last
    non-blank line.

    Args:
        docs: Documents with a unique, non-null ``doc_id`` and a ``text`` column.
        min_lines: The minimum number of non-blank lines for a passage to count as a duplicate.

    Returns:
        ``doc_id``, ``first_line``, ``n_lines``, and the first occurrence's ``original_doc_id``.
    """
    duplicate_chunks = _filter_repeats(
        split_line_chunks(docs, window, radius), min_lines
    )
    return duplicate_chunks.union(
        _filter_repeats(build_line_windows(docs, max(min_lines, 1)), min_lines)
    ).distinct()


def remove_repeated_chunks(
    docs: DataFrame,
    window: int = 2,
    radius: int = 1,
    min_lines: int = 2,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate multi-line passages within and across documents, keeping the first occurrence.

    Returns:
        One row per document, as identified by ``corpus.with_doc_key``: ``doc_id``, the remaining
        ``text``, ``n_lines`` (before removal; 0 if null or empty), ``n_removed_lines``,
        ``n_removed_chunks`` (contiguous runs of removed lines) and the columns in ``keep``. Text
        with no removals, including null, is unchanged. Fully removed text becomes an empty string.
    """
    keep = passthrough_columns(keep, (*_RESULT_COLUMNS, "doc_key"))
    keyed_docs = with_doc_key(docs, keep)
    duplicates = find_repeated_chunks(
        select_keyed_documents(keyed_docs), window, radius, min_lines
    )
    line_indices = F.sequence("first_line", F.col("first_line") + F.col("n_lines") - 1)
    removals = duplicates.groupBy(F.col("doc_id").alias("doc_key")).agg(
        F.array_distinct(F.flatten(F.collect_list(line_indices))).alias("removed")
    )
    run_starts = F.array_except(
        "removed", F.transform("removed", lambda index: index + 1)
    )
    removals = removals.withColumn("chunks", F.size(run_starts).cast("long"))
    df = keyed_docs.select("doc_key", "text", F.struct("doc_id", *keep).alias("row"))
    df = sparse_join(df, settle(removals, "chunk-removals"), ["doc_key"], "left")

    lines, removed = F.col("lines"), F.col("removed")
    retained_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: lines[index]), "\n"
    )
    return df.withColumn("lines", F.split("text", "\n")).select(
        "row.doc_id",
        F.when(removed.isNull(), F.col("text")).otherwise(deduped_text).alias("text"),
        F.when(F.col("text") != "", F.size(lines))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size(removed), F.lit(0))
        .cast("long")
        .alias("n_removed_lines"),
        F.coalesce("chunks", F.lit(0)).alias("n_removed_chunks"),
        *(F.col("row")[name].alias(name) for name in keep),
    )


def _filter_repeats(chunks: DataFrame, min_lines: int) -> DataFrame:
    """Return the chunks or windows that duplicate an earlier, non-overlapping one."""
    chunks = chunks.withColumn("hash", F.xxhash64("chunk"))
    duplicate_hashes = (
        chunks.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    candidates = settle(
        sparse_join(chunks, settle(duplicate_hashes, "chunk-hashes"), ["hash"]),
        "chunks",
    )
    candidates = candidates.filter(
        F.regexp_count("chunk", F.lit(rf"{NON_WHITESPACE}[^\n]*")) >= min_lines
    )

    # Group and join on the chunk text itself, so that matches are verified byte for byte.
    start = F.struct("doc_id", F.col("first_line").alias("line"))
    end = F.struct("doc_id", (F.col("first_line") + F.col("n_lines")).alias("line"))
    originals = candidates.groupBy("chunk").agg(F.min(end).alias("original"))
    return (
        salted_join(candidates, originals, ["chunk"], row_id="doc_id")
        .filter(start >= F.col("original"))
        .selectExpr(
            "doc_id", "first_line", "n_lines", "original.doc_id AS original_doc_id"
        )
    )


def _chunk_struct(first: Column, end: Column) -> Column:
    """Build the chunk struct for ``lines`` from ``first`` (inclusive) to ``end`` (exclusive)."""
    text = F.array_join(F.slice("lines", first + 1, end - first), "\n")
    return F.struct(
        first.alias("first_line"), (end - first).alias("n_lines"), text.alias("chunk")
    )


def _shift_right(values: Column, offset: int) -> Column:
    """Shift an array right by ``offset`` positions, padding with zeros."""
    padded = F.concat(F.array_repeat(F.lit(0).cast("long"), offset), values)
    return F.slice(padded, 1, F.size(values))


def _rolling_hash_step(lag: int):
    """Return a function that combines a cyclic polynomial hash with the hash ``lag`` lines back."""

    def combine(acc: Column, line_hash: Column) -> Column:
        rotated = F.shiftleft(line_hash, lag).bitwiseOR(
            F.shiftrightunsigned(line_hash, 64 - lag)
        )
        return acc.bitwiseXOR(rotated)

    return combine
