"""Spark helpers shared by the corpus operators: table schemas, document keys and sparse joins."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.llm.text import BLOCK_BYTES, iter_blocks
from candlemill.operators.skew import top_n_per_key
from candlemill.session import is_broadcastable, materialize, get_shared_dir
from candlemill.sources.folders import Folder

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
_SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
}

WHITESPACE = r"[\x20\x09-\x0D]"
NON_WHITESPACE = r"[^\x20\x09-\x0D]"

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process small blocks anyway, and the JVM would reallocate large buffers in every task.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * BLOCK_BYTES),
}

# Size of the sparse join's bitmap filter in 64-bit words, independent of the input size.
_BITMAP_FILTER_WORDS = 1 << 17


def read(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a corpus directory."""
    return spark.read.schema(_SCHEMAS[table_name]).parquet(
        f"{corpus_dir}/{table_name}.parquet"
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(f"{NON_WHITESPACE}+"), 0)


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # Fast path: for pure ASCII, ``lower`` gives the same result and is many times faster.
    is_ascii = (F.octet_length(text) == F.length(text)) & F.is_valid_utf8(text)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def settle(frame: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and clean up its upstream shuffle files."""
    with session_settings(frame.sparkSession, _STEP_SETTINGS):
        return materialize(frame, purpose)


@contextmanager
def temporary_checkpoint(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Checkpoint like ``settle``, but to a temporary directory that is deleted on exit."""
    spark = frame.sparkSession
    name = f"{purpose}-{uuid.uuid4().hex}"
    with Folder(spark, get_shared_dir(spark)).temporary(name) as temp_dir:
        with session_settings(spark, _STEP_SETTINGS):
            frame.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(frame.schema).parquet(f"{temp_dir}/rows")


def passthrough_columns(keep: Sequence[str], reserved: Sequence[str]) -> list[str]:
    """Deduplicate ``keep`` and drop names that match one in ``reserved`` case-insensitively."""
    reserved = {name.lower() for name in reserved}
    return [name for name in dict.fromkeys(keep) if name.lower() not in reserved]


def with_doc_key(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return ``doc_key``, ``doc_id``, ``text`` and the columns in ``keep``, one row per document.

    ``doc_key`` equals ``doc_id`` when the id is unambiguous. Rows with the same id and text are
    deduplicated. If different texts share an id, the text that sorts first gets the key. The other
    texts, and rows with a null id, get a null key: they cannot be referenced, so operators pass
    them through unchanged. Only texts with duplicate ids are shuffled.
    """
    keep_cols = passthrough_columns(keep, ("doc_key", "doc_id", "text"))
    df = docs.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"), *keep_cols
    )
    duplicate_ids = (
        df.select("doc_id").dropna().groupBy("doc_id").count().where(F.col("count") > 1)
    )
    if duplicate_ids.isEmpty():
        return df.select(F.col("doc_id").alias("doc_key"), "*")

    # Wrap the text in a struct so that nulls sort first and equality is null-safe.
    packed = df.select(
        "doc_id",
        F.struct("text").alias("claim"),
        F.struct("doc_id", *keep_cols).alias("rest"),
    )
    flagged = with_membership(packed, duplicate_ids, "repeats")
    candidates = top_n_per_key(
        flagged.where("repeats"), ["doc_id", "claim"], [F.to_json("rest")]
    )
    candidates = settle(candidates, "rivals")
    canonical = candidates.groupBy("doc_id").agg(F.min("claim").alias("claim"))
    # Join on both id and text to avoid skew from a hot id.
    doc_key = F.col("doc_id").alias("doc_key")
    keyed_candidates = candidates.join(
        canonical.select("*", doc_key), ["doc_id", "claim"], "left"
    )
    resolved = (
        flagged.where(~F.col("repeats"))
        .select("*", doc_key)
        .unionByName(keyed_candidates)
    )
    unpacked_cols = (F.col("rest")[name].alias(name) for name in keep_cols)
    return settle(
        resolved.select("doc_key", "doc_id", "claim.text", *unpacked_cols), "documents"
    )


def select_keyed_documents(documents: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``columns`` from documents with a non-null ``doc_key``."""
    return documents.where(F.col("doc_key").isNotNull()).select(
        "doc_id", "text", *columns
    )


def sparse_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join wide rows to a table that matches only some of them, without shuffling the rest.

    A fixed-size bitmap of the hashed join keys of ``lookup_df`` is broadcast to prefilter ``df``.
    It has no false negatives, and its false positive rate grows with the number of keys.
    ``lookup_df`` is scanned twice, as is ``df`` in a left join.

    Args:
        on: Join key columns, which must have the same type on both sides.
        how: ``inner`` or ``left``.
    """
    key_hash = F.xxhash64(*on)
    slot = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_FILTER_WORDS)).alias(
        "_screen_slot"
    )
    bit = _bit_mask(key_hash)
    bitmap = F.broadcast(
        lookup_df.groupBy(slot).agg(F.bit_or(bit).alias("_screen_bits"))
    )
    with_bitmap = df.select("*", slot).join(bitmap, "_screen_slot", "left")

    might_match = F.coalesce("_screen_bits", F.lit(0)).bitwiseAND(bit) != 0
    for name in on:
        might_match &= F.col(name).isNotNull()
    joined = (
        with_bitmap.where(might_match)
        .select(*df.columns)
        .join(lookup_df, list(on), how)
    )
    if how == "inner":
        return joined
    unmatched = with_bitmap.where(~might_match).select(*df.columns)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def with_membership(docs: DataFrame, members: DataFrame, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether the row's ``doc_id`` is in ``members``.

    Ids are packed into bitmasks, 64 per row, so that even a large set can be broadcast without
    shuffling any text. Above the session's broadcast threshold, the matching rows are shuffled.
    """
    word_index = F.shiftright("doc_id", 6).alias("_stretch")
    bit = _bit_mask(F.col("doc_id"))
    masks = settle(
        members.groupBy(word_index).agg(F.bit_or(bit).alias("_mask")), "members"
    )
    if is_broadcastable(masks):
        joined = docs.select("*", word_index).join(
            F.broadcast(masks), "_stretch", "left"
        )
    else:
        member_ids = settle(
            members.select("doc_id", bit.alias("_mask")).distinct(), "members"
        )
        joined = sparse_join(docs, member_ids, ["doc_id"], "left")
    is_member = F.coalesce(F.col("_mask").bitwiseAND(bit) != 0, F.lit(False))
    return joined.select(
        *passthrough_columns(docs.columns, [flag_col]), is_member.alias(flag_col)
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    result_schema: str,
    keep: Sequence[str] = (),
    input_cols: Sequence[str] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Compute new columns by applying ``func`` to blocks of complete texts, without a shuffle.

    Args:
        func: Maps a block containing ``text`` and ``input_cols`` to one array per new column.
        result_schema: DDL schema of the new columns.
        keep: Columns of ``df`` to pass through, placed before the new columns.
    """
    new_fields = StructType.fromDDL(result_schema)
    types = to_arrow_schema(new_fields).types
    keep_cols = passthrough_columns(keep, new_fields.names)
    output_cols = [*keep_cols, *new_fields.names]
    input_df = df.select(*dict.fromkeys([*keep_cols, *input_cols, "text"]))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, block_bytes):
            new_arrays = [
                pa.array(values, dtype) for values, dtype in zip(func(block), types)
            ]
            yield pa.record_batch(
                [*block.select(keep_cols).columns, *new_arrays], output_cols
            )

    return input_df.mapInArrow(
        map_batches,
        StructType([*(input_df.schema[name] for name in keep_cols), *new_fields]),
    )


def _bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the position in the low six bits of ``value``."""
    bit_index = F.pmod(value, F.lit(64)).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
