"""Build a vocabulary of any size from a corpus and encode its texts as word ids.

The vocabulary is a partitioned table that is never loaded into a single process. Texts are
tokenised in blocks, and each block looks up each distinct word once, so frequent words do not
become hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlemill.llm.arrays import (
    enable_memory_reuse,
    lengths_to_offsets,
    parent_indices,
)
from candlemill.llm.corpus import session_settings, settle, temporary_checkpoint
from candlemill.llm.packets import Batches, pack, unpack
from candlemill.llm.text import Words, iter_blocks, slices_to_binary
from candlemill.operators.skew import with_row_number

# Reserved word ids. ANY pads the missing positions of a shorter n-gram.
ANY, START, END, UNKNOWN, FIRST_WORD = range(5)

# Each block has one row per distinct word, plus one row with its packed ``documents`` and their
# dictionary indices (``places``).
_SPLIT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ("block", "place", "key", "target", "all", "holders"), pa.int64()
        ),
        **dict.fromkeys(("documents", "places"), pa.binary()),
    }
)

_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class EncodedCorpus:
    """Texts encoded as word ids, with each id's frequency in the target and in all documents.

    Attributes:
        texts: ``doc_id``, ``is_target`` and ``text``, which holds one ``dtype`` id per word.
        vocabulary: Each word's ``id`` and ``target`` and ``all`` counts. Frequent words have low ids.
        reserved: Target and overall counts of the reserved ids, as two rows.
        tokens: Target and overall token totals, including end markers.
        n_ids: The number of ids, including reserved ones.
    """

    texts: DataFrame
    vocabulary: DataFrame
    reserved: np.ndarray
    tokens: np.ndarray
    n_ids: int
    dtype: np.dtype


def encode_corpus(texts: DataFrame, size: int | None = None) -> EncodedCorpus:
    """Build the vocabulary and encode ``texts`` as word ids.

    A word gets an id if it occurs in multiple documents and more than once in the target.

    Args:
        texts: ``doc_id`` (unique, non-null), ``text`` and ``is_target`` (non-null).
        size: If given, keep at most this many words, ranked by frequency in the target.
    """
    sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("target", "all")]
    with temporary_checkpoint(
        texts.mapInArrow(_dictionary_encode_blocks, from_arrow_schema(_SPLIT_SCHEMA)),
        "words",
    ) as blocks:
        words = blocks.where(F.col("key").isNotNull())

        word_counts = words.groupBy("key").agg(*sums, F.sum("holders").alias("holders"))
        word_counts = word_counts.where(
            (F.col("holders") > 1) & (F.col("target") > 1)
        ).drop("holders")
        word_counts = settle(word_counts, "word-counts")
        if size is not None:
            word_counts = _keep_most_frequent(word_counts, size)
        ranked = with_row_number(word_counts, "id", [F.desc("all"), "key"])
        vocabulary = settle(
            ranked.withColumn("id", F.col("id") + FIRST_WORD - 1), "vocabulary"
        )
        n_words, *in_vocab_counts = vocabulary.agg(F.count("*"), *sums).first()
        dtype = np.promote_types(np.uint32, np.min_scalar_type(FIRST_WORD + n_words))

        word_ids = words.select("block", "place", "key").join(
            vocabulary.select("key", "id"), "key"
        )
        word_ids = word_ids.groupBy("block").applyInArrow(
            _pack_block_ids, "block long, ids binary"
        )
        packed_docs = blocks.where(F.col("key").isNull()).select(
            "block", "documents", "places"
        )
        # Free the lookup's shuffle files before shuffling the texts, to limit peak disk usage.
        with temporary_checkpoint(word_ids, "block-words") as word_ids:
            encoded = packed_docs.join(
                word_ids.hint("merge"), "block", "left"
            ).mapInArrow(
                partial(_to_encoded_documents, dtype),
                "doc_id long, is_target boolean, text binary",
            )
            with session_settings(texts.sparkSession, _COMPRESSION_SETTINGS):
                encoded = settle(encoded, "word-ids")
        total_counts = np.array(words.agg(*sums).first())

    reserved = np.zeros((2, FIRST_WORD), np.int64)
    reserved[:, END] = encoded.agg(F.count_if("is_target"), F.count("*")).first()
    reserved[:, START], reserved[:, UNKNOWN] = (
        reserved[:, END],
        total_counts - in_vocab_counts,
    )
    tokens = total_counts + reserved[:, END]
    return EncodedCorpus(
        encoded, vocabulary, reserved, tokens, FIRST_WORD + n_words, dtype
    )


def _keep_most_frequent(words: DataFrame, size: int) -> DataFrame:
    """Keep at most ``size`` words by target frequency; ties are kept or dropped together."""
    histogram = (
        words.groupBy("target")
        .count()
        .orderBy(F.desc("target"))
        .limit(size + 1)
        .toArrow()
    )
    excluded_freqs = np.asarray(histogram["target"])[
        np.cumsum(np.asarray(histogram["count"])) > size
    ]
    return words.where(F.col("target") > int(excluded_freqs.max(initial=0)))


def _dictionary_encode_blocks(batches: Batches) -> Batches:
    """Yield each block's dictionary of distinct words, and its texts packed as dictionary indices."""

    def build_batch(num_rows: int, **columns) -> pa.RecordBatch:
        arrays = [
            columns.get(field.name, pa.nulls(num_rows, field.type))
            for field in _SPLIT_SCHEMA
        ]
        return pa.record_batch(arrays, schema=_SPLIT_SCHEMA)

    for block in iter_blocks(batches):
        words = Words(block["text"], fold_case=True)
        doc_ids = np.asarray(block["doc_id"])
        is_target = np.asarray(block["is_target"])
        encoded = pa.array(words.hashes().view(np.int64)).dictionary_encode()
        dict_indices = np.asarray(encoded.indices)
        dict_size = len(encoded.dictionary)
        doc_indices = parent_indices(words.counts)
        # Cap document frequency at 2: it only matters whether a word is in multiple documents.
        sample_doc = np.empty(dict_size, np.int64)
        doc_freqs = np.ones(dict_size, np.int64)
        sample_doc[dict_indices] = doc_indices
        doc_freqs[dict_indices[sample_doc[dict_indices] != doc_indices]] = 2
        yield build_batch(
            dict_size,
            block=np.full(dict_size, doc_ids[0]),
            place=np.arange(dict_size),
            key=encoded.dictionary,
            target=np.bincount(
                dict_indices[is_target[doc_indices]], minlength=dict_size
            ),
            all=np.bincount(dict_indices, minlength=dict_size),
            holders=doc_freqs,
        )
        documents = pack(np.stack((doc_ids, is_target, words.counts)))
        packed_indices = pack(np.stack((doc_indices, dict_indices)))
        yield build_batch(
            1, block=doc_ids[:1], documents=[documents], places=[packed_indices]
        )


def _pack_block_ids(found: pa.Table) -> pa.Table:
    """Pack a block's in-vocabulary word ids, avoiding the per-element boxing of ``collect_list``."""
    ids = np.stack((found["place"], found["id"]))
    return pa.table(
        {"block": found["block"][:1], "ids": [pack(ids[:, np.argsort(ids[0])])]}
    )


def _to_encoded_documents(dtype: np.dtype, batches: Batches) -> Batches:
    """Unpack blocks into documents, mapping dictionary indices to word ids or ``UNKNOWN``."""
    enable_memory_reuse()
    for batch in batches:
        for _, documents, dict_indices, ids in zip(*batch.columns):
            doc_ids, is_target, word_counts = unpack(documents.as_py())
            dict_indices = unpack(dict_indices.as_py())[1]
            id_lookup = np.full(dict_indices.max(initial=0) + 1, UNKNOWN, dtype)
            if ids.is_valid:
                in_vocab_indices, ids = unpack(ids.as_py())
                id_lookup[in_vocab_indices] = ids
            offsets = lengths_to_offsets(word_counts) * dtype.itemsize
            texts = slices_to_binary(
                id_lookup[dict_indices].view(np.uint8), offsets[:-1], offsets[1:]
            )
            yield pa.record_batch(
                [doc_ids, is_target > 0, texts], ["doc_id", "is_target", "text"]
            )
