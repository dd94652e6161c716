"""Remove passages duplicated from earlier documents, using prefix-partitioned suffix trees.

Nearly all suffixes in a corpus diverge within a few words, so they cannot be under a deep node. Two
passes that count short fingerprints prune them; both allow false positives but no false negatives.
The first pass scans the whole corpus, using one fingerprint for several adjacent windows. It yields
candidate passages, which are deduplicated across documents. The second pass finds windows that
occur in only one passage, which are singleton leaves. The trees in ``suffix_trees`` then determine
which of the remaining windows repeat, and how far each repeat extends.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    from_lists,
    list_sums,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    to_lists,
)
from candlemill.llm.corpus import (
    passthrough_columns,
    with_doc_key,
    map_texts,
    select_keyed_documents,
    settle,
    sparse_join,
)
from candlemill.llm.counting import (
    estimated_words,
    fingerprint_bits,
    fingerprints,
    shared_entries,
)
from candlemill.llm.suffix_trees import maximal_repeats
from candlemill.llm.text import Words, iter_blocks, slices_to_binary, window_hashes
from candlemill.operators.skew import salted_join

_GROUP_WORDS = 1_500_000
# A minimizer's offset from the start of its window must fit in four bits.
_MAX_MINIMIZER_CANDIDATES = 16
_SEGMENT_SCHEMA = (
    "passage_id long, first_doc long, last_doc long, "
    "start long, n_words long, is_shared boolean, text string"
)


def find_repeated_spans(
    texts: DataFrame, min_words: int = 50, group_words: int = _GROUP_WORDS
) -> DataFrame:
    """Find spans of at least ``min_words`` words that occur in a document with a smaller ``doc_id``.

    Words are compared exactly, ignoring the whitespace between them. Spans that repeat only within
    a single document are not reported.

    Args:
        texts: ``doc_id`` (unique and non-null) and ``text``.
        group_words: Size, in words, of the subtree groups that a task holds in memory.

    Returns:
        ``doc_id``, ``first_word`` (0-based), ``n_words`` and ``source_doc_id``. A span extends as
        long as its windows of ``min_words`` share the same earliest document, so spans may overlap.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    candidates = _find_candidate_passages(texts.select("doc_id", "text"), min_words)
    candidates = settle(
        candidates.withColumn("digest", F.unhex(F.sha2("text", 256))), "occurrences"
    )
    passages = candidates.groupBy("digest", "n_words", "text").agg(
        F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")
    )
    passages = passages.withColumn("passage_id", F.monotonically_increasing_id())
    passages = settle(passages, "passages")

    segments = settle(
        _split_passages(passages.drop("digest", "n_words"), min_words), "parts"
    )
    unshared = segments.filter(~F.col("is_shared")).selectExpr(
        "passage_id", "start AS offset", "n_words", "first_doc AS source_doc_id"
    )
    repeats = maximal_repeats(
        segments.filter("is_shared"), min_words, group_words
    ).unionByName(unshared)
    repeats = repeats.join(passages.select("passage_id", "digest"), "passage_id")
    first_word = (F.col("start") + F.col("offset")).alias("first_word")
    occurrences = candidates.select("digest", "doc_id", "start")
    spans = (
        salted_join(
            occurrences, settle(repeats, "repeats"), ["digest"], row_id="doc_id"
        )
        .filter(F.col("source_doc_id") < F.col("doc_id"))
        .select("doc_id", first_word, "n_words", "source_doc_id")
    )
    return _merge_adjacent_spans(spans, min_words)


def remove_repeated_substrings(
    docs: DataFrame,
    min_words: int = 50,
    group_words: int = _GROUP_WORDS,
    keep: Sequence[str] = (),
    keep_layout: bool = True,
) -> DataFrame:
    """Remove the spans that ``find_repeated_spans`` detects in the original, unmodified texts.

    Args:
        keep_layout: If true, each word is removed with its trailing whitespace and everything else
            is preserved. Otherwise, the remaining words are joined by single spaces.

    Returns:
        One row per document, as identified by ``corpus.with_doc_key``: ``doc_id``, the remaining
        ``text``, ``n_words`` (before removal), ``n_removed`` and the columns in ``keep``. A null
        text stays null.
    """
    keep = passthrough_columns(
        keep, ("doc_key", "doc_id", "text", "n_words", "n_removed")
    )
    keyed_docs = with_doc_key(docs, keep)
    spans = find_repeated_spans(
        select_keyed_documents(keyed_docs), min_words, group_words
    )
    span_list = F.flatten(F.collect_list(F.array("first_word", "n_words"))).alias(
        "spans"
    )
    removals = settle(
        spans.groupBy(F.col("doc_id").alias("doc_key")).agg(span_list), "removals"
    )
    df = keyed_docs.select("doc_key", "text", F.struct("doc_id", *keep).alias("row"))
    df = sparse_join(df, removals, ["doc_key"], "left")
    schema = "text string, n_words long, n_removed long"
    deduplicated = map_texts(
        df, lambda block: _remove_spans(block, keep_layout), schema, ["row"], ["spans"]
    )
    passthrough = (F.col("row")[name].alias(name) for name in keep)
    return deduplicated.select(
        "row.doc_id", "text", "n_words", "n_removed", *passthrough
    )


def _find_candidate_passages(texts: DataFrame, width: int) -> DataFrame:
    """Return candidate passages that cover each window shared with another document exactly once.

    The columns are ``doc_id``, ``start`` (a word offset), ``n_words`` and single-spaced ``text``.
    """

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            rows, starts, lengths = _unpack_spans(block)
            text = _spans_to_text(Words(block["text"]), rows, starts, lengths)
            columns = [block["doc_id"].take(rows), starts.copy(), lengths.copy(), text]
            yield pa.record_batch(columns, ["doc_id", "start", "n_words", "text"])

    candidates = _find_candidate_spans(
        texts, width, choices=min(max(width // 2, 1), _MAX_MINIMIZER_CANDIDATES)
    )
    joined = sparse_join(texts, candidates, ["doc_id"])
    return joined.mapInArrow(
        extract_passages, "doc_id long, start long, n_words long, text string"
    )


def _split_passages(passages: DataFrame, width: int) -> DataFrame:
    """Split passages into segments by whether their windows may also occur in another passage.

    Unshared segments need no text, and are dropped if they occur in only one document.
    """

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            words = Words(block["text"])
            window_counts = words.counts - width + 1
            window_rows = parent_indices(window_counts)
            offsets = lengths_to_offsets(window_counts)
            rows, starts, lengths = _unpack_spans(block)
            is_shared = np.zeros(len(window_rows), bool)
            is_shared[concat_ranges(offsets[rows] + starts, lengths - width + 1)] = True

            run_starts, run_lengths = find_runs(window_rows, is_shared)
            has_duplicates = np.asarray(block["first_doc"]) < np.asarray(
                block["last_doc"]
            )
            keep_mask = is_shared[run_starts] | has_duplicates[window_rows[run_starts]]
            run_starts = run_starts[keep_mask]
            lengths = run_lengths[keep_mask] + width - 1
            rows, starts = (
                window_rows[run_starts],
                run_starts - offsets[window_rows[run_starts]],
            )
            text = _spans_to_text(words, rows, starts, lengths * is_shared[run_starts])
            passage_columns = {
                name: block[name].take(rows)
                for name in ("passage_id", "first_doc", "last_doc")
            }
            segment_columns = {
                "start": starts,
                "n_words": lengths,
                "is_shared": is_shared[run_starts],
            }
            yield pa.record_batch({**passage_columns, **segment_columns, "text": text})

    texts = passages.select(F.col("passage_id").alias("doc_id"), "text")
    candidates = _find_candidate_spans(texts, width, choices=1).withColumnRenamed(
        "doc_id", "passage_id"
    )
    return passages.join(candidates, "passage_id", "left").mapInArrow(
        split_into_segments, _SEGMENT_SCHEMA
    )


def _find_candidate_spans(texts: DataFrame, width: int, choices: int) -> DataFrame:
    """Return, per ``doc_id``, the ``spans`` of windows whose minimizer may occur in another text."""
    expected_entries = 2 * estimated_words(texts) // (choices + 1)
    bits = fingerprint_bits(expected_entries)

    def build_entries(block: pa.RecordBatch) -> np.ndarray:
        hashes, rows, positions = _find_minimizers(Words(block["text"]), width, choices)
        return np.stack(
            (fingerprints(hashes, bits), np.asarray(block["doc_id"])[rows], positions)
        )

    def build_spans(matches: np.ndarray) -> pa.RecordBatch:
        doc_starts, match_counts = find_runs(matches[0])
        positions = np.sort(parent_indices(match_counts) << 39 | matches[1])
        positions = positions[find_runs(positions)[0]]
        minimizers = positions >> 8
        range_starts = minimizers - (positions >> 4 & 15)
        range_ends = minimizers - (positions & 15) + 1
        first_idx = np.flatnonzero(np.append(True, range_starts[1:] != range_ends[:-1]))
        last_idx = np.append(first_idx[1:], len(positions)) - 1
        # Boundary windows overlap words specific to the document. Split them off long spans so
        # that the middle section has identical text in every occurrence.
        split_points = np.column_stack(
            (
                range_starts[first_idx],
                minimizers[first_idx],
                minimizers[last_idx] - choices + 2,
                range_ends[last_idx],
            )
        )
        is_short = split_points[:, 2] - split_points[:, 1] < width
        split_points[is_short, 1:3] = split_points[is_short, :1]
        counts = np.diff(split_points)
        starts = split_points[:, :3][counts > 0]
        counts = counts[counts > 0]
        spans = np.column_stack((starts & 0x7FFFFFFF, counts + width - 1))
        span_lists = to_lists(spans.ravel(), 2 * np.bincount(starts >> 31))
        return pa.record_batch({"doc_id": matches[0, doc_starts], "spans": span_lists})

    schema = "doc_id long, spans array<long>"
    return settle(
        shared_entries(
            texts, build_entries, bits, expected_entries, build_spans, schema
        ),
        "suspects",
    )


def _find_minimizers(
    words: Words, width: int, choices: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find each window's minimizer: the one of its ``choices`` subwindows with the smallest hash.

    Equal windows have equal minimizers, and about ``(choices + 1) / 2`` adjacent windows share one.

    Returns:
        Each minimizer's hash, row index and packed position. The position holds the minimizer's
        word offset, then its distances from the first and last windows that selected it, in four
        bits each.
    """
    window_starts, window_counts = words.windows(width)
    hashes = window_hashes(words.hashes(), width - choices + 1)
    min_keys = hashes.view(np.int64) >> 32 << 32 | np.arange(len(hashes))
    for _ in range(choices - 1):
        min_keys = np.minimum(min_keys[:-1], min_keys[1:])
    window_minimizers = min_keys[window_starts] & 0xFFFFFFFF
    run_starts, run_lengths = find_runs(window_minimizers)
    minimizers = window_minimizers[run_starts]
    rows = parent_indices(window_counts)[run_starts]
    offsets = minimizers - window_starts[run_starts]
    positions = (
        (minimizers - words.firsts[rows]) << 8
        | offsets << 4
        | (offsets - run_lengths + 1)
    )
    return mix64(hashes[minimizers]), rows, positions


def _spans_to_text(
    words: Words, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    span_words = words.strings().take(
        concat_ranges(words.firsts[rows] + starts, lengths)
    )
    return pc.binary_join(to_lists(span_words, lengths), b" ").view(pa.string())


def _merge_adjacent_spans(spans: DataFrame, width: int) -> DataFrame:
    """Merge consecutive spans within a document that have the same source document."""
    num_windows = F.col("n_words") - width + 1
    window_spec = Window.partitionBy("doc_id", "source_doc_id").orderBy("first_word")
    cumulative_gap = (
        F.col("first_word") + num_windows - F.sum(num_windows).over(window_spec)
    )
    return (
        spans.repartition("doc_id")
        .withColumn("skipped", cumulative_gap)
        .groupBy("doc_id", "source_doc_id", "skipped")
        .agg(
            F.min("first_word").alias("first_word"),
            (F.sum(num_windows) + width - 1).alias("n_words"),
        )
        .select(*spans.columns)
    )


def _unpack_spans(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack the flattened (start, length) pairs in ``spans`` into row indices, starts and lengths."""
    values, counts = from_lists(block["spans"])
    return parent_indices(counts // 2), values[::2], values[1::2]


def _remove_spans(block: pa.RecordBatch, keep_layout: bool) -> list:
    words = Words(block["text"])
    rows, starts, lengths = _unpack_spans(block)
    span_starts = words.firsts[rows] + starts
    num_bins = len(words.starts) + 1
    coverage_deltas = np.bincount(span_starts, minlength=num_bins) - np.bincount(
        span_starts + lengths, minlength=num_bins
    )
    is_removed = np.cumsum(coverage_deltas)[:-1] > 0

    n_removed = list_sums(is_removed, words.counts)
    if keep_layout:
        texts = _remove_words(words, is_removed)
    else:
        remaining_words = slices_to_binary(
            words.data, words.starts[~is_removed], words.ends[~is_removed]
        )
        texts = pc.binary_join(
            to_lists(remaining_words, words.counts - n_removed), b" "
        )
    texts = pc.if_else(block["text"].is_valid(), texts.view(pa.string()), None)
    return [texts, words.counts, n_removed]


def _remove_words(words: Words, is_removed: np.ndarray) -> pa.Array:
    next_starts = np.append(words.starts, len(words.data))[1:]
    byte_lengths = (
        np.minimum(next_starts, np.repeat(words.bounds[1:] - 1, words.counts))
        - words.starts
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(words.starts[is_removed], byte_lengths[is_removed])] = False
    bounds = words.bounds - lengths_to_offsets(
        list_sums(byte_lengths * is_removed, words.counts)
    )
    return slices_to_binary(words.data[keep_mask], bounds[:-1], bounds[1:] - 1)
