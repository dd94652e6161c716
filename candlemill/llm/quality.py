"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Each line is represented by its own surface features and those of the previous and next lines. The
CRF's forward-backward marginals, weighted by line length, give the expected fraction of good text.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    from_lists,
    list_sums,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    to_lists,
)
from candlemill.llm.corpus import map_texts, null_to_empty, settle
from candlemill.llm.crf import ChainCrf
from candlemill.llm.text import Words

# ASCII character classes. Other ASCII symbols and non-ASCII bytes form two additional classes.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".",
    ",;:",
    "!?",
    "'\"()-",
    "|<>[]{}/\\",
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 2
_LINE_FEATURES = _CHAR_CLASS_COUNT + 10
_BLOCK_BYTES = 256 << 10


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF with the centre and scale used to standardise each line feature."""

    field: ChainCrf
    centre: np.ndarray
    scale: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 6_000,
    max_lines: int = 100_000,
) -> QualityModel:
    """Fit the CRF on a bounded, hash-based sample of whole labelled documents.

    Lines inherit their document's label. Documents are concatenated in pairs so that the CRF also
    sees quality transitions within a sequence. Labels that are null, are not 0 or 1, or match no
    document are ignored, and duplicate rows count once. With no labels, every line scores 0.5.

    Args:
        docs: ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``quality``, which is 1 for good and 0 for bad.
        max_documents, max_lines: Upper limits on the sample size.
    """
    sample = _sample_labelled_documents(docs, labels, max_documents, max_lines)
    values, lengths = from_lists(sample["features"])
    features = values.reshape(-1, _LINE_FEATURES)
    line_counts = lengths // _LINE_FEATURES
    centre = np.zeros(_LINE_FEATURES)
    scale = np.ones(_LINE_FEATURES)
    if len(features):
        centre = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.05)
    chain_lengths = np.bincount(np.arange(len(line_counts)) // 2, line_counts).astype(
        np.int64
    )
    inputs = _with_neighbours((features - centre) / scale, chain_lengths)
    line_labels = np.repeat(np.asarray(sample["quality"]), line_counts)
    return QualityModel(ChainCrf.fit(inputs, line_labels, chain_lengths), centre, scale)


def score_quality(
    docs: DataFrame, model: QualityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score the ``text`` of each row independently, without a shuffle.

    Returns:
        The columns in ``keep``; ``score``, from 0 to 1, which is 0 for a text that is null or has
        no words; and ``line_scores``, each line's probability of being good.
    """

    def score_block(block: pa.RecordBatch) -> list:
        features, weights, line_counts = _extract_line_features(block["text"])
        inputs = _with_neighbours((features - model.centre) / model.scale, line_counts)
        line_scores = model.field.marginals(inputs, line_counts)
        weighted_sums = np.bincount(parent_indices(line_counts), line_scores * weights)
        return [
            weighted_sums / np.maximum(list_sums(weights, line_counts), 1),
            to_lists(line_scores, line_counts),
        ]

    schema = "score double, line_scores array<double>"
    return map_texts(docs, score_block, schema, keep, block_bytes=_BLOCK_BYTES)


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    """Return the sample's ``quality`` and flattened line ``features`` in deterministic order."""
    sampled_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", F.col("quality").cast("long"))
        .distinct()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    sampling_columns = {
        "draw": F.xxhash64("doc_id", "quality", "text"),
        "lines": F.regexp_count("text", F.lit("\n")) + 1,
    }
    sample = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
        .withColumns(sampling_columns)
    )
    sample = settle(sample, "quality-sample").filter(F.col("lines") <= max_lines)
    candidates = (
        sample.select("draw", "lines").orderBy("draw").limit(max_documents).toArrow()
    )
    selected_hashes = np.asarray(candidates["draw"])[
        np.cumsum(np.asarray(candidates["lines"])) <= max_lines
    ]
    sample = sample.filter(
        F.col("draw") <= int(selected_hashes[-1])
        if len(selected_hashes)
        else F.lit(False)
    )

    def extract_features(block: pa.RecordBatch) -> list:
        features, _, line_counts = _extract_line_features(block["text"])
        return [to_lists(features.ravel(), line_counts * _LINE_FEATURES)]

    features_df = map_texts(
        sample, extract_features, "features array<double>", ("draw", "quality")
    )
    return features_df.toArrow().sort_by("draw")


def _extract_line_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-line features, line lengths excluding whitespace, and line counts per text."""
    words = Words(texts)
    line_bounds = np.concatenate(([0], np.flatnonzero(words.data == ord("\n")) + 1))
    line_sizes = np.diff(line_bounds)
    word_bounds = np.searchsorted(words.starts, line_bounds)
    word_counts = np.diff(word_bounds)
    word_lengths = words.ends - words.starts
    hashes = words.hashes()
    word_to_line = parent_indices(word_counts)
    weights = list_sums(word_lengths, word_counts)

    byte_to_class = np.where(
        np.arange(256) < 128, len(_CHAR_CLASSES), len(_CHAR_CLASSES) + 1
    ).astype(np.uint8)
    for class_id, chars in enumerate(_CHAR_CLASSES):
        byte_to_class[list(chars.encode())] = class_id
    bin_indices = (
        np.repeat(np.arange(len(line_sizes)) * _CHAR_CLASS_COUNT, line_sizes)
        + byte_to_class[words.data]
    )
    class_counts = np.bincount(
        bin_indices, minlength=len(line_sizes) * _CHAR_CLASS_COUNT
    ).reshape(-1, _CHAR_CLASS_COUNT)

    def compute_word_fraction(line_indices: np.ndarray) -> np.ndarray:
        return np.bincount(line_indices, minlength=len(line_sizes)) / np.maximum(
            word_counts, 1
        )

    line_word_keys = word_to_line << 32 | (hashes >> np.uint64(32)).view(np.int64)
    sorted_keys = np.sort(line_word_keys)
    has_words = word_counts > 0
    first_bytes, last_bytes = np.zeros((2, len(line_sizes)), np.uint8)
    first_bytes[has_words] = words.data[words.starts[word_bounds[:-1][has_words]]]
    last_bytes[has_words] = words.data[words.ends[word_bounds[1:][has_words] - 1] - 1]
    features = np.column_stack(
        (
            np.sqrt(class_counts / line_sizes[:, None]),
            has_words,
            np.log1p(np.minimum(word_counts, 200)),
            np.log1p(weights / np.maximum(word_counts, 1)),
            compute_word_fraction(word_to_line[word_lengths == 1]),
            compute_word_fraction(word_to_line[word_lengths <= 3]),
            compute_word_fraction(word_to_line[word_lengths >= 16]),
            compute_word_fraction(word_to_line[find_runs(line_word_keys)[0]]),
            compute_word_fraction(sorted_keys[find_runs(sorted_keys)[0]] >> 32),
            first_bytes - ord("A") < 26,
            np.isin(last_bytes, list(b".!?")),
        )
    )
    return features, weights, np.diff(np.searchsorted(line_bounds, words.bounds))


def _with_neighbours(features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Append the features of the previous and next lines, plus a bias term.

    The first and last lines of a chain use their own features in place of the missing neighbour.
    """
    offsets = lengths_to_offsets(lengths)
    prev_idx = np.arange(len(features)) - 1
    next_idx = np.arange(len(features)) + 1
    prev_idx[offsets[:-1]] += 1
    next_idx[offsets[1:] - 1] -= 1
    bias = np.ones(len(features))
    return np.column_stack((features, features[prev_idx], features[next_idx], bias))
