"""Task-local helpers to build word shingle sets and compute bounded or exact overlaps.

Sets are stored contiguously, each as sorted 64-bit hashes. Two sets have a Jaccard similarity of at
least ``t`` if and only if the size of their symmetric difference is at most ``(1 - t) / (1 + t)``
times the sum of their sizes.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa

from candlemill.llm.arrays import (
    find_sorted,
    list_sums,
    mix64,
    lengths_to_offsets,
    parent_indices,
    split_by_budget,
    concat_ranges,
    find_runs,
)
from candlemill.llm.text import Words, window_hashes

_PROBES_PER_BATCH = 1 << 19


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles and their count, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle; one with no words yields none.
    """
    words = Words(texts, fold_case=True)
    # Zero-pad each text so that short texts still fill one shingle.
    offsets = lengths_to_offsets(words.counts + width)
    hashes = np.zeros(offsets[-1], np.uint64)
    hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = mix64(window_hashes(hashes, width)[concat_ranges(offsets[:-1], counts)])
    for text_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
        text_shingles.sort()
    set_ids = parent_indices(counts)
    distinct_idx, _ = find_runs(set_ids, shingles)
    return shingles[distinct_idx], np.bincount(
        set_ids[distinct_idx], minlength=len(counts)
    )


def bitmap_signatures(
    shingles: np.ndarray, sizes: np.ndarray, signature_words: int
) -> np.ndarray:
    """Return a bitmap of ``64 * signature_words`` bits per set, in which each shingle flips one bit.

    Shared shingles flip the same bits, so the Hamming distance between two signatures is a lower
    bound on the size of the sets' symmetric difference. This gives an upper bound on their overlap.
    """
    num_bits = 64 * signature_words
    bit_indices = parent_indices(sizes) * num_bits + shingles.view(np.int64) % num_bits
    flip_counts = np.bincount(bit_indices, minlength=len(sizes) * num_bits)
    return (
        np.packbits(flip_counts.astype(np.uint8) & 1)
        .view(np.uint64)
        .reshape(-1, signature_words)
    )


def max_symmetric_difference(
    left_sizes: np.ndarray, right_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the largest symmetric difference that meets the Jaccard threshold for these set sizes."""
    ratio = (1 - threshold) / (1 + threshold)
    return (left_sizes + right_sizes) * ratio.numerator // ratio.denominator


def symmetric_difference_sizes(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact symmetric difference size of each pair by intersecting sorted arrays.

    Each set is first replaced by its symmetric difference with the shingles found in a majority of
    sets. This preserves pairwise differences and shrinks near-duplicate sets to a few shingles.
    """
    vocab, ranks, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    set_ids = parent_indices(sizes)
    is_common = 2 * frequencies > len(sizes)
    common_ranks = np.flatnonzero(is_common)
    common_mask = is_common[ranks]
    is_missing = np.ones((len(sizes), len(common_ranks)), bool)
    is_missing[
        set_ids[common_mask], np.searchsorted(common_ranks, ranks[common_mask])
    ] = False
    missing_set_ids, missing_idx = np.nonzero(is_missing)
    set_ids = np.concatenate((set_ids[~common_mask], missing_set_ids))
    keys = np.sort(
        set_ids * len(vocab)
        + np.concatenate((ranks[~common_mask], common_ranks[missing_idx]))
    )
    lengths = np.bincount(set_ids, minlength=len(sizes))

    swap = lengths[left] > lengths[right]
    smaller = np.where(swap, right, left)
    larger = np.where(swap, left, right)
    result = lengths[smaller] + lengths[larger]
    offsets = lengths_to_offsets(lengths)
    for batch in split_by_budget(lengths[smaller] + 1, _PROBES_PER_BATCH):
        counts = lengths[smaller[batch]]
        probes = keys[concat_ranges(offsets[smaller[batch]], counts)]
        probes += np.repeat((larger[batch] - smaller[batch]) * len(vocab), counts)
        result[batch] -= 2 * list_sums(find_sorted(keys, probes) >= 0, counts)
    return result
