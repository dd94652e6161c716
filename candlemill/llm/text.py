"""Vectorised word tokenisation and hashing, operating directly on UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from candlemill.llm.arrays import (
    enable_memory_reuse,
    mix64,
    lengths_to_offsets,
    split_by_budget,
    concat_ranges,
)

BLOCK_BYTES = 2 << 20
BLOCK_ROWS = 2048

# An odd 64-bit multiplier (2^64 divided by the golden ratio) for hashing sequences.
_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of whole rows with about ``size`` bytes in their ``text`` column.

    This keeps a task's working arrays small regardless of the session's batch size.
    """
    enable_memory_reuse()
    for batch in batches:
        lengths = np.asarray(pc.binary_length(batch["text"]).fill_null(0))
        for row_slice in split_by_budget(
            np.maximum(lengths, -(-size // BLOCK_ROWS)), size
        ):
            yield batch[row_slice]


def extend_hashes(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Extend the polynomial hash of each word sequence by one word."""
    return hashes * _STEP + next_word_hashes


class Words:
    """A block of texts tokenised on ASCII whitespace.

    Attributes:
        data: The concatenated bytes of all texts, each followed by a line feed.
        bounds: The start offset of each text in ``data``, plus the end offset of the last text.
        starts, ends: The byte offsets of each word in ``data``.
        firsts, counts: The index of each text's first word, and its word count.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        """Tokenise ``texts``; ``fold_case`` lowercases ASCII letters only."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.bounds = lengths_to_offsets(np.asarray(pc.binary_length(terminated)))
        self.data = np.frombuffer(terminated.buffers()[2], np.uint8, self.bounds[-1])
        if fold_case:
            self.data = self.data | ((self.data - ord("A") < 26).view(np.uint8) << 5)
        is_whitespace = (self.data == ord(" ")) | (self.data - ord("\t") < 5)
        transitions = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self.starts = transitions[::2].copy()
        self.ends = transitions[1::2].copy()
        word_bounds = np.searchsorted(self.starts, self.bounds)
        self.firsts = word_bounds[:-1]
        self.counts = np.diff(word_bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def hash_chunks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            chunks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(chunks) + remaining.view(np.uint64) * _STEP

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            extra_chunks = (lengths[long_words] - 1) // 8
            word_indices = np.repeat(long_words, extra_chunks)
            offsets = 8 * concat_ranges(1, extra_chunks)
            tail_hashes = mix64(
                hash_chunks(
                    self.starts[word_indices] + offsets, lengths[word_indices] - offsets
                )
            )
            hashes[long_words] += np.add.reduceat(
                tail_hashes, lengths_to_offsets(extra_chunks)[:-1]
            )
        return mix64(hashes)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of ``width`` words, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.firsts, counts), counts

    def strings(self) -> pa.Array:
        """Return all words as an Arrow binary column."""
        return slices_to_binary(self.data, self.starts, self.ends)


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` words."""
    num_windows = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:num_windows]
    for offset in range(1, width):
        hashes = extend_hashes(hashes, word_hashes[offset : offset + num_windows])
    return hashes


def slices_to_binary(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy sorted, non-overlapping byte ranges into an Arrow binary column."""
    offsets = np.zeros(2 * len(starts) + 1, np.int32)
    offsets[1::2], offsets[2::2] = starts, ends
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    with_gaps = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return with_gaps.take(np.arange(1, len(offsets), 2, dtype=np.int32))
