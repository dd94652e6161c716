"""NumPy helpers for ragged arrays: variable-length lists stored in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The shifts and multipliers of the SplitMix64 finalizer.
_MIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_FINAL_SHIFT = 31


def enable_memory_reuse() -> None:
    """Make the allocator reuse array memory across blocks instead of mapping new pages.

    glibc malloc retains freed memory up to twice the size of the largest freed chunk, provided that
    chunk is under 32 MB. Huge pages are not worthwhile for such short-lived arrays. Without both
    adjustments, a task on a VM spends as much time on page faults as on computation.
    """
    np.empty(31 << 20, np.uint8)
    getattr(np._core.multiarray, "_set_madvise_hugepage", bool)(False)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit hash with full avalanche."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in _MIX_STEPS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(_FINAL_SHIFT)
    return mixed


def hash_to_buckets(values: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Hash integers uniformly into the range ``[0, num_buckets)``."""
    return (mix64(values) >> np.uint64(1)).view(np.int64) % num_buckets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def list_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integers or booleans in each list; an empty list sums to 0."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive rows equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def split_by_budget(costs: np.ndarray, budget: int) -> list[slice]:
    """Split a sequence into slices whose cost exceeds ``budget`` by at most their last element."""
    starts, lengths = find_runs(lengths_to_offsets(costs)[:-1] // budget)
    return [slice(start, start + length) for start, length in zip(starts, lengths)]


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in an ascending array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and lengths of an Arrow list column, treating null lists as empty."""
    lengths = pc.list_value_length(column).fill_null(0)
    return np.asarray(pc.list_flatten(column)), np.asarray(lengths).astype(np.int64)
