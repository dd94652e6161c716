"""Word-level generalised suffix tree over many passages, built as independent subtrees.

Suffixes are partitioned by their first word. Prefixes shared by too many suffixes are extended one
word at a time until every partition fits in memory. Partitions are hashed into groups, and each
task builds the subtrees of one group at a time. An internal node ``depth`` words deep represents a
repeat of at least that length, and its leaves are the occurrences. Deeper levels do not change that
set of leaves, so the trees are truncated there and only the first ``depth`` words of each suffix
are shuffled. Deep leaves at consecutive offsets in a passage are merged into a maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    find_sorted,
    from_lists,
    enable_memory_reuse,
    mix64,
    parent_indices,
    split_by_budget,
    concat_ranges,
    find_runs,
    hash_to_buckets,
    to_lists,
)
from candlemill.llm.packets import (
    Batches,
    to_bucketed_packets,
    partition_by_bucket,
    iter_packet_rows,
    unpack,
)
from candlemill.llm.text import Words, iter_blocks, extend_hashes, slices_to_binary

# Maximum number of prefixes extended per prefix length. Bounds the data sent to every task.
_MAX_SPLITS = 1 << 20
_BYTES_PER_BATCH = 8 << 20
_LEAVES_PER_BUCKET = 500_000
_PREFIX_COUNT_SCHEMA = "length long, prefix long, suffixes long, first_doc long"
# A row packs suffixes of one group: the words, passage, offset, and first and last document of each.
_SUFFIX_SCHEMA = "bucket long, words binary, leaves array<long>"
_REPEAT_SCHEMA = "passage_id long, offset long, n_words long, source_doc_id long"


def maximal_repeats(passages: DataFrame, depth: int, group_words: int) -> DataFrame:
    """Find spans whose suffixes share a node at ``depth`` with a suffix from an earlier document.

    Args:
        passages: Passage chunks with ``passage_id``, ``start`` (offset in the passage), ``text``,
            ``n_words``, and the ``first_doc`` and ``last_doc`` containing the passage. A single
            leaf represents a suffix in all of those documents.
        group_words: Approximate number of words per group, summed over all its suffixes.

    Returns:
        The ``passage_id``, ``offset`` and ``n_words`` of each span, and ``source_doc_id``, the
        earliest document under its nodes, which is the same for all of them.
    """
    num_suffixes = passages.agg(F.sum(F.col("n_words") - depth + 1)).first()[0] or 0
    cores = passages.sparkSession.sparkContext.defaultParallelism
    group_size = max(group_words // depth, 1)
    num_groups = max(-(-num_suffixes // group_size), cores)
    num_buckets = max(num_suffixes // _LEAVES_PER_BUCKET, cores)
    partition = choose_prefixes(
        passages, depth, max(group_size // 8, num_suffixes // _MAX_SPLITS, 1)
    )

    def emit_suffixes(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            yield from _partition_suffixes(block, partition, num_groups)

    def build_subtrees(batches: Batches) -> Iterator[np.ndarray]:
        for _, slices in groupby(_iter_group_slices(batches), itemgetter(0)):
            group = pa.concat_batches([batch for _, batch in slices])
            leaves = from_lists(group["leaves"])[0].reshape(-1, 4).T
            yield _find_deep_leaves(
                Words(group["words"]), np.ascontiguousarray(leaves), depth
            )

    def merge_leaves(batches: Batches) -> Batches:
        for _, rows in groupby(iter_packet_rows(batches), itemgetter(0)):
            yield _merge_consecutive_leaves(
                np.concatenate([unpack(packet) for _, packet in rows], axis=1), depth
            )

    suffixes = partition_by_bucket(passages.mapInArrow(emit_suffixes, _SUFFIX_SCHEMA))
    deep_leaves = to_bucketed_packets(
        suffixes,
        build_subtrees,
        lambda leaves: hash_to_buckets(leaves[0], num_buckets),
        num_buckets,
    )
    return partition_by_bucket(deep_leaves).mapInArrow(merge_leaves, _REPEAT_SCHEMA)


@dataclass(frozen=True)
class PrefixPartition:
    """The top levels of the tree, holding the prefixes too frequent to fit in a single subtree.

    Attributes:
        frequent: Sorted hashes of the frequent prefixes for each length, starting at 1.
        first_docs: The earliest document containing each of the longest frequent prefixes.
    """

    depth: int
    frequent: tuple[np.ndarray, ...] = ()
    first_docs: np.ndarray | None = None

    def descend(
        self, word_hashes: np.ndarray, suffix_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Hash each suffix's shortest infrequent prefix, or all its words if it has none.

        ``suffix_starts`` indexes into ``word_hashes``. Also returns the indices of the suffixes
        whose prefix is frequent at every length recorded so far.
        """
        prefixes = word_hashes[suffix_starts]
        hot_indices = np.arange(len(suffix_starts))
        for length, frequent in enumerate(self.frequent, 1):
            is_frequent = pc.is_in(
                prefixes[hot_indices].view(np.int64), pa.array(frequent)
            )
            hot_indices = hot_indices[np.asarray(is_frequent)]
            if length < self.depth:
                next_word_hashes = word_hashes[suffix_starts[hot_indices] + length]
                prefixes[hot_indices] = extend_hashes(
                    prefixes[hot_indices], next_word_hashes
                )
        return prefixes.view(np.int64), hot_indices


def choose_prefixes(
    passages: DataFrame, depth: int, most_suffixes: int
) -> PrefixPartition:
    """Extend prefixes, up to ``depth`` words, until none has more than ``most_suffixes`` suffixes.

    Few suffixes still have a frequent prefix after two words, so later passes count several lengths
    at once.
    """

    def count_prefixes(
        partition: PrefixPartition, lengths: range, batches: Batches
    ) -> Batches:
        for block in iter_blocks(batches):
            words = Words(block["text"])
            word_hashes, (suffix_starts, suffix_counts) = words.hashes(), words.windows(
                depth
            )
            prefixes, hot_indices = partition.descend(word_hashes, suffix_starts)
            prefixes = prefixes[hot_indices].view(np.uint64)
            first_docs = np.repeat(np.asarray(block["first_doc"]), suffix_counts)[
                hot_indices
            ]
            for length in lengths:
                if length > lengths.start:
                    prefixes = extend_hashes(
                        prefixes, word_hashes[suffix_starts[hot_indices] + length - 1]
                    )
                order = np.argsort(prefixes)
                run_starts, run_lengths = find_runs(prefixes[order])
                yield pa.record_batch(
                    {
                        "length": np.full(len(run_starts), length),
                        "prefix": prefixes[order[run_starts]].view(np.int64),
                        "suffixes": run_lengths,
                        "first_doc": np.minimum.reduceat(first_docs[order], run_starts),
                    }
                )

    partition = PrefixPartition(depth)
    while (num_levels := len(partition.frequent)) < depth:
        lengths = range(
            num_levels + 1,
            min(num_levels + 1 if num_levels < 2 else 4 * num_levels, depth) + 1,
        )
        prefix_counts = (
            passages.mapInArrow(
                partial(count_prefixes, partition, lengths), _PREFIX_COUNT_SCHEMA
            )
            .groupBy("length", "prefix")
            .agg(
                F.sum("suffixes").alias("suffixes"),
                F.min("first_doc").alias("first_doc"),
            )
            .filter(F.col("suffixes") > most_suffixes)
            .toArrow()
            .sort_by("prefix")
        )
        for length in lengths:
            frequent = prefix_counts.filter(pc.field("length") == length)
            if not len(frequent):
                return partition
            levels = (*partition.frequent, np.asarray(frequent["prefix"]))
            partition = PrefixPartition(
                depth, levels, np.asarray(frequent["first_doc"])
            )
    return partition


def _partition_suffixes(
    block: pa.RecordBatch, partition: PrefixPartition, num_groups: int
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes of a block of passages, bucketed by group."""
    words = Words(block["text"])
    depth = partition.depth
    suffix_starts, suffix_counts = words.windows(depth)
    passage_ids, first_docs, last_docs = (
        np.asarray(block[name])[parent_indices(suffix_counts)]
        for name in ("passage_id", "first_doc", "last_doc")
    )
    offsets = concat_ranges(np.asarray(block["start"]), suffix_counts)
    prefixes, hot_indices = partition.descend(words.hashes(), suffix_starts)
    if len(partition.frequent) == depth:
        # A prefix that is still frequent at full depth is itself a deep node. Assign its earliest
        # document to its leaves here, so that they can be salted across all groups.
        first_docs[hot_indices] = partition.first_docs[
            find_sorted(partition.frequent[-1], prefixes[hot_indices])
        ]
        prefixes[hot_indices] = (
            mix64(passage_ids[hot_indices]).view(np.int64) + offsets[hot_indices]
        )

    group_ids = hash_to_buckets(prefixes, num_groups)
    leaves = (passage_ids, offsets, first_docs, last_docs)
    starts = words.starts[suffix_starts]
    ends = words.ends[suffix_starts + depth - 1]
    for chunk in split_by_budget(ends - starts, _BYTES_PER_BATCH):
        # Suffixes at a stride of ``depth`` do not overlap, so each such set is sliced in one call.
        strided_indices = [
            np.arange(chunk.start + shift, chunk.stop, depth) for shift in range(depth)
        ]
        suffix_texts = pa.concat_arrays(
            [
                slices_to_binary(words.data, starts[idx], ends[idx])
                for idx in strided_indices
            ]
        )
        indices = np.concatenate(strided_indices)
        order = np.argsort(group_ids[indices])
        indices = indices[order]
        run_starts, run_lengths = find_runs(group_ids[indices])
        leaf_rows = np.column_stack([field[indices] for field in leaves])
        yield pa.record_batch(
            {
                "bucket": group_ids[indices[run_starts]],
                "words": pc.binary_join(
                    to_lists(suffix_texts.take(order), run_lengths), b" "
                ),
                "leaves": to_lists(leaf_rows.ravel(), 4 * run_lengths),
            }
        )


def _iter_group_slices(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    enable_memory_reuse()
    for batch in batches:
        group_ids = np.asarray(batch["bucket"])
        for start, length in zip(*find_runs(group_ids)):
            yield group_ids[start], batch.slice(start, length)


def _find_deep_leaves(words: Words, leaves: np.ndarray, depth: int) -> np.ndarray:
    """Build a group's subtrees level by level and return the leaves that repeat at ``depth``.

    Edges are labelled with the actual words rather than hashes. A leaf with no other leaf on its
    branch is skipped from then on, since its documents share the same path to the full depth.

    Returns:
        The passage ID, offset and source document of each leaf whose source (the earliest document
        under its node) precedes its last document.
    """
    _, _, first_docs, last_docs = leaves
    source_docs = first_docs.copy()
    nodes = np.zeros(len(first_docs), np.int64)
    active_leaves = np.arange(len(nodes))
    for level in range(depth):
        word_indices = active_leaves * depth + level
        labels = slices_to_binary(
            words.data, words.starts[word_indices], words.ends[word_indices]
        ).dictionary_encode()
        edges = nodes * len(labels.dictionary) + np.asarray(labels.indices)
        _, nodes, leaf_counts = np.unique(
            edges, return_inverse=True, return_counts=True
        )
        is_internal = leaf_counts[nodes] > 1
        active_leaves = active_leaves[is_internal]
        nodes = nodes[is_internal]
    earliest_docs = np.full(len(leaf_counts), np.iinfo(np.int64).max)
    np.minimum.at(earliest_docs, nodes, first_docs[active_leaves])
    source_docs[active_leaves] = earliest_docs[nodes]
    repeat_indices = np.flatnonzero(source_docs < last_docs)
    repeat_indices = repeat_indices[np.argsort(leaves[0, repeat_indices])]
    return np.vstack(
        (leaves[:2].take(repeat_indices, axis=1), source_docs[repeat_indices])
    )


def _merge_consecutive_leaves(leaves: np.ndarray, depth: int) -> pa.RecordBatch:
    """Merge consecutive deep leaves with the same passage and source document into spans."""
    _, passage_indices = np.unique(leaves[0], return_inverse=True)
    passage_ids, offsets, source_docs = leaves.take(
        np.argsort(passage_indices << 32 | leaves[1]), axis=1
    )
    starts, lengths = find_runs(
        passage_ids, source_docs, offsets - np.arange(len(offsets))
    )
    columns = [
        passage_ids[starts],
        offsets[starts],
        lengths + depth - 1,
        source_docs[starts],
    ]
    return pa.record_batch(
        columns, ["passage_id", "offset", "n_words", "source_doc_id"]
    )
