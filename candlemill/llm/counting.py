"""Corpus-wide counts of keys such as n-grams, and per-document lookups of those counts.

Every step represents a block of documents as *entries*: an integer matrix with one column per
entry, whose rows are the key, the ``doc_id`` and any caller-defined values. Keys must be uniformly
distributed over ``key_bits`` bits, because their high bits select the bucket. Bucket size is fixed,
so the bucket count grows with the corpus. Counts are pre-aggregated per block before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    find_runs,
    hash_to_buckets,
)
from candlemill.llm.corpus import settle
from candlemill.llm.packets import (
    PACKET_SCHEMA,
    Batches,
    to_bucketed_packets,
    partition_by_bucket,
    rebatch_records,
    pack,
    iter_packet_rows,
    unpack,
)
from candlemill.llm.text import iter_blocks

ENTRIES_PER_BUCKET = 1_200_000
_MOST_HOT_BUCKETS = 65_536
_BYTES_PER_WORD = 6

EntryExtractor = Callable[[pa.RecordBatch], np.ndarray]


def estimated_words(texts: DataFrame) -> int:
    """Estimate the word count from the total text bytes. The estimate never affects results."""
    return (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD + 1


def fingerprint_bits(num_entries: int) -> int:
    """Return a key width in bits that gives a collision rate of about one in a thousand entries."""
    return min(max(num_entries.bit_length() + 10, 32), 62)


def fingerprints(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Truncate well-mixed hashes to their high ``bits`` bits for use as keys."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


@dataclass(frozen=True)
class KeyCounts:
    """Counts of the keys that occur in more than one document.

    Attributes:
        table: One ``packet`` per ``bucket``, whose rows are the sorted keys, their entry counts and
            any additional sums. ``totals`` aggregates the counts and sums over all keys in the
            bucket, including those that occur in only one document.
        shift: Number of bits to right-shift a key by to get its bucket.
    """

    table: DataFrame
    shift: int
    buckets: int


def count_keys(
    texts: DataFrame,
    entries_of: EntryExtractor,
    key_bits: int,
    expected_entries: int,
    coarsen: Callable[[np.ndarray], np.ndarray] | None = None,
) -> KeyCounts:
    """Count the entries per key and sum the value rows that follow ``doc_id``.

    Args:
        coarsen: Clears some low bits of each key. The resulting coarser keys are also counted.
    """
    bucket_bits = _bucket_bits(texts, key_bits, expected_entries)
    shift = key_bits - bucket_bits

    def aggregate_blocks(batches: Batches) -> Iterator[np.ndarray]:
        for entries in _sorted_entries(batches, entries_of):
            starts, run_lengths, is_shared_key = _key_runs(entries)
            sums = np.add.reduceat(entries[2:], starts, axis=1)
            yield np.vstack((entries[0, starts], run_lengths, sums, 1 + is_shared_key))

    def aggregate_buckets(batches: Batches) -> Batches:
        for bucket, rows in groupby(iter_packet_rows(batches), itemgetter(0)):
            partials, num_buffered = [], 0
            for _, packet in rows:
                partials.append(unpack(packet))
                num_buffered += partials[-1].shape[1]
                # A frequent key arrives once per block, so merge early to bound memory use.
                if num_buffered > ENTRIES_PER_BUCKET:
                    partials = [_sum_by_key(partials)]
                    num_buffered = 0
            counts = _sum_by_key(partials)
            shared = _filter_shared_keys(counts)
            if coarsen:
                starts, _ = find_runs(coarsen(counts[0]))
                coarse = np.add.reduceat(counts, starts, axis=1)
                coarse[0] = coarsen(counts[0, starts])
                shared = _sum_by_key([shared, _filter_shared_keys(coarse)])
            totals = counts[1:-1].sum(axis=1)
            row = {"bucket": [bucket], "packet": [pack(shared)], "totals": [totals]}
            yield pa.record_batch(row)

    packets = to_bucketed_packets(
        texts, aggregate_blocks, lambda counts: counts[0] >> shift, 1 << bucket_bits
    )
    table = partition_by_bucket(packets).mapInArrow(
        aggregate_buckets, f"{PACKET_SCHEMA}, totals array<long>"
    )
    return KeyCounts(settle(table, "counts"), shift, 1 << bucket_bits)


def lookup_counts(
    counts: KeyCounts,
    texts: DataFrame,
    entries_of: EntryExtractor,
    lookup_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    finish: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Look up each entry of the counted texts in its bucket and aggregate the results by document.

    Entries are streamed against their bucket's counts. To handle skew from frequent keys, hot
    buckets are replicated and their entries are salted across the replicas by ``doc_id``.

    Args:
        lookup_fn: Maps entries and their bucket's counts to results whose first row is ``doc_id``.
        finish: Maps all results for some documents, sorted by ``doc_id``, to rows of ``schema``.
    """
    table = counts.table
    shift = counts.shift
    num_buckets = counts.buckets
    hot_df = table.select("bucket", F.col("totals")[0].alias("load"))
    hot_df = hot_df.filter(F.col("load") > 2 * ENTRIES_PER_BUCKET)
    hot_df = hot_df.orderBy(F.desc("load"), "bucket").limit(_MOST_HOT_BUCKETS)
    hot_buckets, loads = map(np.asarray, hot_df.toArrow().sort_by("bucket").columns)
    num_replicas = loads // ENTRIES_PER_BUCKET + 1
    replica_offsets = num_buckets + lengths_to_offsets(num_replicas)

    def assign_buckets(entries: np.ndarray) -> np.ndarray:
        bucket = entries[0] >> shift
        hot_index = find_sorted(hot_buckets, bucket)
        salted = np.flatnonzero(hot_index >= 0)
        bucket[salted] = replica_offsets[hot_index[salted]] + hash_to_buckets(
            entries[1, salted], num_replicas[hot_index[salted]]
        )
        return bucket

    def probe_buckets(batches: Batches) -> Iterator[np.ndarray]:
        for _, rows in groupby(iter_packet_rows(batches), itemgetter(0)):
            packets = (unpack(packet) for _, packet, _ in rows)
            bucket_counts = next(packets)
            for entries in rebatch_records(packets):
                yield _sort_by_key(lookup_fn(entries, bucket_counts))

    replicas = {
        "bucket": np.repeat(hot_buckets, num_replicas),
        "copy": np.arange(num_buckets, replica_offsets[-1]),
    }
    replicas = texts.sparkSession.createDataFrame(pa.table(replicas))
    build_df = table.join(replicas, "bucket", "left").select(
        F.coalesce("copy", "bucket").alias("bucket"),
        "packet",
        F.lit(False).alias("asks"),
    )
    probe_df = to_bucketed_packets(
        texts,
        lambda rows: _sorted_entries(rows, entries_of),
        assign_buckets,
        int(replica_offsets[-1]),
    )
    partitioned_df = partition_by_bucket(
        build_df.union(probe_df.withColumn("asks", F.lit(True))), "asks"
    )
    return _aggregate_by_document(
        partitioned_df, probe_buckets, num_buckets, finish, schema
    )


def shared_entries(
    texts: DataFrame,
    entries_of: EntryExtractor,
    key_bits: int,
    expected_entries: int,
    finish: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Find each document's entries whose key also occurs in another document, in a single pass.

    If a key is already shared within a block, only one of its entries is sent to the key's bucket,
    so frequent keys do not cause skew.

    Args:
        finish: See ``lookup_counts``. Receives the shared entries without keys, with duplicates.
    """
    bucket_bits = _bucket_bits(texts, key_bits, expected_entries)
    num_buckets = 1 << bucket_bits
    resolved_sentinel = 1 << key_bits

    def split_shared(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split sorted entries into shared and pending; pending also keeps one per shared key."""
        starts, run_lengths, is_shared_key = _key_runs(entries)
        is_shared = np.repeat(is_shared_key, run_lengths)
        is_pending = ~is_shared
        is_pending[starts] = True
        return entries.compress(is_shared, axis=1), entries.compress(is_pending, axis=1)

    def resolve_blocks(batches: Batches) -> Iterator[np.ndarray]:
        for resolved, pending in map(
            split_shared, _sorted_entries(batches, entries_of)
        ):
            resolved[0] = resolved_sentinel
            yield np.concatenate((pending, resolved), axis=1)

    def assign_buckets(entries: np.ndarray) -> np.ndarray:
        bucket = entries[0] >> key_bits - bucket_bits
        resolved = np.flatnonzero(bucket == num_buckets)
        bucket[resolved] = hash_to_buckets(entries[1, resolved], num_buckets)
        return bucket

    def resolve_buckets(batches: Batches) -> Iterator[np.ndarray]:
        for _, rows in groupby(iter_packet_rows(batches), itemgetter(0)):
            pending = []
            for entries in rebatch_records(
                (unpack(packet) for _, packet in rows), ENTRIES_PER_BUCKET
            ):
                entries = _sort_by_key(np.concatenate((*pending, entries), axis=1))
                num_unresolved = np.searchsorted(entries[0], resolved_sentinel)
                shared, *pending = split_shared(entries[:, :num_unresolved])
                yield _sort_by_key(
                    np.concatenate((shared[1:], entries[1:, num_unresolved:]), axis=1)
                )

    partitioned_df = partition_by_bucket(
        to_bucketed_packets(texts, resolve_blocks, assign_buckets, num_buckets)
    )
    return _aggregate_by_document(
        partitioned_df, resolve_buckets, num_buckets, finish, schema
    )


def _bucket_bits(texts: DataFrame, key_bits: int, expected_entries: int) -> int:
    bits_for_size = (expected_entries // ENTRIES_PER_BUCKET).bit_length()
    bits_for_parallelism = (
        texts.sparkSession.sparkContext.defaultParallelism - 1
    ).bit_length()
    return min(max(bits_for_size, bits_for_parallelism), key_bits // 2)


def _aggregate_by_document(
    asked: DataFrame,
    process_buckets: Callable,
    num_buckets: int,
    finish: Callable,
    schema: str,
) -> DataFrame:
    def merge_results(batches: Batches) -> Batches:
        for _, rows in groupby(iter_packet_rows(batches), itemgetter(0)):
            yield finish(
                _sort_by_key(
                    np.concatenate([unpack(packet) for _, packet in rows], axis=1)
                )
            )

    results_df = to_bucketed_packets(
        asked,
        process_buckets,
        lambda results: hash_to_buckets(results[0], num_buckets),
        num_buckets,
    )
    return partition_by_bucket(results_df).mapInArrow(merge_results, schema)


def _key_runs(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each key's start index, entry count and whether it occurs in multiple documents."""
    starts, run_lengths = find_runs(entries[0])
    is_shared_key = np.minimum.reduceat(entries[1], starts) != np.maximum.reduceat(
        entries[1], starts
    )
    return starts, run_lengths, is_shared_key


def _sorted_entries(
    batches: Batches, entries_of: EntryExtractor
) -> Iterator[np.ndarray]:
    return (_sort_by_key(entries_of(block)) for block in iter_blocks(batches))


def _sort_by_key(records: np.ndarray) -> np.ndarray:
    return records.take(np.argsort(records[0]), axis=1)


def _filter_shared_keys(counts: np.ndarray) -> np.ndarray:
    """Keep keys that the last row marks as occurring in multiple documents, and drop that row."""
    return counts[:-1].compress(counts[-1] > 1, axis=1)


def _sum_by_key(partials: list[np.ndarray]) -> np.ndarray:
    """Sum the columns that have the same key. Clears ``partials`` in place to free memory."""
    counts = np.concatenate(partials, axis=1)
    partials.clear()
    order = np.argsort(counts[0])
    starts, _ = find_runs(counts[0, order])
    summed = np.empty((len(counts), len(starts)), np.int64)
    summed[0] = counts[0, order[starts]]
    for row in range(1, len(counts)):
        np.add.reduceat(counts[row, order], starts, out=summed[row])
    return summed
