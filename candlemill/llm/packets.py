"""Compact shuffle for per-word corpus records, using a few bytes per record.

The overhead of a Spark row exceeds the size of the word it would represent. Tasks therefore group
their records (the columns of an integer matrix) by bucket, and each shuffle row is one compressed
packet. With many buckets these packets would be tiny, so the records are instead routed through
several shuffle stages, each with a fan-out of at most ``2 ** FAN_BITS``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from candlemill.llm.arrays import enable_memory_reuse, find_runs, hash_to_buckets

PACKET_SCHEMA = "bucket long, packet binary"
FAN_BITS = 9
_RECORDS_PER_BATCH = 250_000

Batches = Iterator[pa.RecordBatch]


def pack(records: np.ndarray) -> bytes:
    """Compress records into a packet. Works best when they are sorted by their first field.

    The first field is delta-encoded. Each field is then split into as many byte planes as its
    largest value needs, which makes rarely changing bytes contiguous.
    """
    values = np.array(records, np.int64, order="C")
    values[0, 1:] -= records[0, :-1]
    max_values = values.view(np.uint64).max(axis=1, initial=1).tolist()
    widths = [(value.bit_length() + 7) // 8 for value in max_values]
    fields = values.view(np.uint8).reshape(*values.shape, 8)
    planes = np.empty((sum(widths), values.shape[1]), np.uint8)
    np.concatenate(
        [field[:, :width].T for field, width in zip(fields, widths)], out=planes
    )
    return bytes([len(widths), *widths]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packet: bytes) -> np.ndarray:
    """Decompress a packet created by ``pack`` back into records."""
    widths = packet[1 : 1 + packet[0]]
    payload = zstandard.decompress(packet[1 + packet[0] :])
    planes = np.frombuffer(payload, np.uint8).reshape(sum(widths), -1)
    fields = np.zeros((len(widths), planes.shape[1], 8), np.uint8)
    positions = (
        (field, byte_idx)
        for field, width in enumerate(widths)
        for byte_idx in range(width)
    )
    for (field, byte_idx), plane in zip(positions, planes):
        fields[field, :, byte_idx] = plane
    records = fields.view(np.int64)[:, :, 0]
    np.cumsum(records[0], out=records[0])
    return records


def rebatch_records(
    chunks: Iterable[np.ndarray], size: int = _RECORDS_PER_BATCH
) -> Iterator[np.ndarray]:
    """Concatenate small chunks into batches of about ``size`` records for efficient vectorisation."""
    buffer, count = [], 0
    for records in chunks:
        buffer.append(records)
        count += records.shape[1]
        if count >= size:
            buffer = [np.concatenate(buffer, axis=1)]
            count = 0
            yield buffer.pop()
    if count:
        buffer = [np.concatenate(buffer, axis=1)]
        yield buffer.pop()


def iter_packet_rows(batches: Batches) -> Iterator[tuple]:
    """Yield each row of the packet batches as a tuple of Python values."""
    enable_memory_reuse()
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def partition_by_bucket(packets: DataFrame, *order: str) -> DataFrame:
    """Repartition and sort packets by bucket so that each task reads its buckets sequentially."""
    return packets.repartition("bucket").sortWithinPartitions("bucket", *order)


def to_bucketed_packets(
    df: DataFrame,
    record_fn: Callable[[Batches], Iterable[np.ndarray]],
    bucket_fn: Callable[[np.ndarray], np.ndarray],
    num_buckets: int,
) -> DataFrame:
    """Convert rows to records and return them as packets that each belong to a single bucket."""

    def route_records(
        read_records: Callable, remaining_bits: int, batches: Batches
    ) -> Batches:
        # Bits resolved by later stages depend only on the partition ID, so retries are deterministic.
        salt = hash_to_buckets(
            np.array([TaskContext.get().partitionId()]), 1 << remaining_bits
        )
        for records in rebatch_records(read_records(batches)):
            bucket_ids = bucket_fn(records) >> remaining_bits << remaining_bits | salt
            order = np.argsort(bucket_ids, kind="stable")
            starts, _ = find_runs(bucket_ids[order])
            packets = list(
                map(pack, np.split(records.take(order, axis=1), starts[1:], axis=1))
            )
            yield pa.record_batch(
                [bucket_ids[order[starts]], packets], ["bucket", "packet"]
            )

    def unpack_batches(batches: Batches) -> Iterator[np.ndarray]:
        return (unpack(packet) for _, packet in iter_packet_rows(batches))

    remaining_bits = max((num_buckets - 1).bit_length() - 1, 0) // FAN_BITS * FAN_BITS
    packets = df.mapInArrow(
        partial(route_records, record_fn, remaining_bits), PACKET_SCHEMA
    )
    while remaining_bits:
        remaining_bits -= FAN_BITS
        packets = partition_by_bucket(packets).mapInArrow(
            partial(route_records, unpack_batches, remaining_bits), PACKET_SCHEMA
        )
    return packets
