"""Shuffle large numbers of small records as compressed blocks.

Using one Spark row per word would shuffle several times the size of the corpus. Instead, each task serializes a batch's
records into one row per destination bucket. There are many small buckets, and a task reads them one at a time.

As a corpus needs more buckets, blocks get smaller and compress less well. Executors with spare memory can compensate
with larger Arrow batches and a larger ``spark.tagtable.bytesPerTask``, which bounds the memory per bucket. When the
bucket can be derived from the record itself, ``RecordShuffle`` keeps blocks large for any number of buckets.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagtable import sizing
from tagtable.llm.arrays import flatten_strings, run_offsets, mix64
from tagtable.llm.runtime import write_checkpoint
from tagtable.session import session_settings

SCHEMA = "bucket bigint, records binary, strings binary"

BUCKETS_PER_TASK = 8

# A RecordShuffle task buffers records until they fill blocks of this size or reach the buffer limit.
PARCEL_BYTES = 2**11
MAX_GATHERED_BYTES = 16 * 2**20

# Above this bucket count, RecordShuffle keys blocks by destination task, since there are fewer tasks than buckets.
MAX_DIRECT_BUCKETS = MAX_GATHERED_BYTES // PARCEL_BYTES

_PARCELS_PER_BATCH = 1024

# Keep row groups small, as writers and readers hold one in memory. Blocks are unique, so skip dictionary encoding.
_STORAGE_SETTINGS = {
    "parquet.block.size": 2**20,
    "parquet.page.size": 2**17,
    "parquet.enable.dictionary": "false",
}


class ShuffleBlock(NamedTuple):
    """Fixed-width records and their associated strings, stored as two contiguous buffers."""

    records: bytes
    strings: bytes


def bucket_count(spark: SparkSession, working_bytes: int) -> int:
    """Return the number of buckets needed to give every core a task and bound the memory used per bucket."""
    min_buckets = working_bytes / sizing.get_setting(spark, sizing.BYTES_PER_TASK)
    return BUCKETS_PER_TASK * max(
        spark.sparkContext.defaultParallelism, math.ceil(min_buckets / BUCKETS_PER_TASK)
    )


def assign_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(buckets)).astype(np.min_scalar_type(buckets))


def serialize_blocks(
    bucket: np.ndarray, records: np.ndarray, strings: pa.Array | None = None
) -> pa.RecordBatch:
    """Serialize records into one ``SCHEMA`` row per non-empty bucket."""
    order = np.argsort(bucket, kind="stable")
    boundaries = run_offsets(bucket[order])
    data, offsets = (
        flatten_strings(strings.take(order))
        if strings
        else (b"", np.zeros(len(order) + 1, int))
    )
    return pa.record_batch(
        {
            "bucket": bucket[order[boundaries[:-1]]].astype(np.int64),
            "records": _compress_slices(
                records.take(order).view(np.uint8), boundaries * records.itemsize
            ),
            "strings": _compress_slices(data, offsets[boundaries]),
        }
    )


def write_blocks(blocks: DataFrame) -> DataFrame:
    """Checkpoint blocks to shared storage, in small row groups, for a later shuffle."""
    with session_settings(blocks.sparkSession, _STORAGE_SETTINGS):
        return write_checkpoint(blocks)


def map_buckets(
    blocks: DataFrame,
    buckets: int,
    handler: Callable[[Iterator[ShuffleBlock]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle blocks by bucket and stream each bucket's blocks through ``handler``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket_blocks in _deserialize_blocks(batches):
            yield from handler(bucket_blocks)

    return (
        _partition_round_robin(blocks, buckets)
        .sortWithinPartitions("bucket")
        .mapInArrow(process_partition, schema)
    )


@dataclass(frozen=True)
class RecordShuffle:
    """Shuffles fixed-width records into buckets by key, sending blocks to at most ``addresses`` destinations."""

    record: np.dtype
    keys_of: Callable[[np.ndarray], np.ndarray]
    buckets: int
    addresses: int

    @classmethod
    def plan(
        cls,
        spark: SparkSession,
        record: np.dtype,
        keys_of: Callable[[np.ndarray], np.ndarray],
        working_bytes: int,
    ) -> RecordShuffle:
        buckets = bucket_count(spark, working_bytes)
        return cls(
            record,
            keys_of,
            buckets,
            buckets if buckets <= MAX_DIRECT_BUCKETS else _task_count(buckets),
        )

    def send(self, record_arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Serialize record arrays into ``SCHEMA`` rows. Runs inside a task."""
        return self._packed(
            (records.tobytes() for records in record_arrays), self.addresses
        )

    def receive(
        self,
        blocks: DataFrame,
        handler: Callable[[Iterator[np.ndarray]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Shuffle the blocks from ``send`` and call ``handler`` on each partition, with one record array per bucket.

        Blocks keyed by destination task are first re-serialized by bucket, then grouped by Spark's sort.
        """

        def rebucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return self._packed(
                (
                    block.records
                    for task_blocks in _deserialize_blocks(batches)
                    for block in task_blocks
                ),
                self.buckets,
            )

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffers = (
                b"".join(block.records for block in bucket_blocks)
                for bucket_blocks in _deserialize_blocks(batches)
            )
            return handler(np.frombuffer(buffer, self.record) for buffer in buffers)

        partitioned = _partition_round_robin(blocks, self.buckets)
        by_bucket = (
            partitioned
            if self.addresses == self.buckets
            else partitioned.mapInArrow(rebucket, SCHEMA)
        )
        return by_bucket.sortWithinPartitions("bucket").mapInArrow(
            process_partition, schema
        )

    def _packed(
        self, buffers: Iterable[bytes], addresses: int
    ) -> Iterator[pa.RecordBatch]:
        for buffer in _coalesce_buffers(
            buffers, min(addresses * PARCEL_BYTES, MAX_GATHERED_BYTES)
        ):
            records = np.frombuffer(buffer, self.record)
            blocks = serialize_blocks(
                assign_buckets(self.keys_of(records), self.buckets) % addresses, records
            )
            yield from pa.table(blocks).to_batches(_PARCELS_PER_BATCH)


def _task_count(buckets: int) -> int:
    return min(sizing.MAX_TASKS, math.ceil(buckets / BUCKETS_PER_TASK))


def _partition_round_robin(blocks: DataFrame, buckets: int) -> DataFrame:
    """Assign buckets to partitions round-robin. Hashing so few keys would give some tasks twice the average load."""
    n_tasks = _task_count(buckets)
    return blocks.repartitionById(n_tasks, (col("bucket") % n_tasks).cast("int"))


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Iterator[ShuffleBlock]]:
    """Yield an iterator of decompressed blocks for each run of consecutive rows with the same bucket."""
    decompress = zstandard.ZstdDecompressor().decompress
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for _, bucket_rows in itertools.groupby(rows, key=lambda row: row[0]):
        yield (
            ShuffleBlock(decompress(records), strings and decompress(strings))
            for _, records, strings in bucket_rows
        )


def _coalesce_buffers(
    buffers: Iterable[bytes], target_bytes: int
) -> Iterator[bytearray]:
    pending = bytearray()
    for buffer in buffers:
        pending += buffer
        if len(pending) >= target_bytes:
            yield pending
            pending = bytearray()
    if pending:
        yield pending


def _compress_slices(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    view = memoryview(data)
    byte_ranges = itertools.pairwise(offsets.tolist())
    return pa.array(
        [
            compress(view[start:end]) if end > start else b""
            for start, end in byte_ranges
        ],
        pa.binary(),
    )
