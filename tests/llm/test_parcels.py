"""Test that the block-based record shuffle preserves all records, keeps buckets intact and avoids small blocks."""

from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest

from tagtable import sizing
from tagtable.llm import parcels
from tagtable.llm.parcels import RecordShuffle
from tests.compare import collect_sorted_rows

RECORD_DTYPE = np.dtype([("key", "<i8"), ("number", "<i8")])


@pytest.mark.parametrize("direct_buckets", [parcels.MAX_DIRECT_BUCKETS, 1])
def test_each_bucket_is_received_once_with_all_records(
    spark, monkeypatch, direct_buckets
):
    monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", direct_buckets)
    shuffle = RecordShuffle.plan(
        spark, RECORD_DTYPE, itemgetter("key"), working_bytes=0
    )

    def to_records(batch):
        numbers = batch["id"].to_numpy()
        return np.rec.fromarrays([numbers % 700 - 350, numbers], dtype=RECORD_DTYPE)

    def collect_bucket_numbers(buckets):
        return (
            pa.record_batch({"numbers": [np.sort(records["number"])]})
            for records in buckets
        )

    blocks_df = spark.range(0, 5000, 1, 3).mapInArrow(
        lambda batches: shuffle.send(map(to_records, batches)), parcels.SCHEMA
    )
    received_df = shuffle.receive(
        blocks_df, collect_bucket_numbers, "numbers array<long>"
    )

    bucket_ids = parcels.assign_buckets(np.arange(5000) % 700 - 350, shuffle.buckets)
    expected = sorted(
        np.flatnonzero(bucket_ids == bucket).tolist()
        for bucket in np.unique(bucket_ids)
    )
    assert (
        sorted(list(numbers) for (numbers,) in collect_sorted_rows(received_df))
        == expected
    )


@pytest.mark.parametrize("buckets", [200, 6_000, 12_000, 40_000_000])
def test_blocks_stay_large_and_batches_small_for_any_bucket_count(spark, buckets):
    shuffle = RecordShuffle.plan(
        spark,
        RECORD_DTYPE,
        itemgetter("key"),
        buckets * sizing.get_setting(spark, sizing.BYTES_PER_TASK),
    )
    records = np.zeros(
        2 * parcels.MAX_GATHERED_BYTES // RECORD_DTYPE.itemsize, RECORD_DTYPE
    )
    records["key"] = np.arange(len(records))

    batches = list(shuffle.send(np.split(records, 64)))

    assert len(records) / sum(map(len, batches)) >= (
        100 if shuffle.addresses < sizing.MAX_TASKS else 16
    )
    assert max(batch.nbytes for batch in batches) < 4 * 2**20


def test_blocks_from_multiple_batches_round_trip_through_storage(spark):
    shuffle = RecordShuffle(
        RECORD_DTYPE, itemgetter("key"), buckets=3000, addresses=3000
    )

    def to_records(batch):
        return np.rec.fromarrays([batch["id"].to_numpy()] * 2, dtype=RECORD_DTYPE)

    def extract_numbers(batches):
        payload = b"".join(
            block.records
            for blocks in parcels._deserialize_blocks(batches)
            for block in blocks
        )
        yield pa.record_batch(
            {"number": np.frombuffer(payload, RECORD_DTYPE)["number"].copy()}
        )

    blocks_df = spark.range(0, 9000, 1, 1).mapInArrow(
        lambda batches: shuffle.send(map(to_records, batches)), parcels.SCHEMA
    )
    assert collect_sorted_rows(
        parcels.write_blocks(blocks_df).mapInArrow(extract_numbers, "number long")
    ) == [(n,) for n in range(9000)]


def test_empty_input_produces_no_blocks(spark):
    assert (
        list(
            RecordShuffle.plan(spark, RECORD_DTYPE, itemgetter("key"), 0).send(
                [np.empty(0, RECORD_DTYPE)]
            )
        )
        == []
    )
