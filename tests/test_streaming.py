import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tagtable import scratch
from tagtable.jobs.loader import load_feed, load_records
from tagtable.operators.event_time import EVENT_TIME_TAGS
from tagtable.operators.validation import REJECT_REASON
from tagtable.schema import SchemaError
from tagtable.sources import files
from tagtable.sources.dataset import SCHEMAS
from tagtable.store import KeyedTable
from tagtable.streaming import monitors, tags
from tagtable.streaming.runner import read_parquet_stream
from tests.compare import collect_sorted_rows
from tests.helpers import (
    FEED_SCHEMA,
    get_folder_size_bytes,
    frame,
    get_physical_plan,
    write_rows,
)


def at(seconds):
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def make_failed_request(request_id, seconds, session=1):
    return request_id, session, at(seconds), "h1", "dev1", None, False


class StreamHarness:
    """Write input files to an inbox and restart the streaming job from its checkpoint for each one."""

    def __init__(self, folder, source, start, target):
        self.folder = folder
        self.schema = SCHEMAS[source]
        self.start = start
        self.target = target

    def deliver(self, *rows, **options):
        inbox = self.folder / "inbox"
        write_rows(inbox / f"{len(list(inbox.glob('*')))}.parquet", self.schema, rows)
        self.run(**options)

    def run(self, **options):
        stream = read_parquet_stream(
            SparkSession.active(), str(self.folder / "inbox"), self.schema
        )
        self.start(
            stream, self.target, str(self.folder / "checkpoint"), **options
        ).awaitTermination()


def crash_after(monkeypatch, owner, func_name):
    """Patch a function to raise after it completes, simulating a crash before the checkpoint is written."""
    original = getattr(owner, func_name)

    def call_then_raise(*args):
        original(*args)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(owner, func_name, call_then_raise)


@pytest.fixture
def failures(spark, tmp_path):
    return StreamHarness(
        tmp_path, "lookup_log", monitors.start_failure_slots, str(tmp_path / "slots")
    )


def collect_failure_bursts(harness):
    return collect_sorted_rows(
        monitors.read_failure_bursts(SparkSession.active(), harness.target).select(
            "n_failed", "n_sessions"
        )
    )


def apply_records_sequentially(rows, records):
    devices = {did: (set(tag or ()), os) for did, tag, os in rows}
    for _, _, op, did, tags_csv, os, _ in sorted(
        set(records), key=lambda record: (record[1], record[0])
    ):
        current, incoming = devices.get(did, (set(), None))[0], set(
            tags_csv.split(",") if tags_csv else ()
        )
        devices[did] = {
            "append": current | incoming,
            "remove": current - incoming,
            "overwrite": incoming,
        }[op], os
    return [
        (did, sorted(current) or None, os)
        for did, (current, os) in sorted(devices.items())
    ]


def test_each_micro_batch_is_committed_atomically_with_its_rejected_rows(
    device_table, tmp_path
):
    feed = StreamHarness(tmp_path, "tag_feed", tags.start_tag_maintenance, device_table)
    feed.deliver(
        (1, 2, "remove", "dd04", "k,x", 1, None), (2, 1, "add", "dd04", "x,y", 0, None)
    )
    assert collect_sorted_rows(device_table.read_key("dd04")) == [("dd04", ["y"], 1)]
    feed.deliver(
        (0, 3, "append", "dd04", "k", 2, None), (3, 3, "merge", "dd04", "no", 2, None)
    )
    feed.run()
    assert collect_sorted_rows(device_table.read_key("dd04")) == [
        ("dd04", ["k", "y"], 2)
    ]
    assert collect_sorted_rows(device_table.read_rejected().select(REJECT_REASON)) == [
        ("unknown_op",)
    ]
    assert device_table.history().where("action = 'replay'").count() == 2


def test_redelivering_runs_is_idempotent(device_table, tmp_path):
    feed = StreamHarness(tmp_path, "tag_feed", tags.start_tag_maintenance, device_table)
    first = (1, 1, "overwrite", "dd04", "x,y", 0, None)
    second = (2, 2, "remove", "dd04", "x", 1, None)
    for batch in ([first, second], [second], [first]):
        feed.deliver(*batch)
        assert collect_sorted_rows(device_table.read_key("dd04")) == [
            ("dd04", ["y"], 1)
        ]
    assert device_table.read_rejected().isEmpty()


def test_latest_run_duplicates_are_ignored_and_invalid_records_do_not_block_runs(
    device_table, tmp_path
):
    feed = StreamHarness(tmp_path, "tag_feed", tags.start_tag_maintenance, device_table)
    append_record = (1, 1, "append", "new1", "x", 0, None)
    remove_record = (2, 1, "remove", "new1", "x", 1, None)
    feed.deliver(append_record, remove_record, (9, 999, "junk", None, None, None, None))
    feed.deliver(append_record, (3, 2, "append", "dd04", "y", 2, None))
    assert collect_sorted_rows(device_table.read())[-2:] == [
        ("dd04", ["k", "y"], 2),
        ("new1", None, 1),
    ]


def test_random_batches_with_duplicates_match_deduplicated_sequential_replay(
    device_table, tmp_path
):
    rng = random.Random(1)
    initial_rows = collect_sorted_rows(device_table.read())
    dids = [did for did, _, _ in initial_rows] + [f"new{i}" for i in range(40)]
    records = [
        (
            seq,
            rng.randrange(4),
            op,
            rng.choice(dids),
            ",".join(rng.sample("abckx", seq % 3)) or None,
            seq,
            None,
        )
        for seq, op in enumerate(
            rng.choices(["append", "remove", "overwrite"], [5, 4, 1], k=300)
        )
    ]
    feed = StreamHarness(tmp_path, "tag_feed", tags.start_tag_maintenance, device_table)
    delivered = []
    for i in range(5):
        delivered += rng.choices(records, k=120)
        feed.deliver(*delivered[-120:])
        if i in (1, 2):
            device_table.compact()
        assert collect_sorted_rows(device_table.read()) == apply_records_sequentially(
            initial_rows, delivered
        )


def test_redelivery_does_not_undo_batch_loads_into_the_stream_target(
    spark, device_table, tmp_path
):
    feed = StreamHarness(tmp_path, "tag_feed", tags.start_tag_maintenance, device_table)
    for tag, as_patch in (("a", True), ("b", False)):
        feed.deliver((1, 1, "overwrite", "dd04", "a,b,c", 0, None))
        load_records(
            device_table,
            frame(spark, FEED_SCHEMA, [(1, "dd04", tag, 2)]),
            "remove",
            as_patch=as_patch,
        )
    assert collect_sorted_rows(device_table.read_key("dd04")) == [("dd04", ["c"], 2)]


def test_micro_batch_cleans_up_only_its_own_intermediate_results(
    spark, device_table, tmp_path, at_scale, steps
):
    existing_df = scratch.materialize(spark.range(3))
    (existing_step,) = steps()
    StreamHarness(
        tmp_path, "tag_feed", tags.start_tag_maintenance, device_table
    ).deliver((1, 1, "add", "d", "a", 0, None))
    assert steps() == {existing_step} and existing_df.count() == 3


def test_second_stream_into_the_same_table_is_not_treated_as_a_duplicate(
    device_table, tmp_path
):
    for name in ("first", "second"):
        feed = StreamHarness(
            tmp_path / name, "tag_feed", tags.start_tag_maintenance, device_table
        )
        feed.deliver((1, 1, "append", "dd04", name, 1, None))
    assert collect_sorted_rows(device_table.read_key("dd04")) == [
        ("dd04", ["first", "k", "second"], 1)
    ]


def test_late_append_does_not_restore_a_removed_tag(spark, tmp_path):
    table = KeyedTable.create(spark, str(tmp_path / "table"), EVENT_TIME_TAGS)
    feed = StreamHarness(tmp_path, "tag_feed", tags.start_event_time_tags, table)
    feed.deliver(
        (1, 1, "overwrite", "d", "kept", 1, at(20)),
        (2, 1, "remove", "d", "removed", 2, at(40)),
    )
    feed.deliver(
        (3, 1, "append", "d", "removed,late", 0, at(30)),
        (4, 1, "append", "d", "overwritten", 0, at(10)),
    )
    assert collect_sorted_rows(table.read()) == [("d", ["kept", "late"], 2)]
    assert len(table.version().patches) == 2

    table.compact()
    feed.deliver(
        (5, 1, "append", "d", "removed,later", 0, at(35)),
        (6, 1, "remove", "d", "kept", 0, at(5)),
    )
    assert collect_sorted_rows(table.read()) == [("d", ["kept", "late", "later"], 2)]
    with pytest.raises(SchemaError, match="event-time"):
        load_feed(table, str(tmp_path / "inbox"))


def test_event_time_maintenance_requires_an_event_time_table(device_table, tmp_path):
    with pytest.raises(SchemaError):
        StreamHarness(
            tmp_path, "tag_feed", tags.start_event_time_tags, device_table
        ).deliver()


def test_crash_recovery_does_not_double_count_and_late_failure_merges_bursts(
    failures, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        crash_after(patch, files, "publish_parquet_once")
        failures.deliver(
            make_failed_request(1, 0),
            make_failed_request(1, 0),
            make_failed_request(2, 20),
        )
    failures.run()
    assert collect_failure_bursts(failures) == [(1, 1), (1, 1)]
    failures.deliver(make_failed_request(3, 10, session=2), make_failed_request(2, 20))
    assert collect_failure_bursts(failures) == [(3, 2)]


def test_small_batch_does_not_rewrite_a_large_history(spark, tmp_path):
    output = tmp_path / "totals"
    log = StreamHarness(
        tmp_path, "lookup_log", monitors.start_latency_totals, str(output)
    )
    log.deliver(*((i, 1, at(60 * i), "h1", "dev1", i, True) for i in range(20_000)))
    history_bytes = get_folder_size_bytes(output)
    log.deliver(
        (-1, 1, at(19.999999), "h1", "dev1", 10, True),
        make_failed_request(-2, 20),
        (0, 1, at(0), "h1", "dev1", 0, True),
    )
    assert get_folder_size_bytes(output) - history_bytes < history_bytes / 25

    first_windows = monitors.read_latency_windows(spark, str(output)).where(
        col("window_start") < at(20)
    )
    assert [row[2:] for row in collect_sorted_rows(first_windows)] == [
        (2, 0, 5.0, 10),
        (3, 1, 5.0, 10),
        (3, 1, 5.0, 10),
    ]
    assert "LessThan(window_start" in get_physical_plan(first_windows)


def test_record_is_late_only_after_a_full_day(spark, tmp_path):
    runs = frame(
        spark,
        "run_id bigint, provider string, started_at timestamp",
        [(1, "p", at(86_400 + 1))],
    )

    def start_query(feed, output, checkpoint):
        return monitors.start_feed_volume(feed, runs, output, checkpoint)

    feed = StreamHarness(tmp_path, "tag_feed", start_query, str(tmp_path / "volume"))
    event_times = {1: at(1), 2: at(0.999999), 3: at(3599.999999), 4: at(3600), 5: None}
    records = [
        (seq, 1, "add", "" if seq == 3 else "d", "a", 0, event_time)
        for seq, event_time in event_times.items()
    ]
    feed.deliver(*records[1:], (6, 2, "add", "d", "a", 0, at(5)))
    feed.deliver(*records[:2])
    assert [
        row[2:]
        for row in collect_sorted_rows(monitors.read_feed_volume(spark, feed.target))
    ] == [(3, 1, 1), (1, 0, 0)]


def test_late_sample_is_used_only_if_latest_in_its_window(spark, tmp_path):
    samples = StreamHarness(
        tmp_path, "host_samples", monitors.start_host_load, str(tmp_path / "load")
    )
    samples.deliver(
        (5, 1, at(4.999999), "h1", 1, 10, 256), (6, 1, at(5), "h1", 2, 20, 256)
    )
    samples.deliver((9, 1, at(4), "h1", 3, 30, 256), (7, 2, at(5), "h1", 4, 40, 256))
    assert [
        row[2:]
        for row in collect_sorted_rows(monitors.read_host_load(spark, samples.target))
    ] == [(1, 10, 256), (4, 40, 1024)]


def test_burst_ends_when_the_gap_exceeds_ten_seconds(failures):
    failures.deliver(
        make_failed_request(1, 0),
        make_failed_request(2, 10),
        make_failed_request(3, 20.000001),
    )
    assert collect_failure_bursts(failures) == [(1, 1), (2, 1)]


def test_max_lateness_drops_only_records_beyond_the_limit(failures):
    options = {"max_lateness": timedelta(minutes=1)}
    failures.deliver(make_failed_request(1, 1000), **options)
    failures.deliver(
        make_failed_request(2, 0),
        make_failed_request(3, 995),
        make_failed_request(1, 1000),
        **options,
    )
    assert collect_failure_bursts(failures) == [(2, 1)]
