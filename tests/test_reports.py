"""Check reports against hand-computed results for boundary values."""

from datetime import date

import pytest

from tagtable.analytics import changes, feed_quality, telemetry, walks
from tagtable.plans.feeds import normalized_records
from tagtable.sources.dataset import SCHEMAS
from tests.compare import collect_sorted_rows
from tests.helpers import DEVICES_SCHEMA, frame, write_rows
from tests.test_streaming import at

SECONDS_PER_DAY = 86_400


def requests(spark, *rows):
    """Build a lookup log from (request id, second, device, latency) tuples. A latency of None marks a failure."""
    log_rows = [
        (request_id, 1, at(second), "h1", did, ms, ms is not None)
        for request_id, second, did, ms in rows
    ]
    return frame(spark, SCHEMAS["lookup_log"], log_rows)


def samples(spark, *rows):
    """Build host samples from (second, connections, in-flight requests) tuples. Capacity is 100 per connection."""
    sample_rows = [
        (sample_id, 1, at(second), "h1", *load, 100)
        for sample_id, (second, *load) in enumerate(rows)
    ]
    return frame(spark, SCHEMAS["host_samples"], sample_rows + sample_rows[:1])


def feed(spark, *rows):
    """Build a tag feed from (run id, operation, device, tags) tuples, sequenced in the order given."""
    return frame(
        spark,
        SCHEMAS["tag_feed"],
        [(seq, *row, 1, None) for seq, row in enumerate(rows)],
    )


def runs(spark, *rows):
    """Build runs from (start second, provider) tuples, with run ids starting at 1."""
    run_rows = [
        (run_id, at(second), provider)
        for run_id, (second, provider) in enumerate(rows, 1)
    ]
    return frame(
        spark, "run_id bigint, started_at timestamp, provider string", run_rows
    )


def test_latency_summary_deduplicates_requests_and_floors_duration(spark):
    log_df = requests(
        spark,
        (1, 0, "d", 10),
        (1, 0, "d", 10),
        (2, 1, "d", 10),
        (3, 2, "d", 40),
        (4, 2.999999, "d", None),
    )
    assert collect_sorted_rows(telemetry.latency_summary(log_df)) == [
        pytest.approx((1, 4, 1, 2, 20, 40, 10, 37, 39.4))
    ]


def test_latency_by_set_size_at_band_boundaries(spark):
    devices_df = frame(
        spark,
        DEVICES_SCHEMA,
        [
            (f"d{size}", list(map(str, range(size))) or None, 0)
            for size in (0, 9, 10, 1000)
        ],
    )
    log_df = requests(
        spark,
        *(
            (n, 0, f"d{size}", n or None)
            for n, size in enumerate((9, 9, 10, 0, 1000, 5))
        ),
    )
    assert collect_sorted_rows(telemetry.latency_by_set_size(log_df, devices_df)) == [
        ("0", 1, 1, 0, 3, 3),
        ("1-9", 2, 1, 1, 1, 1),
        ("10-99", 1, 1, 0, 2, 2),
        ("1000+", 1, 1, 0, 4, 4),
        ("missing", 1, 1, 0, 5, 5),
    ]


def test_load_sample_is_valid_for_ten_seconds_inclusive(spark):
    samples_df = samples(spark, (0, 1, 29), (20, 1, 30), (30, 0, 5), (40, 1, 500))
    log_df = requests(
        spark,
        *(
            (n, second, "d", n)
            for n, second in enumerate((-1, 0, 10, 10.000001, 20, 30, 40))
        ),
    )
    bands_df = telemetry.latency_under_load(log_df, samples_df).select(
        "load_band", "n_requests"
    )
    assert collect_sorted_rows(bands_df) == [(-1, 3), (2, 2), (3, 1), (9, 1)]


def test_saturation_starts_at_eighty_percent_and_allows_gaps_up_to_ten_seconds(spark):
    samples_df = samples(
        spark,
        (0, 1, 80),
        (10, 1, 95),
        (20.000001, 1, 80),
        (25, 1, 79),
        (30, 2, 160),
        (35, 0, 9),
    )
    periods_df = telemetry.find_host_saturation_periods(samples_df).select(
        "first_sample_id", "n_samples", "peak_in_flight"
    )
    assert collect_sorted_rows(periods_df) == [(0, 2, 95), (2, 1, 80), (4, 1, 160)]


def test_load_window_includes_start_and_breaks_ties_by_latest_sample(spark):
    windows_df = telemetry.host_load_windows(
        samples(spark, (4.999999, 1, 1), (0, 2, 2), (5, 4, 4), (5, 3, 3))
    )
    assert [row[2:] for row in collect_sorted_rows(windows_df)] == [
        (1, 1, 100),
        (3, 3, 300),
    ]


def test_daily_audience_size_ignores_changes_reverted_same_day(spark):
    runs_df = runs(
        spark, (0, "p"), (SECONDS_PER_DAY - 0.000001, "p"), (SECONDS_PER_DAY, "p")
    )
    first_day_rows = [
        (1, "overwrite", "d", "brief,new"),
        (2, "overwrite", "d", "old,new"),
    ]
    feed_df = feed(spark, *first_day_rows, (3, "remove", "d", "old"))
    devices_df = frame(spark, DEVICES_SCHEMA, [("d", ["old"], 1), ("e", ["old"], 1)])
    expected = [(date(2024, 3, 1), "new", 1, 0, 1), (date(2024, 3, 2), "old", 0, 1, 1)]
    assert (
        collect_sorted_rows(changes.daily_audience_size(devices_df, feed_df, runs_df))
        == expected
    )


def test_as_of_lookup_includes_runs_at_request_timestamp(spark):
    feed_df = feed(
        spark,
        (1, "add", "new", "a,b"),
        (2, "remove", "new", "a,b"),
        (2, "overwrite", "old", "a"),
    )
    log_df = requests(
        spark,
        *(
            (n, *request, 1)
            for n, request in enumerate([(9.999999, "new"), (10, "new"), (20, "new")])
        ),
    )
    log_df = log_df.union(requests(spark, (3, 0, "old", 1), (4, 20, "old", 1)))
    devices_df = frame(spark, DEVICES_SCHEMA, [("old", ["x", "y", "z"], 1)])
    runs_df = runs(spark, (10, "p"), (20, "p"))
    result_df = changes.lookup_as_of_request(devices_df, feed_df, runs_df, log_df)
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        (False, 0),
        (True, 2),
        (True, 0),
        (True, 3),
        (True, 1),
    ]


def test_rollback_reverts_only_changes_unique_to_provider(spark):
    bad_rows = [
        (1, "add", "made", "a"),
        (1, "overwrite", "wiped", "b"),
        (1, "add", "same", "c"),
        (1, "add", "reset", "d"),
    ]
    feed_df = feed(
        spark,
        *bad_rows,
        (2, "add", "wiped", "e"),
        (2, "add", "same", "c"),
        (2, "overwrite", "reset", "f"),
    )
    devices_df = frame(spark, DEVICES_SCHEMA, [("wiped", ["old"], 1)])
    runs_df = runs(spark, (0, "bad"), (1, "good"))
    expected = [("made", "delete", None, None), ("wiped", "overwrite", ["e", "old"], 1)]
    assert (
        collect_sorted_rows(
            changes.roll_back_provider(devices_df, feed_df, runs_df, "bad")
        )
        == expected
    )


def test_provider_contribution_counts(spark):
    rows = [
        (1, "add", "d", "old,both,own,own"),
        (1, "add", "e", None),
        (2, "overwrite", "d", "both"),
    ]
    feed_df = feed(spark, *rows, (2, "remove", "f", "x"))
    devices_df = frame(spark, DEVICES_SCHEMA, [("d", ["old"], 1)])
    report_df = feed_quality.provider_contribution(
        devices_df, feed_df, runs(spark, (0, "p"), (1, "q"))
    )
    assert collect_sorted_rows(report_df) == [("p", 2, 3, 2, 2), ("q", 1, 1, 1, 0)]


def test_random_walk_scores_after_two_steps(spark):
    devices_df = frame(
        spark,
        DEVICES_SCHEMA,
        [("a", ["x"], 0), ("b", ["x", "y"], 0), ("c", ["y"], 0), ("d", None, 0)],
    )
    scores_df = walks.compute_random_walk_scores(
        devices_df, frame(spark, "did string", [("a",), ("d",)]), steps=2, damping=0.5
    )
    assert collect_sorted_rows(scores_df) == [
        ("a", True, 23 / 32),
        ("b", False, 8 / 32),
        ("c", False, 1 / 32),
    ]


def test_normalization_preserves_os_codes(spark, tmp_path):
    os_codes = [None, 2**31 - 1, 2**31]
    write_rows(
        tmp_path / "tag_feed.parquet",
        SCHEMAS["tag_feed"],
        [(1, 1, None, "d", "", os, None) for os in os_codes],
    )
    normalized_df = normalized_records(spark, str(tmp_path)).select(
        "os", "reject_reason"
    )
    assert collect_sorted_rows(normalized_df) == [
        (None, None),
        (2**31 - 1, None),
        (2**31, "os_range"),
    ]
