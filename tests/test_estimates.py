"""Tests that estimates are exact on small edge-case data, where sketches are lossless, and close on large inputs."""

import bisect
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    format_string,
    lit,
    timestamp_seconds,
    when,
)

from tagtable.analytics import key_filter, sketches
from tagtable.plans import estimates, estimates_sql
from tests.compare import assert_matches_sql, connect, collect_sorted_rows
from tests.helpers import get_folder_size_bytes


def make_feed_df(range_df, did, **columns):
    defaults = {"op": lit("add"), "tags": lit("all"), "os": lit(0)}
    return range_df.withColumns({"did": did.cast("string"), **defaults, **columns})


@pytest.mark.parametrize(
    ("query", "exact"),
    [
        (estimates.approx_tag_reach, estimates_sql.EXACT_TAG_REACH),
        (estimates.approx_rolling_devices, estimates_sql.EXACT_ROLLING_DEVICES),
        (estimates.approx_list_overlap, estimates_sql.EXACT_LIST_OVERLAP),
    ],
    ids=["tag_reach", "rolling_devices", "list_overlap"],
)
def test_small_distinct_counts_are_exact(spark, awkward_dir, query, exact):
    assert_matches_sql(query(spark, awkward_dir), connect(awkward_dir), exact)


def test_large_tag_reach_is_within_tolerance_and_ignores_duplicates(spark):
    feed_df = make_feed_df(
        spark.range(120_000), col("id"), tags=concat(lit("all,third"), col("id") % 3)
    )
    reach = dict(collect_sorted_rows(sketches.approx_tag_reach(feed_df)))
    assert reach == pytest.approx(
        {"all": 120_000, "third0": 40_000, "third1": 40_000, "third2": 40_000}, rel=0.05
    )
    assert (
        dict(
            collect_sorted_rows(
                sketches.approx_tag_reach(feed_df.union(feed_df).repartition(5))
            )
        )
        == reach
    )


def test_daily_sketches_have_bounded_size_and_support_appends(spark, tmp_path):
    def make_daily_feed(day, start_id, count):
        return make_feed_df(
            spark.range(start_id, start_id + count),
            col("id"),
            seen_at=timestamp_seconds(lit(day * 86_400)),
        )

    sketches.write_daily_sketches(
        make_daily_feed(0, 0, 200_000).union(make_daily_feed(6, 100_000, 200_000)),
        str(tmp_path),
    )
    sketches.write_daily_sketches(
        make_daily_feed(6, 100_000, 200_000).union(make_daily_feed(7, 0, 10)),
        str(tmp_path),
    )
    expected = {0: (200_000, 200_000), 6: (200_000, 300_000), 7: (10, 200_010)}
    actual = {
        day: counts
        for day, *counts in collect_sorted_rows(
            sketches.rolling_devices(spark, str(tmp_path))
        )
    }
    assert actual == {
        date(1970, 1, 1) + timedelta(day): pytest.approx(expected[day], rel=0.05)
        for day in expected
    }
    assert get_folder_size_bytes(tmp_path) < 4 * 140_000


def test_large_list_overlap_is_within_tolerance(spark):
    def make_id_list_df(name, start, end):
        line = format_string("id%06d", "id").alias("line")
        return spark.range(start, end).select(lit(name).alias("list_name"), line)

    lines_df = make_id_list_df("a", 0, 90_000).union(
        make_id_list_df("b", 60_000, 150_000)
    )
    ((_, _, union_size, intersection_size),) = collect_sorted_rows(
        sketches.approx_list_overlap(lines_df)
    )
    assert (
        abs(union_size - 150_000) < 0.05 * 150_000
        and abs(intersection_size - 30_000) < 0.03 * 150_000
    )


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    frequent_key = (
        when(bucket < 330, "a-hot")
        .when(bucket < 335, "edge")
        .when(bucket < 338, "warm")
    )
    did = frequent_key.otherwise(col("id").cast("string"))
    actual = dict(
        collect_sorted_rows(
            sketches.approx_hot_keys(make_feed_df(spark.range(0, 400_000, 1, 4), did))
        )
    )
    assert actual == pytest.approx({"A-HOT": 132_000, "edge": 2_000}, abs=400)


def test_hot_keys_on_edge_case_rows(spark, awkward_dir):
    exact_counts = dict(
        connect(awkward_dir).sql(estimates_sql.EXACT_KEY_RECORDS).fetchall()
    )
    actual = dict(collect_sorted_rows(estimates.approx_hot_keys(spark, awkward_dir)))
    total = sum(exact_counts.values())
    assert {
        did for did, count in exact_counts.items() if count >= 0.005 * total
    } <= set(actual)
    assert all(
        count == exact_counts[did] >= 0.004 * total for did, count in actual.items()
    )


def test_latency_percentiles_are_within_rank_error_bound(spark, awkward_dir):
    latencies = {
        (host, day): ms
        for host, day, ms in connect(awkward_dir)
        .sql(estimates_sql.SORTED_LATENCIES)
        .fetchall()
    }
    actual = collect_sorted_rows(
        estimates.approx_latency_percentiles(spark, awkward_dir)
    )
    assert {(host, day): count for host, day, count, *_ in actual} == {
        key: len(ms) for key, ms in latencies.items()
    }
    for host, day, count, *values in actual:
        for quantile, value in zip((0.5, 0.95, 0.99), values, strict=True):
            ranks = range(
                bisect.bisect_left(latencies[host, day], value) + 1,
                bisect.bisect(latencies[host, day], value) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_key_filter_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, tmp_path
):
    def make_keys_df(count):
        return spark.range(count).select(col("id").cast("string").alias("did"))

    key_filter.write_key_filter(make_keys_df(100_000), str(tmp_path / "filter"))
    probed_df = key_filter.probe_key_filter(
        make_keys_df(200_000), str(tmp_path / "filter")
    )
    positive_counts = dict(
        collect_sorted_rows(
            probed_df.groupBy(col("did").cast("int") < 100_000).agg(
                count_if("maybe_stored")
            )
        )
    )
    assert positive_counts[True] == 100_000 and positive_counts[False] < 400
    assert get_folder_size_bytes(tmp_path / "filter") < 3 * 100_000


def test_key_filter_on_edge_case_rows(spark, awkward_dir):
    is_stored = dict(
        connect(awkward_dir).sql(estimates_sql.EXACT_KEY_PRESENCE).fetchall()
    )
    probe_results = collect_sorted_rows(estimates.approx_key_filter(spark, awkward_dir))
    assert [did for did, _ in probe_results] == sorted(is_stored)
    assert all(maybe_stored for did, maybe_stored in probe_results if is_stored[did])
    assert (
        sum(maybe_stored for did, maybe_stored in probe_results if not is_stored[did])
        <= 3
    )
