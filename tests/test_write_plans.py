"""Test the shuffle and write behavior of jobs on large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import sha1, size, spark_partition_id

from tagtable import sizing
from tagtable.jobs.loader import load_feed, replay_mutations
from tagtable.jobs.writes import insert_rows
from tagtable.operators.feeds import build_mutation_log
from tagtable.operators.history import compute_membership_deltas
from tagtable.operators.lookup import bulk_lookup
from tagtable.operators.tag_changes import compute_net_changes
from tagtable.plans import changes, feeds, keyed_tables
from tagtable.scratch import materialize
from tagtable.session import session_settings
from tagtable.sources.dataset import Dataset
from tagtable.store import KeyedTable
from tests.helpers import (
    DEVICES_SCHEMA,
    MIXED_FEED_SCHEMA,
    frame,
    get_physical_plan,
    write_rows,
)
from tests.test_hot_keys import get_max_partition_share

RECORDS = [(number, "append", f"dev{number}", "a,b", 2) for number in range(3990, 4010)]


def find_exchanges(plan):
    return re.findall(r"Exchange (.*)", plan)


def test_insert_of_unknown_size_preserves_buckets_without_shuffling_the_table(
    spark, large_table, write_plans
):
    buckets = large_table.version().buckets
    insert_df = spark.createDataFrame([("new1", ["a"], 1)], DEVICES_SCHEMA)
    assert (
        sizing.get_input_bytes(insert_df) is None
        and buckets > 4 * spark.sparkContext.defaultParallelism
    )
    assert sizing.task_count(large_table.read(), insert_df) == sizing.task_count(
        large_table.read()
    )
    assert insert_rows(large_table, insert_df).buckets == buckets
    assert not find_exchanges(
        write_plans[-1][: write_plans[-1].index("Bucketed: true")]
    )
    assert large_table.read().count() == 4001


@pytest.mark.parametrize("mode", ["upsert", "append"])
def test_load_shuffles_the_feed_once_after_partial_aggregation(
    large_table, tmp_path, write_plans, mode
):
    load_feed(
        large_table,
        write_rows(tmp_path / "feed.parquet", MIXED_FEED_SCHEMA, RECORDS),
        mode=mode,
        order_by="seq",
    )
    assert (
        len(find_exchanges(write_plans[-1])) == 1
        and "partial_" in write_plans[-1].partition("Exchange")[2]
    )
    assert large_table.read().count() == 4010
    assert len(large_table.read().inputFiles()) == large_table.version().buckets


def test_mixed_feed_without_hot_keys_is_shuffled_once(spark, large_table, write_plans):
    replay_mutations(large_table, frame(spark, MIXED_FEED_SCHEMA, RECORDS))
    assert len(find_exchanges(write_plans[-1])) == 1


def test_patches_are_compacted_when_they_exceed_half_the_table_size(
    large_table, tmp_path
):
    load_feed(
        large_table,
        write_rows(tmp_path / "small.parquet", MIXED_FEED_SCHEMA, RECORDS),
        as_patch=True,
    )
    assert len(large_table.version().patches) == 1
    large_table.read().select("did", sha1("did").alias("tags"), "os").write.parquet(
        str(tmp_path / "full")
    )
    load_feed(large_table, str(tmp_path / "full"), mode="append", as_patch=True)
    assert not large_table.version().patches
    assert large_table.read().agg(F.sum(size("tag"))).first()[0] == 2 * 3990 + 3 * 20


def test_bulk_lookup_without_hot_keys_does_not_shuffle_after_the_join(
    spark, large_table
):
    requests = frame(
        spark,
        "list_name string, did string",
        [("l", f"dev{i % 50}") for i in range(100)],
    )
    results = bulk_lookup(large_table.read(), requests)
    assert len(find_exchanges(get_physical_plan(results))) == 1 and not find_exchanges(
        get_physical_plan(results).partition("Join")[0]
    )
    assert results.where("found").count() == 100


def test_partition_slice_scans_the_log_once_with_key_filter_pushdown(
    spark, awkward_dir, at_scale
):
    plan = get_physical_plan(keyed_tables.partition_slice(spark, awkward_dir))
    assert plan.count("FileScan") == 1
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        pushed_filters = get_physical_plan(
            keyed_tables.partition_slice(spark, awkward_dir)
        ).partition("PushedFilters")[2]
    assert (
        "GreaterThanOrEqual(id," in pushed_filters
        and "LessThanOrEqual(id," in pushed_filters
    )


@pytest.mark.parametrize(
    "query", [changes.daily_audience_size, changes.lookup_as_of_request]
)
def test_histories_are_partitioned_by_device_and_tag(spark, awkward_dir, query):
    assert re.search(
        r"hashpartitioning\(did#\d+, tag#\d+, \d+\)",
        get_physical_plan(query(spark, awkward_dir)),
    )


def test_provider_contribution_never_partitions_by_device_alone(
    spark, awkward_dir, at_scale
):
    shuffles = find_exchanges(
        get_physical_plan(feeds.provider_contribution(spark, awkward_dir))
    )
    (device_shuffle,) = (shuffle for shuffle in shuffles if "did#" in shuffle)
    assert re.match(r"hashpartitioning\(did#\d+, tag#\d+, \d+\)", device_shuffle)


def test_hot_device_history_is_spread_across_partitions(spark):
    steps = spark.range(20).selectExpr(
        "'hot' || id * 0 AS did",
        "id AS step",
        "false AS replaces",
        "transform(sequence(1, 400), n -> string(n)) AS add_tags",
        "array('gone') AS remove_tags",
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert (
            get_max_partition_share(
                compute_membership_deltas(frame(spark, DEVICES_SCHEMA, []), steps)
            )
            < 0.2
        )


def assert_rows_per_task_bounded(spark, job, columns, memory):
    """Assert that 4x the input less than doubles the maximum rows per task, and task count does not affect results."""
    small_df, large_df = (
        materialize(spark.range(n, numPartitions=1).selectExpr(*columns))
        for n in (600, 2400)
    )
    with session_settings(
        spark,
        {"spark.tagtable.memoryPerTask": memory, "spark.sql.shuffle.partitions": 2},
    ):
        small_result, large_result = (
            job(df).select(spark_partition_id(), "*").collect()
            for df in (small_df, large_df)
        )
    assert max(Counter(row[0] for row in large_result).values()) < 2 * max(
        Counter(row[0] for row in small_result).values()
    )
    assert sorted(row[1:] for row in large_result) == sorted(job(large_df).collect())


@pytest.mark.parametrize(
    "did",
    ["md5(string(id))", "if(id % 3 = 0, 'hot', md5(string(id)))"],
    ids=["even", "hot"],
)
def test_larger_feed_is_aggregated_in_more_tasks(spark, did):
    columns = [
        "id AS seq",
        "'append' AS op",
        f"{did} AS did",
        "'a,b' AS tags",
        "1L AS os",
    ]
    with session_settings(
        spark, {sizing.SMALL_INPUT_BYTES: -1, sizing.ROWS_PER_BLOCK: 10}
    ):
        assert_rows_per_task_bounded(
            spark,
            lambda feed: compute_net_changes(build_mutation_log(feed)),
            columns,
            memory=450_000,
        )


def test_longer_histories_are_sorted_in_more_tasks(spark):
    columns = [
        "md5(string(id)) AS did",
        "1L AS step",
        "false AS replaces",
        "array('a', 'b') AS add_tags",
    ]
    columns.append("array('c') AS remove_tags")
    devices = frame(spark, DEVICES_SCHEMA, [("stored", ["a"], 1)])
    assert_rows_per_task_bounded(
        spark,
        lambda steps: compute_membership_deltas(devices, steps),
        columns,
        memory=130_000,
    )


@pytest.mark.parametrize(
    ("query", "source"),
    [
        (keyed_tables.apply_as_one_batch, "student_changes"),
        (keyed_tables.copy_legacy_by_position, "legacy_tags"),
    ],
)
def test_every_input_row_is_written_or_rejected(
    spark, awkward_dir, monkeypatch, query, source
):
    tables_read = []
    monkeypatch.setattr(KeyedTable, "read", lambda table: tables_read.append(table))
    query(spark, awkward_dir)
    counts = tables_read[-1].version().commit.details
    assert counts["records"] == Dataset(spark, awkward_dir)[source].count()
    assert counts["rejected"] == tables_read[-1].read_rejected().count() > 0
