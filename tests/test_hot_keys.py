"""Skew-handling operators match plain joins and window functions, and distribute hot keys across partitions."""

import itertools
import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, concat, last, lit, row_number, spark_partition_id

from tagtable import scratch, sizing
from tagtable.operators import pairs, skew
from tagtable.operators.components import find_component_roots
from tagtable.operators.ordering import OrderedGroups
from tagtable.session import session_settings
from tests.compare import sort_rows, collect_sorted_rows
from tests.helpers import frame, get_physical_plan


@pytest.fixture
def skewed(spark):
    """A third of the rows have one hot key and a third a null key. Values are mostly null, so forward fills span blocks."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", None, f"k{rng.randrange(300)}"]),
            position,
            position if rng.random() < 0.05 else None,
        )
        for position in rng.sample(range(-(10**12), 10**12), 1800)
    ]
    return frame(spark, "key string, place bigint, value bigint", rows)


def get_max_partition_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, at_scale, how):
    dimension_df = frame(
        spark,
        "key string, label int",
        [("hot", 1), ("k1", 2), ("unused", 3), (None, 4)],
    )
    joined_df = skew.join_dimension(skewed, dimension_df, ["key"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(dimension_df, "key", how)
    )


def test_hot_keys_are_distributed_across_partitions(spark, skewed, at_scale):
    dimension_df = frame(spark, "key string, label int", [("hot", 1)])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert get_max_partition_share(skewed.join(dimension_df, "key", "left")) > 0.3
        assert (
            get_max_partition_share(
                skew.join_dimension(skewed, dimension_df, ["key"], "left")
            )
            < 0.2
        )
        numbered_df = (
            OrderedGroups.of_any_size(skewed, ["key"], ["place"]).numbered("n").rows
        )
        assert get_max_partition_share(numbered_df.where(col("n") > 0)) < 0.2


def test_duplicate_rows_are_distributed_across_partitions(spark, at_scale):
    duplicates_df = spark.range(600, numPartitions=60).select(
        concat(lit("hot"), col("id") * 0).alias("key")
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        joined_df = skew.join_dimension(
            duplicates_df, frame(spark, "key string, label int", [("hot0", 1)]), ["key"]
        )
        assert joined_df.count() == 600 and get_max_partition_share(joined_df) < 0.3


def test_dimension_is_broadcast_only_within_input_size_limit(spark, skewed):
    dimension_df = scratch.materialize(
        spark.range(1000).select(col("id").cast("string").alias("key"))
    )
    for limit, expected in (
        (sizing.get_input_bytes(dimension_df), True),
        (sizing.get_input_bytes(dimension_df) - 1, False),
    ):
        with session_settings(
            spark,
            {
                sizing.SMALL_INPUT_BYTES: limit,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            },
        ):
            assert (
                "Broadcast"
                in get_physical_plan(skew.join_dimension(skewed, dimension_df, ["key"]))
            ) == expected
    assert not sizing.is_small(spark.createDataFrame([(1,)], "size_unknown int"))


@pytest.mark.parametrize("max_landmarks", [30, skew.MAX_LANDMARKS])
def test_block_scans_match_window_functions(
    skewed, at_scale, monkeypatch, max_landmarks
):
    monkeypatch.setattr(skew, "MAX_LANDMARKS", max_landmarks)
    groups = OrderedGroups.of_any_size(skewed, ["key"], ["place"])
    assert groups.is_split
    assert (
        groups.frame.select("key", "_block").dropna(subset="_block").distinct().count()
        <= max_landmarks + 2
    )
    value = col("value")
    scanned = (
        groups.numbered("n")
        .latest("last", value)
        .latest("before", value, inclusive=False)
    )

    window = Window.partitionBy("key").orderBy("place")
    expected_df = skewed.select(
        "*",
        row_number().over(window),
        last(value, ignorenulls=True).over(window),
        last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    assert collect_sorted_rows(scanned.rows) == collect_sorted_rows(expected_df)


def test_chunked_pairing_generates_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(pairs, "CHUNK_SIZE", 2)
    groups = {"large": range(0, 50, 2), "small": range(1, 12, 2), "single": [99]}
    members_df = frame(
        spark,
        "group string, member int",
        [(name, member) for name in groups for member in groups[name]],
    )
    chunks_df = pairs.chunk_members(members_df)
    within_group_pairs = [
        pair for group in groups.values() for pair in itertools.combinations(group, 2)
    ]
    assert collect_sorted_rows(pairs.pairs_within(chunks_df)) == sort_rows(
        within_group_pairs
    )

    group_pairs_df = frame(
        spark, "first string, second string, note string", [("small", "large", "kept")]
    )
    cross_group_pairs = [
        (*sorted(pair), "kept")
        for pair in itertools.product(groups["small"], groups["large"])
    ]
    assert collect_sorted_rows(
        pairs.generate_cross_group_pairs(chunks_df, group_pairs_df)
    ) == sort_rows(cross_group_pairs)


def test_connected_components_resolve_long_chains(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [*itertools.pairwise(chain), (102, 101), (101, 102), (103, 102), (200, 200)]
    expected = [(node, 0) for node in range(1, 60)] + [(102, 101), (103, 101)]
    assert (
        collect_sorted_rows(find_component_roots(frame(spark, "a int, b int", edges)))
        == expected
    )


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in path
        for path in scratch.materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.get_checkpoint_dir(configured_session) == "hdfs:///shared"
