"""Tests for sharding against a sequential best-fit decreasing reference implementation."""

import math
import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from tagtable.llm import shard_plan
from tagtable.llm.sharding import (
    measure_documents,
    shard_by_capacity,
    shard_evenly,
    write_shards,
)
from tests.compare import sort_rows, collect_sorted_rows
from tests.helpers import frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    texts,
    with_conflicting_columns,
)

SIZES = st.lists(st.integers(1, 12) | st.integers(1, 130), max_size=80)


def assign_shards_sequentially(sizes, capacity):
    shards = []
    for size in sorted(sizes, reverse=True):
        best_fit = max(
            (shard for shard in shards if sum(shard) + size <= capacity),
            key=sum,
            default=None,
        )
        if best_fit is None:
            shards.append([size])
        else:
            best_fit.append(size)
    return shards


@given(SIZES)
@settings(max_examples=300, deadline=None)
def test_histogram_packing_matches_sequential_packing(sizes):
    assert shard_plan.best_fit_decreasing(Counter(sizes), 100) == list(
        map(Counter, assign_shards_sequentially(sizes, 100))
    )


@given(SIZES, st.integers(1, 9))
@settings(max_examples=300, deadline=None)
def test_even_shard_imbalance_is_bounded_by_its_smallest_group(sizes, n_shards):
    plan = [
        list(shard.elements())
        for shard in shard_plan.even_shards(Counter(sizes), n_shards)
    ]
    assert len(plan) == n_shards and sorted(
        size for shard in plan for size in shard
    ) == sorted(sizes)
    assert all(
        sum(shard) - min(shard) <= min(map(sum, plan)) for shard in plan if shard
    )


def test_free_space_tree_stays_balanced_on_sorted_input():
    tree = shard_plan.FreeSpaceTree()
    for free_space in range(4000):
        tree.add((free_space, 0))
    assert [tree.pop_tightest(500)[0] for _ in range(3000)] == list(range(500, 3500))
    assert (
        tree.root.height <= 1.45 * math.log2(1000) and tree.pop_tightest(4000) is None
    )


def test_shard_by_capacity_matches_best_fit_decreasing(spark, at_scale):
    rng = random.Random(1)
    rows = [
        (rng.randrange(300), rng.choice([50, rng.randint(1, 400)])) for _ in range(500)
    ]
    rows += [(None, 700), (None, 600), (0, None)]
    group_sizes = Counter()
    for group, size in rows:
        group_sizes[group] += size or 0
    sharded_rows = shard_by_capacity(
        frame(spark, "group int, size int", rows), 1000
    ).collect()
    shard_sizes = Counter()
    for row in sharded_rows:
        shard_sizes[row.shard] += row.size or 0
    assert shard_sizes == dict(
        enumerate(map(sum, assign_shards_sequentially(group_sizes.values(), 1000)))
    )
    assert len({(row.group, row.shard) for row in sharded_rows}) == len(group_sizes)


def test_even_shards_round_trip_with_skew_and_edge_cases(spark, tmp_path):
    rng = random.Random(2)
    hot_text = generate_text(rng, 60)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *[hot_text] * 300,
                *(generate_text(rng, rng.randint(1, 90)) for _ in range(600)),
            ]
        )
    ]
    rows += [*rows[-5:], (None, "no id")]
    sharded_df = shard_evenly(
        measure_documents(
            with_conflicting_columns(texts(spark, rows), "shard", "salt", "place")
        ),
        7,
    )

    shards = defaultdict(list)
    for row in sharded_df.collect():
        assert row.size == len((row.text or "").encode()) + 8 and row.salt == "extra"
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    assert sum(
        len({row.text for row in shard_rows}) for shard_rows in shards.values()
    ) == len({text for _, text in rows})
    assert {row.text for row in shards[0]} == {hot_text}
    shard_sizes = [sum(row.size for row in shards[shard]) for shard in range(1, 7)]
    assert max(shard_sizes) < 1.002 * min(shard_sizes)

    write_shards(
        sharded_df.select("doc_id", "text", "shard", "slot"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out")).select("doc_id", "text")
    ) == sort_rows(rows)


def test_empty_corpus(spark):
    assert shard_evenly(measure_documents(texts(spark, [])), 24).collect() == []
