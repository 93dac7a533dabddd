"""Tests for audience queries that have no reference SQL, checked against brute force."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tagtable.analytics import similarity
from tagtable.analytics.audiences import frequent_tag_sets
from tagtable.analytics.similarity import find_similar_device_pairs
from tagtable.functions.tags import has_tag
from tagtable.operators import cooccurrence
from tests.compare import sort_rows, collect_sorted_rows
from tests.helpers import DEVICES_SCHEMA, frame


def make_devices_df(spark, device_tags):
    return frame(
        spark,
        DEVICES_SCHEMA,
        [(did, sorted(tags) or None, 0) for did, tags in device_tags.items()],
    )


def brute_force_frequent_itemsets(device_tags, min_support):
    def extend_itemset(prefix, transactions):
        counts = Counter(
            tag
            for tags in transactions
            for tag in tags
            if not prefix or tag > prefix[-1]
        )
        for tag, count in counts.items():
            if count >= min_support:
                yield [*prefix, tag], len(prefix) + 1, count
                yield from extend_itemset(
                    [*prefix, tag], [tags for tags in transactions if tag in tags]
                )

    return sort_rows(extend_itemset([], list(device_tags.values())))


def brute_force_similar_pairs(device_tags):
    eligible_devices = sorted(
        (did, tags) for did, tags in device_tags.items() if len(tags) >= 10
    )
    scored_pairs = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(eligible_devices, 2)
    )
    return {pair for pair in scored_pairs if pair[2] >= 0.8}


def assert_high_pair_recall(actual, expected):
    false_negatives = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(false_negatives) <= 0.01 * len(expected) and all(
        jaccard < 1 for _, _, jaccard in false_negatives
    )


def test_frequent_tag_sets_with_relative_support_and_hot_tags(spark, at_scale):
    rng = random.Random(3)
    device_tags = {
        f"d{i}": {"hot", *rng.sample(["", "a", "b", "c", "é", "😀"], 3)}
        for i in range(101)
    }
    result_df = frequent_tag_sets(
        make_devices_df(spark, {**device_tags, "untagged": set()}), 2, Fraction(1, 10)
    )
    assert collect_sorted_rows(result_df) == brute_force_frequent_itemsets(
        device_tags, 11
    )


def test_tag_pairs_across_tiles_and_masked_devices(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "TILE_SIDE", 3)
    rng = random.Random(4)
    device_tags = {
        f"d{i}": rng.sample("abcdefghijklmnop", rng.randint(0, 14)) for i in range(25)
    }
    tag_counts = Counter(itertools.chain(*device_tags.values()))
    pair_counts = Counter(
        pair
        for tags in device_tags.values()
        for pair in itertools.combinations(sorted(tags), 2)
    )
    for min_support in (1, 6):
        expected = [
            (a, b, count, tag_counts[a], tag_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= min_support
        ]
        assert collect_sorted_rows(
            cooccurrence.count_tag_pairs(
                make_devices_df(spark, device_tags), min_support
            )
        ) == sort_rows(expected)


def test_similar_devices_with_duplicates_borderline_pairs_and_common_tags(
    spark, at_scale
):
    device_tags = {f"copy{i}": {f"c{j}" for j in range(10 + i % 2)} for i in range(30)}
    for i in range(60):
        group_tags = [f"o{i}.{j}" for j in range(15)]
        device_tags |= {
            f"left{i}": set(group_tags[:13]),
            f"right{i}": set(group_tags[1:]),
            f"small{i}": set(group_tags[:9]),
        }
        device_tags[f"core{i}"] = {*"abcdefgh", f"x{i}", f"y{i}"}
    assert_high_pair_recall(
        collect_sorted_rows(
            find_similar_device_pairs(make_devices_df(spark, device_tags))
        ),
        brute_force_similar_pairs(device_tags),
    )


def test_near_duplicate_candidate_pairs_are_generated_once(spark, monkeypatch):
    candidate_counts = []
    pairs_within = similarity.pairs_within

    def pairs_within_spy(*args):
        candidate_counts.append(pairs_within(*args).count())
        return pairs_within(*args)

    monkeypatch.setattr(similarity, "pairs_within", pairs_within_spy)
    device_tags = {
        f"d{i}": {f"own{i}", *(f"t{j}" for j in range(30))} for i in range(400)
    }
    assert (
        find_similar_device_pairs(make_devices_df(spark, device_tags)).count()
        == sum(candidate_counts)
        == math.comb(400, 2)
    )
