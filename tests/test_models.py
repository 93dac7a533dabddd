"""Evaluate models on held-out devices, recomputing every metric without Spark."""

import hashlib
import math
from collections import Counter, defaultdict

import pytest
from pyspark.ml.feature import HashingTF

from tagtable.analytics.classifiers import lookalike_audience, predict_os
from tagtable.analytics.segments import assign_device_segments
from tagtable.analytics.suggestions import suggest_tags
from tagtable.plans import models
from tagtable.sources.dataset import Dataset
from tests.helpers import DEVICES_SCHEMA, frame, read_device_tag_sets


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def get_expected_split(did, is_labelled):
    return (
        "unlabelled" if not is_labelled else "test" if md5(did)[0] in "012" else "train"
    )


def assert_functional_dependency(inputs, outputs):
    seen = {}
    assert all(
        seen.setdefault(key, output) == output
        for key, output in zip(inputs, outputs, strict=True)
    )


def scatter(sets):
    vector_sum = Counter()
    for tags in sets:
        vector_sum.update(dict.fromkeys(tags, 1 / math.sqrt(len(tags))))
    return len(sets) - sum(weight**2 for weight in vector_sum.values()) / len(sets)


def test_os_prediction_beats_majority_class_baseline(spark, medium_dir):
    predictions = predict_os(Dataset(spark, medium_dir).devices())
    rows = predictions.rows.collect()
    ((majority_os, _),) = Counter(
        row.os for row in rows if row.fold == "train"
    ).most_common(1)
    test_rows = [row for row in rows if row.fold == "test"]
    assert predictions.quality == pytest.approx(
        sum(row.os == row.predicted_os for row in test_rows) / len(test_rows)
    )
    assert (
        predictions.quality
        > sum(row.os == majority_os for row in test_rows) / len(test_rows) + 0.15
    )


def test_every_tagged_device_gets_a_valid_os(spark, awkward_dir):
    sets = read_device_tag_sets(awkward_dir)
    rows = models.predict_missing_os(spark, awkward_dir).collect()
    assert sorted(row.did for row in rows) == sorted(sets)
    assert all(
        row.predicted_os in (0, 1, 2)
        and row.fold == get_expected_split(row.did, row.os in (0, 1, 2))
        for row in rows
    )
    assert_functional_dependency(
        [sets[row.did] for row in rows], [row.predicted_os for row in rows]
    )


def test_held_out_devices_are_excluded_from_training(spark):
    device_ids = [f"d{i}" for i in range(400)]
    rows = [
        (
            (did, ["only tested"], 2)
            if get_expected_split(did, True) == "test"
            else (did, ["usual"], 1)
        )
        for did in device_ids
    ]
    assert predict_os(frame(spark, DEVICES_SCHEMA, rows)).quality == 0


def test_lookalike_scores_rank_high_spenders_first(spark, medium_dir):
    predictions = lookalike_audience(Dataset(spark, medium_dir).devices())
    test_rows = predictions.rows.where("fold = 'test'").collect()
    pos_scores, neg_scores = (
        [row.score for row in test_rows if row.label is label]
        for label in (True, False)
    )
    auc = sum((a > b) + (a == b) / 2 for a in pos_scores for b in neg_scores) / (
        len(pos_scores) * len(neg_scores)
    )
    assert predictions.quality == pytest.approx(auc)
    assert auc > 0.85


def test_spend_tags_do_not_leak_into_lookalike_features(spark, awkward_dir, at_scale):
    sets = read_device_tag_sets(awkward_dir)
    rows = models.lookalike_audience(spark, awkward_dir).collect()
    assert sorted(row.did for row in rows) == sorted(sets)
    for row in rows:
        label = (
            True
            if "spend:high" in sets[row.did]
            else False if sets[row.did] & {"spend:low", "spend:mid"} else None
        )
        assert (row.label, row.fold) == (
            label,
            get_expected_split(row.did, label is not None),
        ) and 0 <= row.score <= 1

    spend_only_rows = [
        (f"d{i}", [" SPEND:HIGH", "spend:high"] if i % 2 else ["spend:low"], 0)
        for i in range(100)
    ]
    assert (
        lookalike_audience(frame(spark, DEVICES_SCHEMA, spend_only_rows)).quality == 0.5
    )


@pytest.mark.parametrize("dataset", ["awkward_dir", "medium_dir"])
def test_segmentation_reduces_within_cluster_variance(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    sets = read_device_tag_sets(data_dir)
    rows = models.device_segments(spark, data_dir).collect()
    assert sorted((row.did, row.n_tags) for row in rows) == sorted(
        (did, len(tags)) for did, tags in sets.items()
    )
    assert_functional_dependency(
        [sets[row.did] for row in rows], [row.segment for row in rows]
    )
    segments = defaultdict(list)
    for row in rows:
        segments[row.segment].append(sets[row.did])
    assert set(segments) <= set(range(16))
    assert sum(map(scatter, segments.values())) < 0.94 * scatter(sets.values())


def test_segmentation_is_unaffected_by_feature_hash_collisions(spark):
    """Two disjoint tag sets, 30,000 tags in total, would be identical if hashed into 16,384 dimensions."""
    tags_df = spark.range(80_000).selectExpr("array(string(id)) AS tag")
    hashed_rows = (
        HashingTF(inputCol="tag", outputCol="slot", numFeatures=2**14)
        .transform(tags_df)
        .collect()
    )
    tags_by_hash = defaultdict(list)
    for row in hashed_rows:
        tags_by_hash[row.slot.indices[0]] += row.tag
    colliding_sets = [
        sorted(tags[i] for tags in tags_by_hash.values() if len(tags) > 1)
        for i in (0, 1)
    ]
    assert len(colliding_sets[0]) > 15_000
    devices_df = frame(
        spark, DEVICES_SCHEMA, [(str(i), colliding_sets[i % 2], 0) for i in range(4)]
    )
    first, second, *duplicates = (
        row.segment
        for row in sorted(assign_device_segments(devices_df, iterations=1).collect())
    )
    assert first != second and duplicates == [first, second]


def check_suggestions(rows, sets):
    interests = {
        did: {tag for tag in tags if tag.startswith("int:")}
        for did, tags in sets.items()
    }
    held_out = {
        did: min(tags, key=lambda tag, did=did: md5(did + tag))
        for did, tags in interests.items()
        if len(tags) > 1 and get_expected_split(did, True) == "test"
    }
    observed = {
        did: tags - {held_out.get(did)} for did, tags in interests.items() if tags
    }
    vocabulary = set().union(*observed.values())
    assert sorted(row.did for row in rows) == sorted(observed)
    for row in rows:
        assert row.hidden_tag == held_out.get(row.did)
        assert set(row.suggested) <= vocabulary - observed[row.did]
        assert (
            len(row.suggested)
            == len(set(row.suggested))
            == min(5, len(vocabulary - observed[row.did]))
        )
    return sum(row.hidden_tag in row.suggested for row in rows) / max(len(held_out), 1)


def test_suggestions_recover_most_held_out_interests(spark, medium_dir):
    predictions = suggest_tags(Dataset(spark, medium_dir).devices())
    assert predictions.quality == pytest.approx(
        check_suggestions(predictions.rows.collect(), read_device_tag_sets(medium_dir))
    )
    assert predictions.quality > 0.55


def test_suggestions_fill_top_k_unless_candidates_are_exhausted(
    spark, awkward_dir, at_scale
):
    check_suggestions(
        models.suggest_tags(spark, awkward_dir).collect(),
        read_device_tag_sets(awkward_dir),
    )
