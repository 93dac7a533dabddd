"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random

import pytest

from tagtable.llm import hot_values, jaccard, parcels, shingles
from tagtable.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    texts,
    with_conflicting_columns,
)


def shingle_set(text, n):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold_pct):
    pairs = itertools.combinations(sorted(sets), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]


def components(docs, threshold_pct, shingle_words):
    sets = {doc_id: shingle_set(text, shingle_words) for doc_id, text in docs.items()}
    labels = {doc_id: doc_id for doc_id in sets}
    for pair in brute_force_similar_pairs(sets, threshold_pct):
        min_label, max_label = sorted(labels[doc_id] for doc_id in pair)
        if min_label != max_label:
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return sorted((doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in docs)


def generate_near_duplicate_corpus(seed):
    """Generate near-duplicates with and without their original, chained edits, shared boilerplate and tiny vocabularies."""
    rng = random.Random(seed)
    original = generate_text(rng, 90)
    omitted_original = generate_text(rng, 70)
    footer = generate_text(rng, 25)
    edit_chain = [generate_text(rng, 60)]
    while len(edit_chain) < 25:
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    doc_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One  Two",
        "one two",
        "É",
        "é",
        *[original] * 30,
        *edit_chain,
    ]
    doc_texts += [
        replace_random_words(rng, base, rng.randint(1, 4))
        for base in (original, omitted_original)
        for _ in range(30)
    ]
    doc_texts += [
        f"{generate_text(rng, rng.randint(1, 12))}\n{footer}" for _ in range(40)
    ]
    doc_texts += [" ".join(rng.choices("ab", k=rng.randint(4, 60))) for _ in range(60)]
    return dict(
        zip(rng.sample(range(-500, 10**12), len(doc_texts)), doc_texts, strict=True)
    )


def test_components_match_brute_force(spark):
    docs = generate_near_duplicate_corpus(1)
    long_text = generate_text(random.Random(0), 40_000)
    docs |= {
        -1000: long_text,
        -1001: replace_random_words(random.Random(0), long_text, 800),
    }
    assert collect_sorted_rows(
        find_near_duplicate_groups(texts(spark, docs.items()))
    ) == components(docs, 75, 5)


def test_components_match_brute_force_with_hot_shingles_and_sliced_lists(
    spark, monkeypatch
):
    monkeypatch.setattr(shingles, "HOT_DOCUMENTS", 10)
    monkeypatch.setattr(hot_values, "MAX_HOT", 60)
    monkeypatch.setattr(jaccard, "SLICE_SETS", 4)
    docs = generate_near_duplicate_corpus(2)
    assert collect_sorted_rows(
        find_near_duplicate_groups(texts(spark, docs.items()), 0.85, 3)
    ) == components(docs, 85, 3)


@pytest.mark.parametrize("passes", [1, 3])
def test_segments_are_independent_of_pass_count_and_shuffle_routing(
    spark, monkeypatch, steps, passes
):
    docs_df = texts(spark, generate_near_duplicate_corpus(5).items())
    expected = JaccardJoin.of(docs_df, 0.75, 5).segmented.sort("doc_id").collect()
    monkeypatch.setattr(parcels, "MAX_DIRECT_BUCKETS", 1)
    checkpoints_before = steps()

    assert (
        JaccardJoin.of(docs_df, 0.75, 5, passes).segmented.sort("doc_id").collect()
        == expected
        != []
    )
    # Only the checkpoints for documents, shingle sets and segments remain on disk.
    assert len(steps() - checkpoints_before) == 3


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, at_scale):
    docs = generate_near_duplicate_corpus(3)
    sets = {doc_id: shingle_set(text, 5) for doc_id, text in docs.items()}
    min_id_by_set = {
        doc_shingles: doc_id
        for doc_id, doc_shingles in sorted(sets.items(), reverse=True)
        if doc_shingles
    }

    pairs_df, members_df = find_similar_pairs(texts(spark, docs.items()))

    expected = brute_force_similar_pairs(
        {doc_id: doc_shingles for doc_shingles, doc_id in min_id_by_set.items()}, 75
    )
    assert collect_sorted_rows(pairs_df.drop("jaccard")) == [
        (a, b, len(sets[a] & sets[b])) for a, b in expected
    ]
    assert collect_sorted_rows(members_df) == sorted(
        (doc_id, len(doc_shingles), min_id_by_set.get(doc_shingles, doc_id))
        for doc_id, doc_shingles in sets.items()
    )


@pytest.mark.parametrize("has_original", [True, False])
def test_large_near_duplicate_group_avoids_all_pairs_comparison(
    spark, monkeypatch, has_original
):
    rng = random.Random(4)
    pair_counts = []
    verify = JaccardJoin._verified
    original = generate_text(rng, 150)

    def count_and_verify(join, pairs_df):
        pair_counts.append(pairs_df.count())
        return verify(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    near_duplicates = [replace_random_words(rng, original, 2) for _ in range(1000)]
    # Excerpts contain the most frequent shingles but match none of the near-duplicates, so they make poor hubs.
    extra_texts = (
        [original]
        if has_original
        else [" ".join(original.split()[n : n + 8]) for n in range(0, 142, 2)]
    )
    groups_df = find_near_duplicate_groups(
        texts(spark, enumerate(near_duplicates + extra_texts))
    )
    assert collect_sorted_rows(
        groups_df.where("doc_id < 1000").select("component_id").distinct()
    ) == [(0,)]
    assert sum(pair_counts) < (3000 if has_original else 20_000)


def test_deduplicates_at_exact_threshold_with_edge_case_ids_and_columns(spark):
    rows = [
        (1, "a b c"),
        (2, "a b c d"),
        (3, "a b c e f"),
        (4, "q"),
        (4, "q"),
        (None, "a b c"),
        (5, None),
        (6, None),
    ]
    docs_df = with_conflicting_columns(texts(spark, rows), "digest", "component_id")
    deduplicated_df = drop_near_duplicates(docs_df, shingle_words=1)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == [
        (None,),
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]


def test_empty_corpus_and_invalid_parameters(spark):
    assert find_near_duplicate_groups(texts(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(texts(spark, []), threshold=0)
    with pytest.raises(ValueError, match="pass"):
        find_near_duplicate_groups(texts(spark, []), passes=0)
