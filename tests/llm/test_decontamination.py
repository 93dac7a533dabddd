"""Test spaced-seed overlap detection against a brute-force search of all alignments."""

import itertools
import random
import re

import pytest

from tagtable.llm import decontamination
from tagtable.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tests.compare import collect_sorted_rows
from tests.helpers import frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    texts,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_WORDS = [f"w{n}" for n in range(13)]


def has_overlap(doc_text, item_text):
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (text or "").lower()) for text in (doc_text, item_text)
    )
    min_matches = max(8, min(11, len(item_words)))
    for shift in range(-len(item_words), len(doc_words)):
        matches = [
            0 <= shift + i < len(doc_words) and doc_words[shift + i] == word
            for i, word in enumerate(item_words)
        ]
        if sum(matches) >= min_matches and any(
            sum(matches[start : start + 13]) >= min_matches
            for start in range(len(matches))
        ):
            return True
    return False


@pytest.mark.parametrize("filter_cells", [2**21, 1])
def test_matches_brute_force_regardless_of_filter_saturation(
    spark, monkeypatch, filter_cells
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(1)
    items = [
        generate_text(rng, length) for length in (7, 8, 10, 11, 12, 13, 20, 40)
    ] + [" ".join(rng.choices("ab", k=14))]
    docs = [
        f"{generate_text(rng, n % 5)} {replace_random_words(rng, item, n)} {generate_text(rng, n % 3)}"
        for item in items
        for n in range(7)
    ]
    docs += [
        *EDGE_CASE_TEXTS,
        items[-2][:90],
        items[-2][-70:],
        *(" ".join(rng.choices("ab", k=20)) for _ in range(30)),
    ]
    items += [None, "", items[3]]

    overlaps_df = find_overlaps(
        texts(spark, enumerate(docs)), frame(spark, ITEMS_SCHEMA, enumerate(items))
    )

    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(docs)
        for item_id, item in enumerate(items)
        if has_overlap(text, item)
    ]
    assert (
        collect_sorted_rows(overlaps_df.select("doc_id", "item_id").distinct())
        == expected
    )
    assert 20 < len({doc_id for doc_id, _ in expected}) < len(docs) - 20


def test_matches_two_substitutions_but_not_three_with_hot_seeds(spark, at_scale):
    substitutions = [
        *itertools.combinations(range(13), 2),
        *itertools.combinations(range(13), 3),
    ]
    docs = [
        " ".join(
            "x" if n in positions else word for n, word in enumerate(QUESTION_WORDS)
        )
        for positions in substitutions
    ]
    report_df = contamination_report(
        texts(spark, enumerate(docs)),
        frame(spark, ITEMS_SCHEMA, [(1, " ".join(QUESTION_WORDS))]),
    )
    assert [row.contaminated for row in sorted(report_df.collect())] == [
        len(positions) == 2 for positions in substitutions
    ]


def test_locates_reformatted_passage_at_end_of_long_text(spark):
    text = f"{generate_text(random.Random(2), 50_000)} «{'”,\n'.join(QUESTION_WORDS).upper()}»"
    overlaps_df = find_overlaps(
        texts(spark, [(7, text)]),
        frame(spark, ITEMS_SCHEMA, [(3, "Now answer: " + " ".join(QUESTION_WORDS))]),
    )
    assert collect_sorted_rows(overlaps_df) == [(7, 3, 50_000, 50_013, 2)]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    leaked_text = " ".join(QUESTION_WORDS)
    docs_df = with_conflicting_columns(
        texts(
            spark,
            [
                (1, leaked_text),
                (1, leaked_text),
                (None, leaked_text),
                (2, None),
                (3, "ok"),
                (3, "ok"),
            ],
        )
    )
    benchmark_df = with_conflicting_columns(
        frame(
            spark,
            ITEMS_SCHEMA,
            [(None, leaked_text), (5, leaked_text), (5, leaked_text)],
        ),
        "doc_id",
    )
    contaminated, clean = (True, 2, 13), (False, 0, 0)
    expected = [
        (None, *contaminated),
        (1, *contaminated),
        (1, *contaminated),
        (2, *clean),
        (3, *clean),
        (3, *clean),
    ]
    assert collect_sorted_rows(contamination_report(docs_df, benchmark_df)) == expected
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df.select("doc_id")
    ) == [(2,), (3,), (3,)]


def test_empty_tables(spark):
    assert collect_sorted_rows(
        drop_contaminated(texts(spark, [(1, "a")]), frame(spark, ITEMS_SCHEMA, []))
    ) == [(1, "a")]
    assert (
        contamination_report(
            texts(spark, []),
            frame(spark, ITEMS_SCHEMA, [(1, " ".join(QUESTION_WORDS))]),
        ).collect()
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        OverlapRule(masks=("1111011",))
