"""Test cross-parsing against substring search, and language prediction on unseen texts."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from tagtable.llm.language_id import LanguageModel
from tagtable.llm.suffix_automaton import PADDING, SuffixAutomaton
from tests.compare import collect_sorted_rows
from tests.helpers import frame
from tests.llm.samples import SYLLABLES, generate_text, texts, with_conflicting_columns

LABELLED_SCHEMA = "text string, lang string"


def count_greedy_phrases(text, sample):
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


@given(
    st.text("abc", max_size=40),
    st.lists(st.text("abcd", max_size=30), min_size=1, max_size=4),
)
@settings(max_examples=400, deadline=None)
def test_automaton_phrase_counts_match_substring_search(sample, input_texts):
    blocks = np.array(
        [list(text.encode().ljust(30, bytes([PADDING]))) for text in input_texts],
        np.uint8,
    ).T
    phrase_counts = SuffixAutomaton.of(sample.encode()).count_phrases(blocks)
    assert phrase_counts.tolist() == [
        count_greedy_phrases(text, sample) for text in input_texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs_per_lang = {"south": 400, "north": 6, "east": 30}
    rows = [
        (generate_text(rng, 80, lang), lang)
        for lang, count in docs_per_lang.items()
        for _ in range(count)
    ]
    rows += [rows[0]] * 200 + [
        (generate_text(rng, 50), None),
        (None, "void"),
        ("123", "void"),
        ("q", "tiny"),
    ]
    return LanguageModel.fit(
        with_conflicting_columns(frame(spark, LABELLED_SCHEMA, rows)), sample_bytes=8000
    )


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    docs_df = texts(
        spark,
        enumerate(
            [
                None,
                "",
                *(generate_text(random.Random(9), 30, lang) for lang in SYLLABLES),
            ]
        ),
    )
    for name, original in (("learned", model), ("empty", LanguageModel({}))):
        original.save(spark, str(tmp_path / name))
        assert collect_sorted_rows(
            LanguageModel.load(spark, str(tmp_path / name)).predict(docs_df)
        ) == collect_sorted_rows(original.predict(docs_df))
    with pytest.raises(AnalysisException, match="already exists"):
        model.save(spark, str(tmp_path / "empty"))


def test_fit_caps_sample_size_and_skips_unusable_labels(model):
    assert list(model.automata) == ["east", "north", "south", "tiny"]
    assert max(automaton.text_bytes for automaton in model.automata.values()) == 8000


def test_classifies_unseen_texts_despite_class_imbalance(spark, model):
    rng = random.Random(2)
    expected_langs = rng.choices(list(SYLLABLES), k=300)
    docs_df = texts(
        spark,
        enumerate(
            generate_text(rng, rng.randint(3, 200), lang).upper()
            for lang in expected_langs
        ),
    )
    predictions = sorted(model.predict(docs_df).collect())
    assert [row.lang_pred for row in predictions] == expected_langs
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    docs_df = texts(
        spark,
        [
            (
                1,
                f"{generate_text(rng, 20_000, 'north')} {generate_text(rng, 60_000, 'south')}",
            )
        ],
    )
    assert model.predict(docs_df).first().lang_pred == "south"


def test_predicts_and_filters_edge_case_rows(spark, model):
    clean_text = generate_text(random.Random(4), 30)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 €"),
        (4, "γλώσσα που δεν ξέρει"),
        (5, clean_text),
        (5, clean_text),
        (None, clean_text),
    ]
    docs_df = with_conflicting_columns(texts(spark, rows), "lang_pred")
    predictions = {
        row.doc_id: (row.lang_pred, row.score)
        for row in model.predict(docs_df).collect()
    }
    assert predictions[1] == predictions[2] == predictions[3] == ("und", 0)
    assert predictions[4][0] in model.automata and predictions[4][1] < 0.05
    assert predictions[5] == predictions[None]

    identified_df = model.keep_identified(docs_df)
    assert identified_df.columns == docs_df.columns
    assert collect_sorted_rows(identified_df.select("doc_id", "score")) == [
        (None, "extra"),
        (5, "extra"),
        (5, "extra"),
    ]
    assert model.keep_identified(docs_df, languages=["north"]).isEmpty()


def test_breaks_ties_by_language_name(spark):
    tied_model = LanguageModel.fit(
        frame(spark, LABELLED_SCHEMA, [("same text", "b"), ("same text", "a")])
    )
    row = tied_model.predict(texts(spark, [(1, "same text")])).first()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5 * 0.9))


def test_empty_training_data(spark):
    empty_model = LanguageModel.fit(frame(spark, LABELLED_SCHEMA, []))
    docs_df = texts(spark, [(1, "word"), (2, "7")])
    assert collect_sorted_rows(
        empty_model.predict(docs_df).select("lang_pred", "score")
    ) == [("und", 0), ("und", 0)]
    assert collect_sorted_rows(empty_model.keep_identified(docs_df)) == [(1, "word")]
    assert empty_model.predict(texts(spark, [])).collect() == []
