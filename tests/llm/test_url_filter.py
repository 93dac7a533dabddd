"""Tests for URL rules on hand-written cases and the classifier on held-out URLs. All hosts are fake."""

import random
import string

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tagtable.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlClassifier,
    apply_rules,
    classify_urls,
    lexical_features,
)
from tests.compare import sort_rows, collect_sorted_rows
from tests.helpers import frame
from tests.llm.samples import with_conflicting_columns

LABELLED_SCHEMA = "url string, blocked boolean"
RULES = [
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
]


def generate_labelled_urls(rng, count):
    """Generate URLs with 2% label noise. Blocked URLs have a random host, many query parameters or a bad TLD."""
    rows = []
    for _ in range(count):
        kind = rng.choice(["fine", "fine", "fine", "generated", "tracking", "domain"])
        name = "".join(rng.choices(["news", "shop", "town", "blog", "art"], k=2))
        host = (
            "".join(rng.choices(string.ascii_lowercase + string.digits * 2, k=12))
            if kind == "generated"
            else name
        )
        query = "&".join(
            f"{key}={rng.randrange(99)}"
            for key in "abcdef"[: 6 if kind == "tracking" else 1]
        )
        url = f"https://{host}.{'zzzz' if kind == 'domain' else 'test'}/{name}/{rng.randrange(10**5)}?{query}"
        rows.append((url, (kind != "fine") != (rng.random() < 0.02)))
    return rows


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        *generate_labelled_urls(random.Random(1), 1500),
        (None, False),
        ("https://unknown.test/", None),
    ]
    return UrlClassifier.fit(
        with_conflicting_columns(frame(spark, LABELLED_SCHEMA, rows), "fold"),
        1000,
        n_trees=6,
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "HTTP://WWW.Example.COM/en/A?x#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://awww.example.com/en/x\ny",
            "awww.example.com",
            "/en/x\ny",
            "example.com/en/",
            BLOCK,
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com?next=http://b.com/en/", "example.com", "", None, None),
        ("://É.com:80/x#/en/", "É.com:80", "/x", None, None),
        ("example.com/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    assert collect_sorted_rows(
        apply_rules(frame(spark, "url string", [case[:1] for case in cases]), RULES)
    ) == sort_rows(cases)


def test_lexical_features(spark):
    parsed_df = apply_rules(
        frame(spark, "url string", [("x://a-1.b-2./p/q?r=1&s#t&u",)]), []
    )
    features = lexical_features(col("url"), col("host"), col("path"))
    row = parsed_df.withColumns(features).first()
    assert (
        row.length,
        row.host_depth,
        row.path_depth,
        row.parameters,
        row.host_hyphens,
    ) == (26, 2, 2, 2, 2)
    assert (row.digit_ratio, row.host_digit_ratio, row.host_entropy) == pytest.approx(
        (3 / 26, 0.25, 2.5)
    )


def test_classifier_accuracy_on_held_out_urls(spark, classifier):
    predictions = classify_urls(
        frame(spark, LABELLED_SCHEMA, generate_labelled_urls(random.Random(2), 1000)),
        [],
        classifier,
    ).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in predictions) >= 950


def test_classifier_save_round_trips_and_rejects_overwrite(spark, classifier, tmp_path):
    pages_df = frame(
        spark,
        LABELLED_SCHEMA,
        [*generate_labelled_urls(random.Random(3), 50), (None, None)],
    )
    untrained = UrlClassifier.fit(pages_df.limit(0))
    for name, original in (("trained", classifier), ("untrained", untrained)):
        original.save(str(tmp_path / name))
        assert collect_sorted_rows(
            UrlClassifier.load(spark, str(tmp_path / name)).score(pages_df)
        ) == collect_sorted_rows(original.score(pages_df))
    with pytest.raises(AnalysisException, match="already exists"):
        classifier.save(str(tmp_path / "untrained"))


def test_rules_take_precedence_and_edge_cases_are_classified(
    spark, classifier, at_scale
):
    suspicious_template = "https://x9q7z1k3v8w2.{}/a?a=1&b=2&c=3&d=4&e=5&f=6"
    urls = [
        suspicious_template.format("com"),
        *[suspicious_template.format("zzzz")] * 40,
        None,
        "",
        "http://a.test/" + "é/" * 50_000,
    ]
    pages_df = with_conflicting_columns(
        frame(spark, "url string", zip(urls)),
        "features",
        "probability",
        "verdict",
        "fold",
    )
    predictions = classify_urls(pages_df, RULES, classifier).collect()
    verdicts = {row.url: row.verdict for row in predictions}
    assert len(predictions) == len(urls) and (verdicts[urls[0]], verdicts[urls[1]]) == (
        ALLOW,
        BLOCK,
    )
    assert all(
        row.verdict in (ALLOW, BLOCK)
        and 0 <= row.block_score <= 1
        and row.fold == "extra"
        for row in predictions
    )
    assert classify_urls(pages_df.limit(0), RULES, classifier).collect() == []


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], ALLOW), ([("http://a.test/", True)], BLOCK)]
)
def test_empty_or_single_class_training_set(spark, labels, verdict):
    classifier = UrlClassifier.fit(frame(spark, LABELLED_SCHEMA, labels))
    assert (
        classify_urls(frame(spark, "url string", [("http://b.test/",)]), [], classifier)
        .first()
        .verdict
        == verdict
    )
