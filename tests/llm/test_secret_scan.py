"""Tests for secret scanning and redaction. All credentials in this file are fake."""

import random
import re
import string
import uuid

import pytest

from tagtable.llm.secret_scan import VOCABULARY, redact_secrets, scan_secrets
from tagtable.llm.vocabulary import Vocabulary
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    texts,
    with_conflicting_columns,
)

# Secret kind -> (regex, capture group holding the secret, minimum secret length).
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, VOCABULARY)


def run_secret_scan(spark, vocabulary, doc_texts):
    rows = (
        scan_secrets(texts(spark, enumerate(doc_texts)), vocabulary)
        .orderBy("doc_id")
        .collect()
    )
    return [list(map(tuple, row.secrets)) for row in rows]


def pattern_spans(text):
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_spans_match_reference_regexes(spark, vocabulary):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é😀",
        "AKIA",
        "abc",
    ]
    fragments += ["0123456789ab", "ABCD1234", "token=", "x.y"]
    doc_texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=40)) for _ in range(1500)),
    ]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in run_secret_scan(spark, vocabulary, doc_texts)
    ]
    assert actual == list(map(pattern_spans, doc_texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_PATTERNS)


def test_detects_random_strings_without_keywords(spark, vocabulary):
    rng = random.Random(2)
    letters = string.ascii_letters
    alphabets = [
        letters + string.digits,
        letters + string.digits + "+/",
        string.ascii_uppercase + "234567",
        letters,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(28, 60)))
        for alphabet in alphabets
        for _ in range(100)
    ]
    actual = run_secret_scan(spark, vocabulary, [f"né 😀 {key} then" for key in keys])
    n_detected = sum(
        spans == [("random", 5, 5 + len(key))]
        for key, spans in zip(keys, actual, strict=True)
    )
    assert n_detected >= 0.97 * len(keys)


@pytest.mark.parametrize(
    "alphabet", [string.ascii_lowercase, string.ascii_uppercase], ids=["lower", "upper"]
)
def test_detects_single_case_random_strings(spark, vocabulary, alphabet):
    rng = random.Random(5)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(28, 60))) for _ in range(200)]
    actual = run_secret_scan(spark, vocabulary, [f"use {key} now" for key in keys])
    n_detected = sum(
        spans == [("random", 4, 4 + len(key))]
        for key, spans in zip(keys, actual, strict=True)
    )
    assert n_detected >= 0.9 * len(keys)


def test_ignores_words_names_digests_and_identifiers(spark, vocabulary):
    rng = random.Random(3)
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaftskapitaen pneumonoultramicroscopicsilicovolcanoconiosis",
        "AbstractSingletonProxyFactoryBean get_user_by_id_v2_or_none XMLHttpRequestUploadHandler",
        "MAX_CONNECTIONS_PER_HOST_LIMIT /usr/local/share/applications/2024/report 12345678901234567890123",
        f"{uuid.UUID(int=rng.getrandbits(128))} orders/{uuid.UUID(int=rng.getrandbits(128))}/items",
        f"{rng.randbytes(32).hex().upper()} ------------------------------",
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU= checksum: Zm9vQmFyQmF6UXV4MTIzNDU2Nzg5MA==",
        generate_text(rng, 5000, "north"),
        f"{''.join(rng.choices('ACGT', k=80))} {'q' * 41} {string.ascii_lowercase} {string.ascii_uppercase}",
    ]
    assert run_secret_scan(spark, vocabulary, non_secrets) == [[]] * len(non_secrets)


def test_redaction_merges_overlapping_spans_and_removes_all_secrets(spark, vocabulary):
    filler = generate_text(random.Random(4), 50_000)
    raw_text = f'{filler} token = "{"0f" * 20}" é q7Zx9LmP2vRt8KwY4nBd6HsJ3cFg'
    docs_df = with_conflicting_columns(
        texts(
            spark,
            [(1, raw_text), (1, raw_text), (None, "passwd:abcdef"), (2, None), (3, "")],
        )
    )
    redacted_df = redact_secrets(docs_df, vocabulary)
    redacted_text = f'{filler} token = "<SECRET>" é <SECRET>'
    assert redacted_df.columns == docs_df.columns
    expected = [
        (None, "passwd:<SECRET>"),
        (1, redacted_text),
        (1, redacted_text),
        (2, None),
        (3, ""),
    ]
    assert collect_sorted_rows(redacted_df.select("doc_id", "text")) == expected
    assert [row.secrets for row in scan_secrets(redacted_df, vocabulary).collect()] == [
        []
    ] * 5


def test_empty_corpus(spark, vocabulary):
    assert run_secret_scan(spark, vocabulary, []) == []
