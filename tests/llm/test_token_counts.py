"""Tests that incremental token totals match a full recount of the remaining documents."""

import os
import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error
from tokenizers import Tokenizer

from tagtable.llm.token_counts import (
    TokenRollup,
    count_tokens,
    deletion_deltas,
    inserts,
    revision_deltas,
)
from tagtable.llm.vocabulary import Vocabulary
from tests.compare import sort_rows, collect_sorted_rows
from tests.helpers import frame
from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

DOCS_SCHEMA = "doc_id bigint, text string, source string, lang string"
COUNTS_SCHEMA = "source string, lang string, tokenizer_version string, n_tokens bigint, n_bytes bigint"


def compute_expected_counts(rows, vocabulary):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{vocabulary.name}")
    counts_by_key = defaultdict(list)
    for _, text, source, lang in rows:
        n_tokens = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        counts_by_key[source, lang, vocabulary.version].append(
            (1, n_tokens, len((text or "").encode()))
        )
    return [
        (*key, *map(sum, zip(*counts, strict=True)))
        for key, counts in counts_by_key.items()
    ]


def test_inserts_deletes_and_revisions_with_two_tokenizers(spark, tmp_path):
    rng = random.Random(1)
    doc_texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 20_000),
        *(generate_text(rng, 30) for _ in range(40)),
    ]
    rows = [
        (n or None, text, rng.choice(["web", None]), rng.choice(["a", None]))
        for n, text in enumerate(doc_texts)
    ]
    unchanged = rows[:30] + rows[:2]
    before_update = rows[30:40]
    deleted = [*rows[40:], (99, "alone", "gone", "a")]
    after_update = [
        (doc_id, f"{text} and more", "books", lang)
        for doc_id, text, _, lang in before_update
    ]
    byte_bpe, word_bpe = (
        Vocabulary.load(spark, name)
        for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
    )

    def make_counts_df(doc_rows, vocabulary=byte_bpe):
        return count_tokens(
            with_conflicting_columns(
                frame(spark, DOCS_SCHEMA, doc_rows).coalesce(1), "n_tokens"
            ),
            vocabulary,
        )

    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit("load", inserts(make_counts_df(unchanged + before_update + deleted)))
    rollup.commit(
        "fix/1",
        deletion_deltas(make_counts_df(deleted)),
        revision_deltas(make_counts_df(before_update), make_counts_df(after_update)),
    )
    rollup.commit("upgrade", inserts(make_counts_df(after_update, word_bpe)))
    assert collect_sorted_rows(rollup.totals()) == sort_rows(
        compute_expected_counts(unchanged + after_update, byte_bpe)
        + compute_expected_counts(after_update, word_bpe)
    )


def test_commit_is_idempotent_across_retries_crashes_and_restarts(spark, tmp_path):
    counts_df = frame(spark, COUNTS_SCHEMA, [("web", "a", "v1", 10, 40)])
    rollup = TokenRollup(spark, str(tmp_path / "totals"))
    assert rollup.totals().collect() == []
    assert rollup.commit("1", inserts(counts_df)) and rollup.commit(
        "empty", inserts(counts_df.limit(0))
    )
    with pytest.raises(PySparkException):
        rollup.commit(
            "2",
            inserts(
                counts_df.repartition(2).withColumn("n_tokens", raise_error("lost"))
            ),
        )
    assert collect_sorted_rows(rollup.totals()) == [("web", "a", "v1", 1, 10, 40)]

    restarted = TokenRollup(spark, str(tmp_path / "totals"))
    assert [
        restarted.commit(batch_id, inserts(counts_df))
        for batch_id in ("1", "2", "2", "1")
    ] == [0, 1, 0, 0]
    assert collect_sorted_rows(restarted.totals()) == [("web", "a", "v1", 2, 20, 80)]


def test_out_of_order_delete_and_insert_cancel_out(spark, tmp_path):
    counts_df = frame(spark, COUNTS_SCHEMA, [("web", None, "v1", 3, None)])
    rollup = TokenRollup(spark, str(tmp_path))
    rollup.commit("later", deletion_deltas(counts_df))
    assert collect_sorted_rows(rollup.totals()) == [("web", None, "v1", -1, -3, 0)]
    rollup.commit("earlier", inserts(counts_df))
    assert rollup.totals().collect() == []
