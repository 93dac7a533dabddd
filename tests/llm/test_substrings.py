"""Tests for substring deduplication against a brute-force index of all word windows."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tagtable.llm import substrings
from tagtable.llm.parcels import ShuffleBlock
from tagtable.llm.substrings import remove_repeated_passages
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    texts,
    with_conflicting_columns,
    split_words,
)

EMPTY_HOT_KEYS_BROADCAST = SimpleNamespace(value=np.empty(0, np.int64))


def compute_expected_retained_words(docs: dict, window: int) -> dict:
    first_doc_by_window, retained_words = {}, {}
    for doc_id in sorted(docs):
        words, removed_positions = split_words(docs[doc_id]), set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + window))
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained_words


@pytest.mark.parametrize(
    ("window", "minimiser", "hot_from"),
    [(13, 4, 5000), (13, 4, 10), (3, 1, 50), (1, 4, 5000)],
)
def test_matches_brute_force(spark, monkeypatch, window, minimiser, hot_from):
    monkeypatch.setattr(substrings, "HOT_SUPER_KMERS", hot_from)
    rng = random.Random(window)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    rows = [
        *EDGE_CASE_TEXTS,
        *[passage] * 40,
        long_text,
        replace_random_words(rng, long_text, 900),
        "la " * 500,
        "la " * 20,
    ]
    rows += [
        f"{generate_text(rng, 9)}\n{replace_random_words(rng, passage, n % 4)}\t {generate_text(rng, 20)}"
        for n in range(30)
    ]
    rows += [" ".join(rng.choices("ab", k=60)) for _ in range(40)] + [
        passage.replace(" ", " \n"),
        passage.upper(),
    ]
    docs = dict(
        zip(rng.sample(range(-(2**62), 2**62, 2**40), len(rows)), rows, strict=True)
    )

    result = remove_repeated_passages(
        texts(spark, docs.items()), window, minimiser
    ).collect()

    expected = compute_expected_retained_words(docs, window)
    assert {row.doc_id: split_words(row.text) for row in result} == expected
    for row in result:
        assert (
            row.n_words
            == len(split_words(docs[row.doc_id]))
            == row.n_removed + len(expected[row.doc_id])
        )
        assert row.n_removed or row.text == docs[row.doc_id]


@pytest.mark.parametrize("passes", [1, 5])
def test_result_is_independent_of_pass_count(spark, passes):
    rng = random.Random(3)
    original = generate_text(rng, 400)
    docs = dict(
        enumerate(
            [
                original,
                *(
                    replace_random_words(rng, original, n_edits)
                    for n_edits in range(30)
                ),
                *EDGE_CASE_TEXTS,
            ]
        )
    )
    result = remove_repeated_passages(
        texts(spark, docs.items()), passes=passes
    ).collect()
    assert {
        row.doc_id: split_words(row.text) for row in result
    } == compute_expected_retained_words(docs, 13)


def test_super_kmers_are_balanced_across_passes():
    rng = random.Random(4)
    batches = [
        pa.record_batch(
            {
                "doc_id": range(100),
                "text": [generate_text(rng, 300) for _ in range(100)],
            }
        )
    ]

    def count_emitted_bytes(passes, pass_index):
        emitted = next(
            substrings._emit_super_kmers(
                batches,
                13,
                4,
                EMPTY_HOT_KEYS_BROADCAST,
                buckets=8,
                passes=passes,
                turn=pass_index,
            )
        )
        assert len(emitted) == 8
        return sum(
            len(zstandard.decompress(strings))
            for strings in emitted["strings"].to_pylist()
        )

    bytes_per_pass = [count_emitted_bytes(4, pass_index) for pass_index in range(4)]
    assert sum(bytes_per_pass) == count_emitted_bytes(1, 0) and max(
        bytes_per_pass
    ) < 1.2 * min(bytes_per_pass)


@pytest.mark.parametrize("name", ["window", "minimiser", "passes"])
def test_parameters_must_be_positive(spark, name):
    with pytest.raises(ValueError, match="at least one word"):
        remove_repeated_passages(texts(spark, []), **{name: 0})


def test_preserves_whitespace_and_columns_with_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\na  b c\ty a b c"),
        (3, "a b c"),
        (3, "a b c"),
        (3, "A"),
    ]
    rows += [(None, "a b c"), (4, None)]
    docs_df = with_conflicting_columns(texts(spark, rows), "n_words")
    result_df = remove_repeated_passages(docs_df, window=3)
    assert result_df.columns == [*docs_df.columns, "n_removed"]
    assert collect_sorted_rows(
        result_df.select("doc_id", "text", "n_words", "n_removed", "_key")
    ) == [
        (None, "a b c", 3, 0, "extra"),
        (1, "a b c", 3, 0, "extra"),
        (2, " x\n\ny ", 8, 6, "extra"),
        (3, "", 3, 3, "extra"),
        (4, None, 0, 0, "extra"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_corpus_without_full_window_is_unchanged(spark, rows):
    assert (
        collect_sorted_rows(
            remove_repeated_passages(texts(spark, rows)).select("doc_id", "text")
        )
        == rows
    )


def test_hot_passage_is_emitted_once_per_batch_and_duplicates_are_flushed_incrementally(
    monkeypatch,
):
    monkeypatch.setattr(substrings, "HELD_BYTES", 200)
    passage = generate_text(random.Random(1), 13)
    decompress = zstandard.ZstdDecompressor().decompress
    batches = [
        pa.record_batch({"doc_id": range(n, n + 50), "text": [passage] * 50})
        for n in range(450, -1, -50)
    ]
    emitted = [
        row
        for batch in substrings._emit_super_kmers(
            batches, 13, 4, EMPTY_HOT_KEYS_BROADCAST, buckets=1
        )
        for row in batch.to_pylist()
    ]
    blocks = [
        ShuffleBlock(
            decompress(row["records"]), row["strings"] and decompress(row["strings"])
        )
        for row in emitted
    ]
    assert b"".join(block.strings for block in blocks) == passage.encode() * len(
        batches
    )

    result_batches = list(substrings._find_bucket_repeats(iter(blocks), 13))
    assert len(result_batches) > len(batches) / 2
    assert sorted(
        doc_id for batch in result_batches for doc_id in batch["doc_id"].to_pylist()
    ) == list(range(1, 500))


def test_distinct_windows_sharing_hot_minimiser_are_spread_across_buckets():
    rng = random.Random(2)
    phrase = generate_text(rng, 11)
    batches = [
        pa.record_batch(
            {
                "doc_id": range(4000),
                "text": [f"a{n} b{n} {phrase} c{n}" for n in range(4000)],
            }
        )
    ]

    def get_max_bucket_share(hot_keys):
        sizes = list(
            map(
                len,
                next(
                    substrings._emit_super_kmers(batches, 13, 4, hot_keys, buckets=100)
                )["records"].to_pylist(),
            )
        )
        return max(sizes) / sum(sizes)

    (minimiser_counts,) = substrings._count_minimisers(batches, 13, 4)
    assert (
        get_max_bucket_share(EMPTY_HOT_KEYS_BROADCAST)
        > 0.1
        > 0.02
        > get_max_bucket_share(
            SimpleNamespace(value=minimiser_counts["value"].to_numpy())
        )
    )


def test_window_hash_collisions_are_resolved_by_comparing_bytes(monkeypatch):
    monkeypatch.setattr(
        substrings, "window_hashes", lambda hashes, positions: hashes * 0
    )
    batch = pa.record_batch({"doc_id": [1, 2], "text": ["a b c d", "x b c y"]})
    decompress = zstandard.decompress
    emitted = [
        row
        for blocks in substrings._emit_super_kmers(
            [batch], 2, 1, EMPTY_HOT_KEYS_BROADCAST, buckets=4
        )
        for row in blocks.to_pylist()
    ]
    (result,) = substrings._find_bucket_repeats(
        (
            ShuffleBlock(decompress(row["records"]), decompress(row["strings"]))
            for row in emitted
        ),
        2,
    )
    assert result.to_pylist() == [{"doc_id": 2, "start": 1, "end": 3}]
