"""Test bin completion against exhaustive search, and reconstruction of documents from packed sequences."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagtable.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_bins,
)
from tagtable.llm.packing import (
    VOCABULARY,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from tagtable.llm.vocabulary import Vocabulary
from tests.helpers import frame
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    generate_text,
    texts,
    with_conflicting_columns,
)


def compute_min_bin_count(sizes, capacity):
    """Compute the optimal bin count by dynamic programming, minimizing (bin count, last bin's load) per subset."""
    best = [(0, capacity)]
    for subset in range(1, 2 ** len(sizes)):
        transitions = [
            (best[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        ]
        best.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for (n, load), size in transitions
            )
        )
    return best[-1][0]


def assert_valid_packing(bins, sizes, capacity):
    assert sorted(itertools.chain(*bins)) == sorted(sizes)
    assert all(0 < sum(items) <= capacity for items in bins)


def test_completed_search_is_optimal():
    rng, n_improved = random.Random(1), 0
    for _ in range(1200):
        capacity = rng.choice([10, 21, 100])
        min_size, max_size = rng.choice([(1, capacity), (capacity // 6, capacity // 2)])
        sizes = [rng.randint(min_size, max_size) for _ in range(rng.randint(0, 10))]
        sizes = rng.choice([sizes, rng.choices(sizes[:4], k=len(sizes))])
        bins = pack_bins(sizes, capacity, steps=10**7)
        assert_valid_packing(bins, sizes, capacity)
        assert (
            bin_count_lower_bound(sizes, capacity)
            <= len(bins)
            == compute_min_bin_count(sizes, capacity)
        )
        n_improved += len(bins) < len(best_fit_decreasing(sizes, capacity))
    assert n_improved >= 5


@pytest.mark.parametrize("steps", [0, 1, 50, 50_000])
def test_step_limited_search_is_never_worse_than_best_fit(steps):
    sizes = random.Random(2).choices(range(150, 520), k=3000)
    bins = pack_bins(sizes, 1024, steps)
    best_fit_bins = best_fit_decreasing(sizes, 1024)
    assert_valid_packing(bins, sizes, 1024)
    assert len(bins) <= len(best_fit_bins) - (steps > 1000)


def test_packed_sequences_preserve_all_document_tokens(spark):
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}")
    doc_texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(rng, 5000),
        *["same text"] * 30,
    ]
    docs = dict(
        enumerate(
            doc_texts + [generate_text(rng, rng.randint(1, 40)) for _ in range(200)]
        )
    ) | {None: "no id"}
    chunks_df = tokenize_and_chunk(
        with_conflicting_columns(texts(spark, docs.items())),
        Vocabulary.load(spark, VOCABULARY),
        64,
    )
    packed_df = pack_chunks(chunks_df, capacity=64, pool_pieces=200)
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }

    restored = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        assert row.start == len(restored[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in docs.items()
    }
    assert (
        sum(map(len, sequences.values()))
        == sum(map(len, restored.values()))
        > 0.98 * 64 * len(sequences)
    )
    assert max(map(len, sequences.values())) == 64


def test_preserves_duplicate_rows_and_uses_fewer_sequences_than_best_fit(spark):
    lengths = [5, 4, 4, 3, 2, 2]
    assert len(best_fit_decreasing(lengths, 10)) == 3
    chunks_df = with_conflicting_columns(
        frame(spark, "length int", zip(lengths)), "_row", "offset", "pool"
    )
    packed_rows = pack_chunks(chunks_df, capacity=10).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert len({row.sequence_id for row in packed_rows}) == 2 and {
        row["_row"] for row in packed_rows
    } == {"extra"}


def test_empty_corpus_and_invalid_lengths(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(texts(spark, []), Vocabulary.load(spark, VOCABULARY))
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="3 lengths"):
        pack_chunks(
            frame(spark, "length int", [(None,), (0,), (11,), (10,)]), capacity=10
        )
