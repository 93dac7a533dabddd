"""Tests that batched splitting, hashing and tokenization match per-text processing."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagtable.llm.vocabulary import RANK_FILE_PATTERN, Vocabulary
from tagtable.llm.words import WHITESPACE_SEPARATED, Words
from tests.llm.samples import split_words

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\v",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1c",
    "\x00",
    "a",
    "B",
    "'s",
    "é",
    "я",
]
TEXT_FRAGMENTS += [
    "語",
    "😀",
    "7",
    ".",
    ",!",
    "'",
    "abcdefgh",
    "abcdefgh" * 4,
    "<|endoftext|>",
]
BATCHES = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join), max_size=5
)


@given(BATCHES)
@settings(deadline=None)
def test_splits_and_hashes_words(batch):
    words = Words.split(pa.array(["left out", *batch])[1:], WHITESPACE_SEPARATED)
    expected = [word.encode() for text in batch for word in split_words(text)]
    assert words.passages(np.arange(len(expected)), 1).to_pylist() == expected
    assert words.counts.tolist() == [len(split_words(text)) for text in batch]
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )
    normalized_texts = words.single_spaced().texts().to_pylist()
    assert normalized_texts == [
        "".join(f"{word} " for word in split_words(text)).encode() for text in batch
    ]


def build_reference_encoder(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(str(path))
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        name, pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "byte_bpe_multi_50k.tiktoken"]
)
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    vocabulary = Vocabulary.load(spark, name)
    reference_encoder = build_reference_encoder(name)

    @given(BATCHES)
    @example(["", "\n\n", "a\n\n<|endoftext|>"])
    @settings(max_examples=300, deadline=None)
    def assert_matches_reference(batch):
        ids, offsets = vocabulary.encode(pa.array(batch, pa.string()))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]
        ] == list(map(reference_encoder, batch))

    assert_matches_reference()


def test_tiktoken_and_json_vocabularies_match_on_long_whitespace_run(spark):
    text = "a" + " \n" * 600_000 + "あ's"
    ids, _ = Vocabulary.load(spark, "byte_bpe_50k.tiktoken").encode(pa.array([text]))
    assert ids.tolist() == build_reference_encoder("byte_bpe_50k.json")(text)
