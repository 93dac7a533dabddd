"""Load pretrained tokenizers once and apply them to batches of texts on the executors."""

from __future__ import annotations

import base64
import functools
import hashlib
import itertools
import json
import os
import string
from array import array
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tagtable.llm.arrays import binary_array, flatten_strings
from tagtable.sources import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern applied before the BPE merges, since a ``.tiktoken`` rank file does not store one.
RANK_FILE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = np.dtype("<u4")

# Each Python worker caches the token ids of up to this many short words.
WORD_CACHE_SIZE = 700_000
_SHORT_WORD_LENGTH = 40
_HUGE_WORD_LENGTH = 100_000

# Byte class lookup tables. A non-whitespace byte is one that cannot start a Unicode whitespace character.
_IS_WHITESPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&()*+,-./'))
_IS_NON_WHITESPACE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast tokenizer file. ``version`` combines its name with a prefix of its SHA-256 hash."""

    name: str
    version: str
    content: Broadcast

    @classmethod
    def load(
        cls, spark: SparkSession, name: str, directory: str | None = None
    ) -> Vocabulary:
        """Load a ``.json`` file for the tokenizers library or a ``.tiktoken`` rank file.

        The directory is local to the driver unless it has a URI scheme, and defaults to ``$TOKENIZER_DIR``.
        """
        if not name.endswith((".json", ".tiktoken")):
            raise ValueError(f"{name} is neither a .json nor a .tiktoken vocabulary")
        path = f"{directory or os.environ[TOKENIZER_DIR_ENV_VAR]}/{name}"
        content = (
            files.read_text(spark, path)
            if "://" in path
            else Path(path).read_text("utf-8")
        )
        version = f"{name}@{hashlib.sha256(content.encode()).hexdigest()[:12]}"
        return cls(name, version, spark.sparkContext.broadcast(content))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts without adding special tokens. Return the flattened token ids and per-text offsets."""
        if self.version not in _encoders:
            build_encoder = (
                _build_json_encoder
                if self.name.endswith(".json")
                else _build_rank_file_encoder
            )
            _encoders.clear()
            _encoders[self.version] = build_encoder(self.content.value)
        return _encoders[self.version].encode(texts)


@dataclass
class _Encoder:
    """Encodes each distinct word only once, since byte-level tokenizers never merge across word boundaries."""

    encode_strings: Callable[[Sequence[str]], Iterable[Sequence[int]]]
    splits_at_words: bool
    special_initials: Sequence[int] = ()
    remembered: dict[bytes, bytes] = field(default_factory=dict)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_strings(texts)
        is_split_point = np.zeros(len(data) + 1, bool)
        if self.splits_at_words:
            # Do not split a whitespace run at the end of a text or before a possible special token.
            boundaries = _find_word_boundaries(data)
            is_split_point[boundaries] = ~np.isin(
                data[boundaries + 1], self.special_initials
            )
            is_split_point[text_offsets - 1] = False
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        words = binary_array(data, split_points).dictionary_encode()
        encoded = pa.array(
            self._packed_ids(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids, id_offsets = flatten_strings(encoded.take(words.indices))
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(split_points, text_offsets)] // ID_TYPE.itemsize,
        )

    def _packed_ids(self, words: Sequence[bytes]) -> list[bytes]:
        packed = list(map(self.remembered.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for index, ids in zip(
            cache_misses,
            self.encode_strings([words[index].decode() for index in cache_misses]),
            strict=True,
        ):
            packed[index] = array("I", ids).tobytes()
            if (
                len(self.remembered) < WORD_CACHE_SIZE
                and len(words[index]) <= _SHORT_WORD_LENGTH
            ):
                self.remembered[words[index]] = packed[index]
        return packed


# This Python worker's most recently used encoder, cached across tasks.
_encoders: dict[str, _Encoder] = {}


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Find offsets where the pattern always splits: whitespace before non-whitespace, or punctuation after a letter."""
    candidates = np.flatnonzero(data[1:-1] < ord("0")) + 1
    return candidates[
        (_IS_WHITESPACE[data[candidates]] & _IS_NON_WHITESPACE[data[candidates + 1]])
        | (_IS_PUNCTUATION[data[candidates]] & _IS_LETTER[data[candidates - 1]])
    ]


def _crosses_word_boundary(added_token: dict) -> bool:
    content = np.frombuffer(f"a{added_token['content']}a".encode(), np.uint8)
    return (
        added_token["lstrip"]
        or added_token["rstrip"]
        or len(_find_word_boundaries(content)) > 0
    )


def _build_json_encoder(content: str) -> _Encoder:
    # Disable tokenizer parallelism by default, as Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(content)
    config = json.loads(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_at_words = (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(_crosses_word_boundary, config["added_tokens"]))
    )

    def encode_strings(strings: Sequence[str]) -> Iterable[Sequence[int]]:
        for batch in itertools.batched(strings, 256):
            yield from (
                encoding.ids
                for encoding in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            )

    special_first_bytes = [
        token["content"].encode()[0] for token in config["added_tokens"]
    ]
    return _Encoder(encode_strings, splits_at_words, special_first_bytes)


def _build_rank_file_encoder(content: str) -> _Encoder:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, content.splitlines())
    }

    @functools.cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(text: str) -> list[int]:
        if len(text) < _HUGE_WORD_LENGTH:
            return get_encoding(RANK_FILE_PATTERN).encode_ordinary(text)
        # Pre-tokenize in Python, as tiktoken's regex engine overflows its stack on very long whitespace runs.
        encode_piece = get_encoding("(?s).+").encode_ordinary
        return [
            token
            for piece in regex.findall(RANK_FILE_PATTERN, text)
            for token in encode_piece(piece)
        ]

    return _Encoder(functools.partial(map, encode), splits_at_words=True)
