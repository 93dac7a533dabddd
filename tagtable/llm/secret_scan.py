"""Detect and redact credentials in text using regex patterns and token efficiency.

A vocabulary trained on natural text encodes words and word-based identifiers in few tokens, but needs nearly one token
per character for a random string. Long key-like strings with a low characters-per-token ratio are therefore reported,
except for known digest and identifier formats, which are random but public.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tagtable.llm import corpus
from tagtable.llm.arrays import struct_array
from tagtable.llm.vocabulary import Vocabulary

VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_CHARS_PER_TOKEN = 2.0
PLACEHOLDER = "<SECRET>"

# Secret kinds detected by regex alone, in tie-break order. Each pattern's capture group is the secret.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
MIN_SECRET_CHARS = 6

RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

_KEY_LIKE = r"([A-Za-z0-9+/_-]{20,}={0,2})"

# Allowlist of public formats: UUIDs, hex MD5 and SHA digests, subresource-integrity hashes and IPFS addresses.
_KNOWN_VALUE = re.compile(r"""(?x) (?<![A-Za-z0-9]) (?:
        [0-9A-Fa-f]{8} (?: -[0-9A-Fa-f]{4} ){3} -[0-9A-Fa-f]{12}
      | (?:0x)? (?: [0-9A-Fa-f]{128} | [0-9A-Fa-f]{96} | [0-9A-Fa-f]{64} | [0-9A-Fa-f]{56} | [0-9A-Fa-f]{40}
                  | [0-9A-Fa-f]{32} )
      | sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,86}
      | Qm[1-9A-HJ-NP-Za-km-z]{44}
    ) (?![A-Za-z0-9])""")
# Prefixes that indicate a checksum or embedded data.
_KNOWN_LABEL = re.compile(
    r"(?i)(?:(?:md5|sha-?\d+|h1|checksum|digest|etag)[\"']? ?[:=] ?[\"']?|;base64,)\Z"
)
_LABEL_CHARS = 16

# A lowercase, uppercase or capitalised word with optional trailing digits, delimited by separators.
_PLAIN_WORD = re.compile(
    r"(?<![A-Za-z0-9])(?:[A-Z]?[a-z]+|[A-Z]+)[0-9]*(?![A-Za-z0-9])"
)
_CAMEL_CASE_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PRONOUNCEABLE = re.compile(r"(?i)(?=...)(?:[^aeiouy]{0,3}[aeiouy])+[^aeiouy]{0,3}")
_MAX_ABBREVIATION_LETTERS = 5

# A single-case string may be a key rather than a word if it is long enough for 128 bits and uses half the alphabet.
_MIN_KEY_LETTERS = 28
_MIN_KEY_DISTINCT_LETTERS = 13

_SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    """The location of a secret in its text, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


def scan_secrets(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_ratio: float = MAX_CHARS_PER_TOKEN,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the (kind, start, end) of every secret in ``text``, sorted by start and then kind.

    Matches of one pattern are leftmost and non-overlapping; matches of different patterns may overlap. A string is
    reported as ``random`` if it has fewer than ``max_ratio`` characters per token and no pattern already covers it.
    Null or empty text yields an empty list. Each row is scanned independently, even if its id is null or duplicated.

    An assignment's span covers only its value. With ``whole_matches`` it covers the full match, including the keyword.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return struct_array(
            secrets=pa.array(
                _find_spans(texts, vocabulary, max_ratio, whole_matches), _SPAN_TYPE
            )
        )

    schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>"
    return corpus.with_batch_columns(docs, scan_batch, schema, corpus.sanitized_text())


def redact_secrets(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_ratio: float = MAX_CHARS_PER_TOKEN,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret in ``text`` with the placeholder, merging overlapping secrets. Null text stays null."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        row_spans = _find_spans(
            texts.fill_null(""), vocabulary, max_ratio, whole_matches=False
        )
        redacted = [
            _redact_spans(texts[row].as_py(), spans, placeholder) if spans else None
            for row, spans in enumerate(row_spans)
        ]
        return struct_array(text=pc.coalesce(pa.array(redacted, texts.type), texts))

    return corpus.with_batch_columns(
        docs,
        redact_batch,
        "text string",
        when(col("text").isNotNull(), corpus.sanitized_text()),
    )


def _find_spans(
    texts: pa.Array, vocabulary: Vocabulary, max_ratio: float, whole_matches: bool
) -> list[list[Span]]:
    row_spans: list[list[Span]] = [[] for _ in range(len(texts))]
    covered: dict[int, np.ndarray] = {}
    for kind, pattern in PATTERNS.items():
        for row, match in _iter_matches(texts, pattern):
            if len(match[1]) >= MIN_SECRET_CHARS:
                if not row_spans[row]:
                    covered[row] = np.zeros(len(match.string), bool)
                row_spans[row].append(
                    Span(kind, *match.span(0 if whole_matches else 1))
                )
                covered[row][slice(*match.span(1))] = True

    candidates = [
        (row, match)
        for row, match in _iter_matches(texts, _KEY_LIKE)
        if not (row in covered and covered[row][slice(*match.span())].all())
        and not _is_false_positive(match)
    ]
    n_tokens = np.diff(
        vocabulary.encode(pa.array([match[0] for _, match in candidates], pa.string()))[
            1
        ]
    )
    for (row, match), count in zip(candidates, n_tokens.tolist(), strict=True):
        if len(match[0]) < max_ratio * count:
            row_spans[row].append(Span(RANDOM, *match.span()))
    return [
        sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))
        for spans in row_spans
    ]


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs. Few texts match, so prefilter with Arrow before locating matches with ``re``."""
    compiled = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield from ((row, match) for match in compiled.finditer(texts[row].as_py()))


def _is_false_positive(match: re.Match) -> bool:
    """Return whether a match is labelled as a checksum, or consists of known values, numbers and word-like parts."""
    if _KNOWN_LABEL.search(
        match.string, max(0, match.start() - _LABEL_CHARS), match.start()
    ):
        return True
    parts = _CAMEL_CASE_PART.findall(
        _PLAIN_WORD.sub(_blank_unless_key_sized, _KNOWN_VALUE.sub(" ", match[0]))
    )
    n_unpronounceable_letters = sum(
        len(part) for part in parts if not _PRONOUNCEABLE.fullmatch(part)
    )
    return n_unpronounceable_letters <= _MAX_ABBREVIATION_LETTERS


def _blank_unless_key_sized(word: re.Match) -> str:
    letters = word[0].rstrip(string.digits)
    return (
        word[0]
        if len(letters) >= _MIN_KEY_LETTERS
        and len(set(letters)) >= _MIN_KEY_DISTINCT_LETTERS
        else " "
    )


def _redact_spans(text: str, spans: Sequence[Span], placeholder: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
