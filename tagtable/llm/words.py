"""Vectorised word splitting and n-gram hashing for batches of texts, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tagtable.llm.arrays import (
    binary_array,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

SPACE = 0x20

# Byte translation tables for word splitting. Each maps its separators to a space.
WHITESPACE_SEPARATED = bytes.maketrans(b"\t\n\v\f\r", b"     ")
WHITESPACE_SEPARATED_LOWER = WHITESPACE_SEPARATED.lower()
ALPHANUMERIC_LOWER = bytes(
    b if b >= 0x80 or bytes([b]).isalnum() else SPACE for b in range(256)
).lower()
ALPHABETIC_LOWER = bytes(
    b if b >= 0x80 or bytes([b]).isalpha() else SPACE for b in range(256)
).lower()

_LONG_WORD_LENGTH = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``first[t]`` to ``first[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Words:
        """Split non-null texts into words. One space is appended to each text in ``data``."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        flat, offsets = flatten_strings(
            pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, space)
        )
        data = flat.tobytes().translate(translation_table)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != SPACE, prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def single_spaced(self) -> Words:
        """Normalise to exactly one space after each word, so that equal word sequences have equal bytes."""
        data = np.frombuffer(self.data, np.uint8)
        keep_mask = data != SPACE
        keep_mask[self.ends] = True
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        return Words(
            data[keep_mask].tobytes(), offsets[:-1], offsets[1:] - 1, self.first
        )

    def texts(self) -> pa.Array:
        """Return the bytes of each text, from its first word up to the first word of the next text."""
        return binary_array(
            self.data, np.append(self.starts, len(self.data))[self.first]
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.astype(np.uint64) * _STEP
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_LENGTH, 8):
            remaining_bytes = lengths[pending] - offset
            chunk = (
                uint64_view[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return mix64(hashes)

    def windows(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each sliding window of ``window_size`` words within a text."""
        window_counts = np.maximum(self.counts - window_size + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), concat_ranges(
            self.first[:-1], window_counts
        )

    def passages(
        self, start_indices: np.ndarray, lengths: np.ndarray | int
    ) -> pa.Array:
        """Return the bytes of each span of consecutive words, given its first word index and its length in words."""
        bounds = zip(
            self.starts[start_indices].tolist(),
            self.ends[start_indices + lengths - 1].tolist(),
            strict=True,
        )
        return pa.array(
            [self.data[start:end] for start, end in bounds], pa.large_binary()
        )


def window_hashes(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """For each word, combine the hashes of the words at the given offsets from it, zero-padding past the end."""
    padded = np.concatenate([word_hashes, np.zeros(max(offsets), np.uint64)])
    combined = np.full(len(word_hashes), len(offsets), np.uint64)
    for offset in offsets:
        combined *= _STEP
        combined += padded[offset : offset + len(word_hashes)]
    return mix64(combined)
