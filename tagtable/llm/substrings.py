"""Deduplicate passages across documents using super-k-mer partitioning, keeping those in the earliest document.

The method comes from k-mer counting (Li et al., "Memory efficient minimum substring partitioning", VLDB 2013). A
window's *minimiser* is the minimum hash of its short word n-grams, so identical windows have the same minimiser, and
adjacent windows usually share one. Consecutive windows with the same minimiser form a *super-k-mer*, which is shuffled
as a single string to that minimiser's bucket. This co-locates all occurrences of a window, and sorting finds the
earliest. Hashes are only used to partition and pre-sort: every removal is verified by comparing the words' bytes.

A common phrase would cause skew by sending every window that contains it to one bucket. Minimisers are therefore
counted first, and windows with a hot minimiser are partitioned individually by their own hash.

Super-k-mers overlap, so their total size is several times that of the corpus. The minimisers are therefore split across
passes, and each pass frees its shuffle files before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, octet_length, sort_array

from tagtable import sizing
from tagtable.llm import corpus, hot_values, parcels
from tagtable.llm.arrays import (
    binary_array,
    flatten_strings,
    lengths_to_offsets,
    run_offsets,
    struct_array,
)
from tagtable.llm.parcels import ShuffleBlock
from tagtable.llm.runtime import prepare_executors, write_checkpoint
from tagtable.llm.words import WHITESPACE_SEPARATED, Words, window_hashes

WINDOW_WORDS = 13
MINIMISER_WORDS = 4
PASSES = 2

WORKING_BYTES_PER_STORED_BYTE = 64

# A minimiser is hot if it has at least this many super-k-mers, which is about a tenth of a bucket.
HOT_SUPER_KMERS = 5_000

# When a bucket's buffer exceeds this size, it is deduplicated before more blocks are read.
HELD_BYTES = 16 * 2**20

# A document's word range from ``start`` to ``end``, and the byte length of its string.
_SPAN = np.dtype(
    [("doc_id", "<i8"), ("start", "<i4"), ("end", "<i4"), ("n_bytes", "<i4")]
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    minimiser: int = MINIMISER_WORDS,
    passes: int = PASSES,
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched against the original
    input, and repeats within one document are ignored. A word is removed with its trailing whitespace; everything else
    is preserved. Adds ``n_words`` and ``n_removed``. ``minimiser`` and ``passes`` only affect how the work is
    partitioned, never the result: each extra pass rescans the corpus and reduces peak shuffle storage.

    Null text stays null and has no words. Rows with a null id neither lose words nor cause removals. Rows that share an
    id are deduplicated first, keeping the one with the greatest text. An empty corpus returns an empty result.
    """
    if min(window, minimiser, passes) < 1:
        raise ValueError(
            "windows and minimisers need at least one word, and there must be a pass"
        )
    docs = corpus.deduplicate_by_id(docs)
    join_key, starts, ends = (
        corpus.temp_column_name(docs, name) for name in ("key", "starts", "ends")
    )
    spans_df = _find_repeated_spans(docs, window, min(minimiser, window), passes)
    # A document has no more spans than words, so the collected lists are bounded by its length.
    grouped_df = spans_df.groupBy(col("doc_id").alias(join_key)).agg(
        collect_list("start").alias(starts), collect_list("end").alias(ends)
    )
    removals_df = write_checkpoint(
        grouped_df.select(
            join_key, sort_array(starts).alias(starts), sort_array(ends).alias(ends)
        )
    )
    joined_df = docs.join(
        removals_df.hint("shuffle_hash"), col("doc_id") == col(join_key), "left"
    )
    input_cols = col("text").cast("string"), col(starts), col(ends)
    deduped_df = corpus.with_batch_columns(
        joined_df,
        _remove_spans,
        "text string, n_words bigint, n_removed bigint",
        *input_cols,
    )
    return deduped_df.drop(join_key, starts, ends)


def _find_repeated_spans(
    docs: DataFrame, window: int, minimiser: int, passes: int
) -> DataFrame:
    """Return word ranges, possibly overlapping, that together cover all duplicate windows."""
    prepare_executors(docs.sparkSession)
    text = col("text").cast("string").alias("text")
    texts = docs.select(corpus.doc_id(), text).dropna()
    input_bytes = (
        sizing.get_input_bytes(texts)
        or texts.agg(F.sum(octet_length("text"))).first()[0]
        or 0
    )
    buckets = parcels.bucket_count(
        docs.sparkSession, input_bytes * WORKING_BYTES_PER_STORED_BYTE // passes
    )
    counts_df = texts.mapInArrow(
        partial(_count_minimisers, window=window, minimiser=minimiser),
        hot_values.SCHEMA,
    )
    hot = docs.sparkSession.sparkContext.broadcast(
        hot_values.select_hot_values(counts_df, HOT_SUPER_KMERS)[0]
    )
    emit_kmers = partial(
        _emit_super_kmers,
        window=window,
        minimiser=minimiser,
        hot=hot,
        buckets=buckets,
        passes=passes,
    )
    find_duplicates = partial(_find_bucket_repeats, window=window)

    def run_pass(turn: int) -> DataFrame:
        blocks_df = texts.mapInArrow(partial(emit_kmers, turn=turn), parcels.SCHEMA)
        return write_checkpoint(
            parcels.map_buckets(
                blocks_df, buckets, find_duplicates, "doc_id long, start int, end int"
            )
        )

    return reduce(DataFrame.union, map(run_pass, range(passes)))


@dataclass(frozen=True)
class _SuperKmers:
    """Document spans and their text, with words joined by single spaces."""

    spans: np.ndarray
    strings: pa.Array

    @classmethod
    def unpack(cls, received: Sequence[ShuffleBlock]) -> _SuperKmers:
        spans = np.frombuffer(b"".join(block.records for block in received), _SPAN)
        return cls(
            spans,
            binary_array(
                b"".join(block.strings for block in received),
                lengths_to_offsets(spans["n_bytes"]),
            ),
        )

    def as_parcel(self) -> ShuffleBlock:
        return ShuffleBlock(
            self.spans.tobytes(), flatten_strings(self.strings)[0].tobytes()
        )

    def where(self, mask: np.ndarray) -> _SuperKmers:
        return _SuperKmers(self.spans[mask], self.strings.filter(mask))

    def is_repeat(self) -> np.ndarray:
        """Return a mask of fully duplicated spans. Spans without a string were already flagged on the map side."""
        codes = self.strings.dictionary_encode().indices.to_numpy()
        return _has_earlier_document(codes, self.spans["doc_id"]) | (
            self.spans["n_bytes"] == 0
        )

    def repeated_windows(self, window: int) -> np.ndarray:
        """Return merged spans of duplicate windows. Sort by hash to exclude unique ones, then sort the rest by bytes."""
        words = Words.split(self.strings, WHITESPACE_SEPARATED)
        span_indices, first_words = words.windows(window)
        hashes = window_hashes(words.hashes(), range(window))[first_words]
        order = np.argsort(hashes)
        counts = np.diff(run_offsets(hashes[order]))
        candidates = order[np.repeat(counts > 1, counts)]
        span_indices = span_indices[candidates]
        first_words = first_words[candidates]
        spans = self.spans[span_indices]
        spans["start"] += first_words - words.first[span_indices]
        spans["end"] = spans["start"] + window
        codes = pc.rank(
            words.passages(first_words, window), tiebreaker="dense"
        ).to_numpy()
        return _merged(spans[_has_earlier_document(codes, spans["doc_id"])])


def _compute_minimisers(
    word_hashes: np.ndarray, window: int, minimiser: int
) -> np.ndarray:
    """Return the minimiser of the window starting at each word."""
    ngram_hashes = window_hashes(word_hashes, range(minimiser))
    min_hashes = ngram_hashes.copy()
    for shift in range(1, window - minimiser + 1):
        np.minimum(min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift])
    return min_hashes


def _count_minimisers(
    batches: Iterator[pa.RecordBatch], window: int, minimiser: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = Words.split(batch["text"], WHITESPACE_SEPARATED)
        doc_indices, first_words = words.windows(window)
        keys = _compute_minimisers(words.hashes(), window, minimiser)[first_words]
        yield hot_values.find_batch_duplicates(
            keys[run_offsets(keys, doc_indices)[:-1]]
        )


def _emit_super_kmers(
    batches: Iterator[pa.RecordBatch],
    window: int,
    minimiser: int,
    hot: Broadcast,
    buckets: int,
    passes: int = 1,
    turn: int = 0,
) -> Iterator[pa.RecordBatch]:
    """Emit the super-k-mers for one pass, deduplicating map-side so a hot passage is shuffled only once per batch."""
    for batch in batches:
        words = Words.split(batch["text"], WHITESPACE_SEPARATED).single_spaced()
        (doc_indices, first_words), hashes = words.windows(window), words.hashes()
        keys = _compute_minimisers(hashes, window, minimiser)[first_words]
        if (is_hot := hot_values.find_hot_indices(hot.value, keys) >= 0).any():
            keys[is_hot] = window_hashes(hashes, range(window))[first_words[is_hot]]
        runs = run_offsets(keys, doc_indices)
        in_pass = keys[runs[:-1]] % np.uint64(passes) == turn
        run_starts = runs[:-1][in_pass]
        lengths = np.diff(runs)[in_pass] + window - 1
        doc_indices = doc_indices[run_starts]
        first_words = first_words[run_starts]

        strings = words.passages(first_words, lengths)
        spans = np.empty(len(doc_indices), _SPAN)
        spans["doc_id"] = batch["doc_id"].to_numpy()[doc_indices]
        spans["start"] = first_words - words.first[doc_indices]
        spans["end"] = spans["start"] + lengths
        spans["n_bytes"] = pc.binary_length(strings)

        is_repeat = _SuperKmers(spans, strings).is_repeat()
        bucket_ids = parcels.assign_buckets(keys[run_starts], buckets)
        duplicate_spans = _merged(spans[is_repeat])
        yield parcels.serialize_blocks(
            bucket_ids[~is_repeat], spans[~is_repeat], strings.filter(~is_repeat)
        )
        yield parcels.serialize_blocks(
            parcels.assign_buckets(duplicate_spans["doc_id"], buckets), duplicate_spans
        )


def _find_bucket_repeats(
    received: Iterator[ShuffleBlock], window: int
) -> Iterator[pa.RecordBatch]:
    buffer, free_bytes = [], HELD_BYTES
    for block in received:
        buffer.append(block)
        free_bytes -= len(block.records) + len(block.strings)
        if free_bytes < 0:
            duplicate_spans, distinct_kmers = _split_off_repeats(buffer)
            yield _spans_to_batch(duplicate_spans)
            buffer = [distinct_kmers.as_parcel()]
            free_bytes = max(HELD_BYTES, distinct_kmers.strings.nbytes)
    duplicate_spans, distinct_kmers = _split_off_repeats(buffer)
    yield _spans_to_batch(
        np.concatenate([duplicate_spans, distinct_kmers.repeated_windows(window)])
    )


def _split_off_repeats(held: Sequence[ShuffleBlock]) -> tuple[np.ndarray, _SuperKmers]:
    kmers = _SuperKmers.unpack(held)
    is_repeat = kmers.is_repeat()
    return kmers.spans[is_repeat], kmers.where(~is_repeat)


def _has_earlier_document(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(len(codes) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, np.ascontiguousarray(doc_ids))
    return doc_ids > min_doc_ids[codes]


def _merged(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans within each document. Spans consist of different windows, so they are never nested."""
    spans = spans[np.lexsort((spans["start"], spans["doc_id"]))]
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = (spans["doc_id"][1:] != spans["doc_id"][:-1]) | (
        spans["start"][1:] > spans["end"][:-1]
    )
    merged = spans[is_boundary[:-1]]
    merged["end"], merged["n_bytes"] = spans["end"][is_boundary[1:]], 0
    return merged


def _spans_to_batch(spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(spans[name]) for name in ("doc_id", "start", "end")}
    )


def _remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    filled = texts.fill_null("")
    words, (data, offsets) = Words.split(filled, WHITESPACE_SEPARATED), flatten_strings(
        filled
    )

    def count_bounds_per_word(bounds: pa.Array) -> np.ndarray:
        first_words = np.repeat(
            words.first[:-1], bounds.value_lengths().fill_null(0).to_numpy()
        )
        return np.bincount(
            first_words + bounds.flatten().to_numpy(), minlength=len(words.starts) + 1
        )

    removed_words = np.flatnonzero(
        np.cumsum(count_bounds_per_word(starts) - count_bounds_per_word(ends))
    )
    doc_indices = np.searchsorted(words.first, removed_words, side="right") - 1
    # ``words.data`` has one extra space after each text, so subtract the document index to get the original offsets.
    byte_starts = words.starts[removed_words] - doc_indices
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[removed_words + 1] - doc_indices,
        offsets[doc_indices + 1],
    )
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    n_removed_bytes = np.bincount(
        doc_indices, byte_ends - byte_starts, len(texts)
    ).astype(np.int64)
    deduped = (
        binary_array(data[keep_mask], offsets - lengths_to_offsets(n_removed_bytes))
        .view(pa.large_string())
        .cast(texts.type)
    )
    return struct_array(
        text=pc.if_else(texts.is_valid(), deduped, texts),
        n_words=words.counts,
        n_removed=np.bincount(doc_indices, minlength=len(texts)),
    )
