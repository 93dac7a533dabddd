"""Represent documents as sets of word shingles, sorted in a global order that is partitioned into fragments.

A shingle is identified by a 56-bit fingerprint. Its *rank* is the fingerprint prefixed with the bit length of its
document frequency, so sorting by rank puts rare shingles first. The leading bits of the rank identify its *fragment*,
and the part of a set that falls into one fragment is a *segment*.
"""

import itertools
from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, shiftright

from tagtable.llm import hot_values, parcels
from tagtable.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tagtable.llm.parcels import RecordShuffle
from tagtable.llm.words import WHITESPACE_SEPARATED_LOWER, Words, window_hashes

FINGERPRINT_BITS = 56

# Each frequency class is split into four fragments.
FRAGMENT_SHIFT = FINGERPRINT_BITS - 2

WORKING_BYTES_PER_SHINGLE = 128

# Shingles with at least this document frequency are counted up front, so their postings don't skew a single bucket.
HOT_DOCUMENTS = 1_000

_POSTING = np.dtype([("value", "<i8"), ("doc_id", "<i8")])


def summarize_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each document's ``n_shingles`` and a 128-bit ``digest`` of its shingle set.

    The same pass counts shingles that are frequent within a batch and stores them in ``crowded`` on its last row.
    """

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints, offsets = _shingle_sets(batch["text"], shingle_words)
            digests = [
                xxhash.xxh3_128_digest(fingerprints[a:b])
                for a, b in itertools.pairwise(offsets.tolist())
            ]
            hot_candidates = hot_values.find_batch_duplicates(
                fingerprints
            ).to_struct_array()
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(digests, pa.binary()),
                    "crowded": list_array(
                        hot_candidates,
                        np.append(np.zeros(len(batch), int), len(hot_candidates)),
                    ),
                }
            )

    schema = f"doc_id long, n_shingles long, digest binary, crowded array<struct<{hot_values.SCHEMA}>>"
    return texts.mapInArrow(summarize_batches, schema)


def segment_sets(
    texts: DataFrame,
    described: DataFrame,
    wanted: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    passes: int,
) -> DataFrame:
    """Split the shingle sets of the documents in ``wanted`` into ``segments`` of ascending ranks.

    Shingles unique to one document cannot contribute to an overlap and are dropped, as are sets with too few shared
    shingles to reach the threshold. ``size`` still counts all shingles. ``commonness`` is their mean frequency class.

    Counting is split into ``passes``, each of which frees its shuffle files before the next one starts.
    """
    spark = texts.sparkSession
    valid_df = texts.where(col("doc_id").isNotNull())
    working_bytes = (
        described.agg(F.sum("n_shingles")).first()[0] or 0
    ) * WORKING_BYTES_PER_SHINGLE
    count_shuffle = RecordShuffle.plan(
        spark, _POSTING, _shuffle_keys, working_bytes // passes
    )
    doc_shuffle = RecordShuffle.plan(
        spark, _POSTING, itemgetter("doc_id"), working_bytes
    )
    hot = spark.sparkContext.broadcast(
        hot_values.select_hot_values(described.select(inline("crowded")), HOT_DOCUMENTS)
    )

    def run_pass(turn: int) -> DataFrame:
        build_postings = partial(
            _build_postings,
            shingle_words=shingle_words,
            hot=hot,
            passes=passes,
            turn=turn,
        )
        blocks_df = valid_df.mapInArrow(
            lambda batches: count_shuffle.send(map(build_postings, batches)),
            parcels.SCHEMA,
        )
        ranks_df = count_shuffle.receive(
            blocks_df,
            lambda buckets: doc_shuffle.send(map(_rank_postings, buckets)),
            parcels.SCHEMA,
        )
        return parcels.write_blocks(ranks_df)

    sizes_df = wanted.select("doc_id", "n_shingles")
    requests_df = sizes_df.mapInArrow(
        lambda batches: doc_shuffle.send(map(_build_set_requests, batches)),
        parcels.SCHEMA,
    )
    doc_blocks_df = reduce(DataFrame.union, map(run_pass, range(passes)), requests_df)
    schema = "doc_id long, size long, commonness double, segments array<array<long>>"
    return doc_shuffle.receive(
        doc_blocks_df,
        lambda buckets: (_assemble_sets(bucket, threshold) for bucket in buckets),
        schema,
    )


def get_fragment_id(segment: Column) -> Column:
    return shiftright(segment[0], FRAGMENT_SHIFT)


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct fingerprints of each text as a flat array, along with per-text offsets."""
    words = Words.split(texts, WHITESPACE_SEPARATED_LOWER)
    word_hashes, counts = words.hashes(), words.counts
    hashes = window_hashes(word_hashes, range(shingle_words))
    for count in np.unique(counts[(counts > 0) & (counts < shingle_words)]):
        word_indices = concat_ranges(
            words.first[:-1][counts == count], counts[counts == count]
        )
        hashes[word_indices] = window_hashes(word_hashes[word_indices], range(count))
    n_shingles = np.maximum(counts - shingle_words + 1, counts > 0)
    fingerprints = (
        hashes[concat_ranges(words.first[:-1], n_shingles)]
        >> np.uint64(64 - FINGERPRINT_BITS)
    ).view(np.int64)
    offsets = lengths_to_offsets(n_shingles)
    for start, end in itertools.pairwise(offsets.tolist()):
        fingerprints[start:end].sort()
    distinct_indices = run_offsets(
        fingerprints, np.repeat(np.arange(len(texts)), n_shingles)
    )[:-1]
    return fingerprints[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _encode_rank(fingerprints: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
    return fingerprints | (np.frexp(doc_freqs)[1].astype(np.int64) << FINGERPRINT_BITS)


def _is_rank(values: np.ndarray) -> np.ndarray:
    return values >= 2**FINGERPRINT_BITS


def _as_postings(values: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    postings = np.empty(len(values), _POSTING)
    postings["value"], postings["doc_id"] = values, doc_ids
    return postings


def _build_postings(
    batch: pa.RecordBatch, shingle_words: int, hot: Broadcast, passes: int, turn: int
) -> np.ndarray:
    """Build the postings for one pass, converting hot fingerprints to ranks before the shuffle.

    Hot fingerprint counts are lower bounds, which can affect the global order but not the results.
    """
    values, offsets = _shingle_sets(batch["text"], shingle_words)
    pass_indices = np.flatnonzero(values % passes == turn)
    values = values[pass_indices]
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))[pass_indices]
    hot_fingerprints, hot_doc_freqs = hot.value
    hot_indices = hot_values.find_hot_indices(hot_fingerprints, values)
    is_hot = hot_indices >= 0
    values[is_hot] = _encode_rank(values[is_hot], hot_doc_freqs[hot_indices[is_hot]])
    return _as_postings(values, doc_ids)


def _shuffle_keys(postings: np.ndarray) -> np.ndarray:
    """Return each posting's partition key: its fingerprint, or ``doc_id`` if it is hot and so already counted."""
    return np.where(_is_rank(postings["value"]), postings["doc_id"], postings["value"])


def _rank_postings(postings: np.ndarray) -> np.ndarray:
    """Count a bucket's fingerprints, drop those unique to one document and convert the rest to ranks."""
    values = postings["value"].copy()
    _, codes, counts = np.unique(values, return_inverse=True, return_counts=True)
    doc_freqs = counts[codes]
    is_rank = _is_rank(values)
    shared = np.flatnonzero(is_rank | (doc_freqs > 1))
    ranks = np.where(
        is_rank[shared], values[shared], _encode_rank(values[shared], doc_freqs[shared])
    )
    return _as_postings(ranks, postings["doc_id"][shared])


def _build_set_requests(batch: pa.RecordBatch) -> np.ndarray:
    """Build a header posting per requested document with its set size, negated so that it sorts before the ranks."""
    return _as_postings(-batch["n_shingles"].to_numpy(), batch["doc_id"].to_numpy())


def _assemble_sets(postings: np.ndarray, threshold: Fraction) -> pa.RecordBatch:
    order = np.lexsort((postings["value"], postings["doc_id"]))
    values = postings["value"][order]
    doc_ids = postings["doc_id"][order]
    doc_offsets = run_offsets(doc_ids)
    doc_starts = doc_offsets[:-1]
    n_shared = np.diff(doc_offsets) - 1
    sizes = -values[doc_starts]
    is_candidate = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )
    doc_starts = doc_starts[is_candidate]
    n_shared = n_shared[is_candidate]
    sizes = sizes[is_candidate]

    ranks = values[concat_ranges(doc_starts + 1, n_shared)]
    doc_indices = np.repeat(np.arange(len(doc_starts)), n_shared)
    segment_offsets = run_offsets(ranks >> FRAGMENT_SHIFT, doc_indices)
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_starts],
            "size": sizes,
            "commonness": np.bincount(
                doc_indices, ranks >> FINGERPRINT_BITS, len(doc_starts)
            )
            / sizes,
            "segments": list_array(
                list_array(ranks, segment_offsets),
                np.searchsorted(segment_offsets, lengths_to_offsets(n_shared)),
            ),
        }
    )
