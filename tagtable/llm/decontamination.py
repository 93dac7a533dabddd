"""Detect benchmark passages in training text using spaced seeds, allowing for word substitutions.

Spaced seeds come from sequence search (Ma, Tromp and Li, "PatternHunter", 2002). A mask such as ``1111011`` hashes the
words at its ``1`` positions and ignores the rest. Document seeds are joined with benchmark seeds, and each hit is
verified against the surrounding words.

Words are lowercased runs of letters and digits, compared by 64-bit hash. Null text has no words. Rows that share a
``doc_id`` are evaluated together, as are all rows with a null id. An empty benchmark flags no documents.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    count_distinct,
    exists,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tagtable import sizing
from tagtable.functions.columns import coalesce_zero
from tagtable.llm import corpus
from tagtable.llm.arrays import list_array
from tagtable.llm.runtime import prepare_executors, write_checkpoint
from tagtable.llm.words import ALPHANUMERIC_LOWER, Words, window_hashes
from tagtable.operators.skew import join_dimension

# A Bloom filter of benchmark seeds, at most 16 MiB, drops most non-matching document seeds before the join.
MAX_FILTER_CELLS = 2**21
_BITS_PER_SEED = 4

_SEEDS_PER_BATCH = 2**15

_OTHER_PUNCTUATION = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class OverlapRule:
    """Criteria for an overlap: ``window`` aligned words must match with at most ``substitutions`` mismatches.

    Benchmark items too short for that must match in full, and items with fewer than ``least_words`` words are ignored.
    The masks are validated against every combination of substitution positions, so there are no false negatives.
    """

    window: int = 13
    substitutions: int = 2
    least_words: int = 8
    masks: tuple[str, ...] = ("1111011", "111001011")

    def __post_init__(self) -> None:
        if not all(
            mask.strip("0") == mask and set(mask) <= {"0", "1"} and mask
            for mask in self.masks
        ):
            raise ValueError("a mask is made of 0 and 1, and starts and ends with 1")
        if self.shortest_mask > self.least_words or self.context_words > 63:
            raise ValueError(
                "some mask must fit into least_words, and the window must be short"
            )
        placements = [
            {shift + p for p in positions}
            for positions in self.ones
            for shift in range(self.window - positions[-1])
        ]
        for mismatches in itertools.combinations(
            range(self.window), self.substitutions
        ):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss an overlap whose words {mismatches} differ"
                )

    @property
    def ones(self) -> list[list[int]]:
        return [
            [position for position, bit in enumerate(mask) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def words_before(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - self.shortest_mask

    @property
    def context_words(self) -> int:
        return self.words_before + self.window


DEFAULT_RULE = OverlapRule()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per overlapping alignment of a document with a benchmark item (``item_id``, ``text``).

    The verified seeds span word offsets ``start`` to ``end`` in the document and begin at ``item_start`` in the item.
    """
    prepare_executors(docs.sparkSession)
    item_id = col("item_id").cast("bigint")
    item_seeds_df = write_checkpoint(
        _extract_seeds(
            benchmark.select(item_id, corpus.sanitized_text()).distinct(), rule
        )
    )
    seed_filter = docs.sparkSession.sparkContext.broadcast(
        _build_seed_filter(item_seeds_df)
    )
    candidates_df = _extract_seeds(
        docs.select(corpus.doc_id(), corpus.sanitized_text()), rule, seed_filter
    )
    if not sizing.is_small(item_seeds_df):
        # With a large benchmark, the join reads the candidates twice, first to detect hot keys.
        candidates_df = write_checkpoint(candidates_df)

    def prepare_join_side(seeds_df: DataFrame, alias: str) -> DataFrame:
        return seeds_df.select(
            "mask",
            "seed",
            struct("owner", "n_words", "start", "end", "context").alias(alias),
        )

    doc, item = col("doc"), col("item")
    hits_df = join_dimension(
        prepare_join_side(candidates_df, "doc"),
        prepare_join_side(item_seeds_df, "item"),
        ["mask", "seed"],
    )
    verified_df = hits_df.where(_is_overlap(doc, item, rule))
    shift = (item.start - doc.start).alias("shift")
    by_alignment = verified_df.groupBy(
        doc.owner.alias("doc_id"), item.owner.alias("item_id"), shift
    )
    spans_df = by_alignment.agg(
        F.min(doc.start).alias("start"), F.max(doc.end).alias("end")
    )
    return spans_df.select(
        "doc_id",
        "item_id",
        "start",
        "end",
        (col("start") + col("shift")).alias("item_start"),
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` (items matched) and ``longest_overlap`` in words."""
    doc_stats_df = (
        find_overlaps(docs, benchmark, rule)
        .groupBy(col("doc_id").alias("key"))
        .agg(
            count_distinct(struct("item_id")).alias("n"),
            F.max(col("end") - col("start")).alias("longest"),
        )
    )
    joined_df = docs.select(corpus.doc_id()).join(
        doc_stats_df, col("doc_id").eqNullSafe(col("key")), "left"
    )
    return joined_df.select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        coalesce_zero("n").alias("n_items"),
        coalesce_zero("longest").alias("longest_overlap"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Drop documents that overlap any benchmark item and return the remaining rows unchanged."""
    return corpus.exclude_doc_ids(docs, find_overlaps(docs, benchmark, rule))


def _extract_seeds(
    texts_df: DataFrame, rule: OverlapRule, seed_filter: Broadcast | None = None
) -> DataFrame:
    """Extract seeds from (id, text) rows, applying ``seed_filter`` if given.

    ``context`` holds the hashes of the surrounding words, padded with nulls beyond the text boundaries.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in (batch.columns for batch in batches):
            normalized = pc.replace_substring_regex(
                pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
            )
            words = Words.split(normalized, ALPHANUMERIC_LOWER)
            hashes = words.hashes()
            for mask_index, positions in enumerate(rule.ones):
                row_indices, starts = words.windows(positions[-1] + 1)
                seeds = window_hashes(hashes, positions).view(np.int64)[starts]
                seed_indices = (
                    np.arange(len(seeds))
                    if seed_filter is None
                    else _probe_seed_filter(seeds, seed_filter.value)
                )
                for chunk in np.array_split(
                    seed_indices, len(seed_indices) // _SEEDS_PER_BATCH + 1
                ):
                    chunk_rows = row_indices[chunk]
                    chunk_starts = starts[chunk] - words.first[row_indices[chunk]]
                    yield pa.record_batch(
                        {
                            "owner": ids.take(chunk_rows),
                            "n_words": words.counts[chunk_rows],
                            "mask": np.full(len(chunk), mask_index),
                            "seed": seeds[chunk],
                            "start": chunk_starts,
                            "end": chunk_starts + positions[-1] + 1,
                            "context": _extract_contexts(
                                words, hashes, chunk_rows, chunk_starts, rule
                            ),
                        }
                    )

    schema = "owner long, n_words long, mask long, seed long, start long, end long, context array<long>"
    return texts_df.mapInArrow(extract, schema)


def _extract_contexts(
    words: Words,
    hashes: np.ndarray,
    row_indices: np.ndarray,
    starts: np.ndarray,
    rule: OverlapRule,
) -> pa.Array:
    positions = starts[:, None] + np.arange(-rule.words_before, rule.window)
    out_of_bounds = (positions < 0) | (positions >= words.counts[row_indices, None])
    values = hashes.view(np.int64).take(
        positions + words.first[row_indices, None], mode="clip"
    )
    return list_array(
        pa.array(values.ravel(), mask=out_of_bounds.ravel()),
        np.arange(len(starts) + 1) * positions.shape[1],
    )


def _build_seed_filter(seeds_df: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter: a seed's low bits select a 64-bit cell and its high bits select the bits to set.

    A very large benchmark only raises the false positive rate, so more seeds reach the join.
    """
    n_cells = min(MAX_FILTER_CELLS, 2 ** (2 * seeds_df.count()).bit_length())
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {32 + 6 * n}) & 63))"
        for n in range(_BITS_PER_SEED)
    )
    nonzero_cells = (
        seeds_df.groupBy(col("seed").bitwiseAND(n_cells - 1))
        .agg(bit_or(expr(bitmask_sql)))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return cells


def _probe_seed_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds whose bits are all set in the Bloom filter."""
    seed_cells = cells[seeds & (len(cells) - 1)]
    indices = np.flatnonzero(seed_cells)
    for n in range(_BITS_PER_SEED):
        indices = indices[
            (seed_cells[indices] >> ((seeds[indices] >> (32 + 6 * n)) & 63)) & 1 == 1
        ]
    return indices


def _is_overlap(doc: Column, item: Column, rule: OverlapRule) -> Column:
    """Return whether any window around a seed hit has enough matching words."""
    match_bits = (
        when(doc.context[i] == item.context[i], 1 << i).otherwise(0)
        for i in range(rule.context_words)
    )
    window_masks = [
        ((1 << rule.window) - 1) << shift for shift in range(rule.words_before + 1)
    ]
    min_matches = greatest(
        least(item.n_words, lit(rule.window - rule.substitutions)),
        lit(rule.least_words),
    )

    def has_enough_matches(match_mask: Column) -> Column:
        return (
            greatest(
                lit(0),
                *(bit_count(match_mask.bitwiseAND(mask)) for mask in window_masks),
            )
            >= min_matches
        )

    # Wrap the bitmask in a single-element array so it is evaluated only once, even inside a join condition.
    return exists(
        array(reduce(add, match_bits, lit(0).cast("bigint"))), has_enough_matches
    )
