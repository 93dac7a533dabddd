"""Exact top-k inner-product search with vector-approximation files (VA-files).

The method is from Weber, Schek and Blott, "A quantitative analysis and performance study for similarity-search methods
in high-dimensional spaces" (VLDB 1998). Each dimension is quantised into a few equal-frequency bins, and a vector is
approximated by its grid cell. Scanning the cells gives a lower and an upper bound for every score. Candidates are then
scored exactly in descending order of upper bound (the paper's minimum distance) until no other can enter the top k.

The index is stored in blocks, each with its own bins. A task searches several blocks, one at a time, for one query
batch, so memory is bounded for any number of vectors or queries. The per-block results are merged for each query.

Vectors are arrays of integers. A vector is dropped if it is null, contains a null, has no id, or has a norm so large
that a score could overflow 64 bits. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the greatest
vector. The result is empty if there are no queries or no vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tagtable import sizing
from tagtable.llm.arrays import list_array
from tagtable.llm.runtime import prepare_executors, write_checkpoint

BITS_PER_DIMENSION = 5
BLOCK_VECTORS = 4096
BLOCKS_PER_TASK = 64

_MAX_SQUARED_NORM = 2.0**62
_QUERIES_PER_SCAN = 128
_BLOCK_SCHEMA = "block int, ids array<long>, vectors array<array<long>>, cells binary, lows binary, highs binary"


def to_fixed_point(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null where it is not finite or overflows 64 bits."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(scaled, lambda x: when(F.abs(x) < 2.0**63, floor(x)))


@dataclass(frozen=True)
class ApproximationFile:
    """A VA-file index of ``n_blocks`` blocks. ``blocks`` has one row per block and can be stored like any table."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        bits: int = BITS_PER_DIMENSION,
        block_vectors: int = BLOCK_VECTORS,
    ) -> ApproximationFile:
        """Build the index from ``vec_id`` and ``vector``, quantising each dimension to 1 to 8 ``bits``."""
        if not 1 <= bits <= 8:
            raise ValueError("a dimension takes 1 to 8 bits")

        def quantise_block(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("vec_id").combine_chunks().to_batches()[0]
            cells, bin_mins, bin_maxes = _quantise(_as_matrix(rows["vector"]), 2**bits)
            return pa.table(
                {
                    "block": rows["block"][:1],
                    "ids": list_array(rows["vec_id"], [0, len(rows)]),
                    "vectors": list_array(rows["vector"], [0, len(rows)]),
                    "cells": [cells.tobytes()],
                    "lows": [bin_mins.tobytes()],
                    "highs": [bin_maxes.tobytes()],
                }
            )

        prepare_executors(vectors.sparkSession)
        bucketed, n_blocks = _assign_blocks(vectors, block_vectors)
        return cls(
            write_checkpoint(
                bucketed.groupBy("block").applyInArrow(quantise_block, _BLOCK_SCHEMA)
            ),
            n_blocks,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        skip_own_id: bool = True,
        block_queries: int = BLOCK_VECTORS,
    ) -> DataFrame:
        """Find the top ``k`` inner products for each query (``vec_id``, ``vector``), or all if there are fewer.

        Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties go to the smaller ``vec_id``.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        bucketed, n_batches = _assign_blocks(queries, block_queries)
        batches = bucketed.groupBy(col("block").alias("batch")).agg(
            collect_list(struct("vec_id", "vector")).alias("queries")
        )
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        n_shards = min(
            self.n_blocks,
            max(
                math.ceil(parallelism / n_batches),
                math.ceil(self.n_blocks / BLOCKS_PER_TASK),
            ),
        )

        def replicate(df: DataFrame, index_col: str, n_copies: int) -> DataFrame:
            replicated = df.withColumn(
                index_col, explode(sequence(lit(0), lit(n_copies - 1)))
            )
            return replicated.repartition(
                min(sizing.MAX_TASKS, 2 * n_shards * n_batches), "lane", "batch"
            )

        def search_tiles(tiles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile in (row for batch in tiles for row in batch.to_struct_array()):
                yield from _search_tile(tile, k, skip_own_id)

        blocks = replicate(
            self.blocks.withColumn("lane", col("block") % n_shards), "batch", n_batches
        )
        tiles = blocks.join(
            replicate(batches, "lane", n_shards).hint("merge"), ["lane", "batch"]
        )
        candidates = tiles.mapInArrow(
            search_tiles, "query_id long, vec_id long, score long"
        )
        # Spark limits each task's output to the top k per query before this window's shuffle.
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)


def _assign_blocks(vectors: DataFrame, block_size: int) -> tuple[DataFrame, int]:
    """Deduplicate valid vectors by id and hash each id to a ``block``. Return the rows and the number of blocks."""
    n_blocks = max(1, math.ceil(vectors.count() / block_size))
    df = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid = df.where(col("vec_id").isNotNull() & (squared_norm < _MAX_SQUARED_NORM))
    deduplicated = valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return (
        deduplicated.withColumn(
            "block", pmod(xxhash64("vec_id"), lit(n_blocks)).cast("int")
        ),
        n_blocks,
    )


def _as_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert lists to zero-padded matrix rows, truncated at ``width``, beyond which the other operand is all zeros."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _quantise(
    matrix: np.ndarray, n_bins: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each component's bin index, and the minimum and maximum of every bin in every dimension."""
    order = np.argsort(matrix, axis=0)
    sorted_values = np.take_along_axis(matrix, order, axis=0)
    bin_by_rank = np.arange(len(matrix)) * n_bins // len(matrix)
    cells = np.empty(matrix.shape, np.uint8)
    np.put_along_axis(cells, order, bin_by_rank[:, None], axis=0)
    bin_offsets = np.searchsorted(bin_by_rank, np.arange(n_bins + 1))
    return (
        cells,
        sorted_values.take(bin_offsets[:-1], axis=0, mode="clip"),
        sorted_values[bin_offsets[1:] - 1],
    )


def _search_tile(
    tile: pa.StructScalar, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    ids = tile["ids"].values.to_numpy()
    vectors = _as_matrix(tile["vectors"].values)
    query_ids, query_vectors = tile["queries"].values.flatten()
    query_ids = query_ids.to_numpy()
    queries = _as_matrix(query_vectors, vectors.shape[1])
    cells = np.frombuffer(tile["cells"].as_buffer(), np.uint8).reshape(vectors.shape)
    low, high = (
        np.take_along_axis(
            np.frombuffer(tile[name].as_buffer(), np.int64).reshape(
                -1, vectors.shape[1]
            ),
            cells,
            axis=0,
        )
        for name in ("lows", "highs")
    )
    centres = (high + low).T / 2
    radii = (high - low).T / 2
    # Bounds are computed in double precision, so widen them by more than their rounding error.
    radii += 1e-12 * vectors.shape[1] * (np.abs(centres) + radii)

    for start in range(0, len(queries), _QUERIES_PER_SCAN):
        chunk_ids, chunk = (
            query_ids[start : start + _QUERIES_PER_SCAN],
            queries[start : start + _QUERIES_PER_SCAN],
        )
        estimates, margins = chunk @ centres, np.abs(chunk) @ radii
        if skip_own_id:
            estimates[chunk_ids[:, None] == ids] = -np.inf
        results = [
            _rerank_exact(vectors, *args, k)
            for args in zip(
                chunk, estimates - margins, estimates + margins, strict=True
            )
        ]
        indices, scores = map(np.concatenate, zip(*results, strict=True))
        match_counts = [len(match_indices) for match_indices, _ in results]
        yield pa.record_batch(
            {
                "query_id": np.repeat(chunk_ids, match_counts),
                "vec_id": ids[indices],
                "score": scores,
            }
        )


def _rerank_exact(
    vectors: np.ndarray,
    query: np.ndarray,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Score candidates by descending upper bound, in growing batches, until the k-th score exceeds the next bound."""
    k = min(k, len(vectors))
    candidates = np.flatnonzero(
        (upper_bounds >= np.partition(lower_bounds, -k)[-k]) & (upper_bounds > -np.inf)
    )
    candidates = candidates[np.argsort(-upper_bounds[candidates])]
    indices = candidates[:0]
    scores = np.empty(0, np.int64)
    n_scored = 0
    while n_scored < len(candidates) and (
        len(indices) < k or upper_bounds[candidates[n_scored]] >= scores[-1]
    ):
        batch = candidates[n_scored : 2 * n_scored + k]
        indices = np.concatenate([indices, batch])
        scores = np.concatenate([scores, vectors[batch] @ query])
        top_k = np.lexsort((indices, -scores))[:k]
        indices = indices[top_k]
        scores = scores[top_k]
        n_scored = n_scored + len(batch)
    return indices, scores
