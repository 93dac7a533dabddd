"""Tests for vector approximation file (VA-file) search against brute-force scoring."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tagtable.llm import vector_search
from tagtable.llm.vector_search import ApproximationFile, to_fixed_point
from tests.compare import collect_sorted_rows
from tests.helpers import frame, get_physical_plan
from tests.llm.samples import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(rows, queries, k):
    results = []
    for query_id, query in sorted(queries):
        candidates = {
            vec_id: vector for vec_id, vector in sorted(rows) if vec_id != query_id
        }
        scores = {
            vec_id: sum(
                a * b for a, b in itertools.zip_longest(query, vector, fillvalue=0)
            )
            for vec_id, vector in candidates.items()
        }
        top_k = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:k]
        results += [(query_id, rank, *item) for rank, item in enumerate(top_k, 1)]
    return results


@pytest.mark.parametrize(
    ("bits", "block_vectors", "extent"), [(5, 4096, 100), (1, 40, 1), (8, 150, 2**28)]
)
def test_matches_brute_force_with_ties_duplicates_and_ragged_vectors(
    spark, bits, block_vectors, extent
):
    rng = random.Random(bits)
    rows = [
        (n, [rng.randint(-extent, extent) for _ in range(rng.choice([12, 12, 12, 5]))])
        for n in range(-50, 250)
    ]
    rows += [(n, rows[0][1]) for n in range(250, 400)] + [
        (400, [0] * 12),
        (410, []),
        (420, [1] * 20),
    ]
    queries = [row for row in rows if row[0] % 10 == 0]
    rows += rows[:20] + [(1, [extent] * length) for length in range(6, 13)]
    invalid_rows = [
        (None, [9] * 12),
        (500, None),
        (510, [1, None]),
        (520, [2**40] * 12),
    ]
    vectors_df = with_conflicting_columns(
        frame(spark, VECTORS_SCHEMA, rows + invalid_rows), "block"
    )

    index = ApproximationFile.build(vectors_df, bits, block_vectors)
    result_df = index.search(
        vectors_df.where(col("vec_id") % 10 == 0), k=5, block_queries=20
    )

    assert collect_sorted_rows(result_df) == brute_force_top_k(rows, queries, 5)
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)


def test_fewer_rows_than_k_and_empty_tables(spark):
    vectors_df = frame(spark, VECTORS_SCHEMA, [(1, [2]), (2, [-3])])
    empty_df = frame(spark, VECTORS_SCHEMA, [])
    index = ApproximationFile.build(vectors_df)
    assert collect_sorted_rows(index.search(vectors_df, 5)) == [
        (1, 1, 2, -6),
        (2, 1, 1, -6),
    ]
    assert collect_sorted_rows(index.search(vectors_df, 1, skip_own_id=False)) == [
        (1, 1, 1, 4),
        (2, 1, 2, 9),
    ]
    assert (
        index.search(empty_df, 5).collect()
        == ApproximationFile.build(empty_df).search(vectors_df, 5).collect()
        == []
    )


def test_score_bounds_prune_most_exact_vector_reads():
    class ReadTrackingArray(np.ndarray):
        def __getitem__(self, rows):
            rows_read.extend(rows)
            return np.asarray(self)[rows]

    rng, rows_read = np.random.default_rng(1), []
    vectors = rng.normal(0, 32, (4096, 64)).astype(np.int64)
    query = rng.normal(0, 32, 64).astype(np.int64)
    cells, *cell_bounds = vector_search._quantise(
        vectors, 2**vector_search.BITS_PER_DIMENSION
    )
    products = np.array(
        [np.take_along_axis(bound, cells, axis=0) * query for bound in cell_bounds]
    )
    lower_bounds = products.min(axis=0).sum(axis=1)
    upper_bounds = products.max(axis=0).sum(axis=1)
    _, scores = vector_search._rerank_exact(
        vectors.view(ReadTrackingArray), query, lower_bounds, upper_bounds, 5
    )
    assert scores.tolist() == sorted(vectors @ query, reverse=True)[:5]
    assert len(rows_read) < len(vectors) / 20


def test_fixed_point_rounds_down_and_maps_unrepresentable_values_to_null(spark):
    floats_df = frame(
        spark,
        "v array<float>",
        [([0.5, -0.001, float("nan"), float("-inf"), None, 1e30],)],
    )
    assert floats_df.select(to_fixed_point(col("v"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]
