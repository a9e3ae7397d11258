"""Test branch-and-bound top-k search against brute-force pairwise scoring."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tillcast.llm.top_k import branch_and_bound, quantize, top_inner_products


def brute_force_top_k(
    ids: np.ndarray, vectors: np.ndarray, query_slice: slice, k: int
) -> list[tuple]:
    results = []
    for query_id, scores in zip(
        ids[query_slice].tolist(), (vectors[query_slice] @ vectors.T).tolist()
    ):
        ranked = sorted(
            (-score, vec_id)
            for score, vec_id in zip(scores, ids.tolist())
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "largest, dimensions", [(1, 3), (150, 64), (10**5, 20), (4 * 10**8, 17), (5, 0)]
)
def test_pruning_is_exact_for_ties_and_large_values(largest, dimensions):
    vectors = np.random.default_rng(0).integers(
        -largest, largest + 1, (3000, dimensions)
    )
    ids = np.arange(3000) - 7
    vectors[1000:2000] = vectors[0]
    query_slice = slice(None, None, 20)
    actual = zip(
        *branch_and_bound(
            ids[query_slice], vectors[query_slice].T, ids, vectors.T, 5, skip_own=True
        )
    )
    assert list(actual) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(
            ids, vectors, query_slice, 5
        )
    ]


def test_multi_block_ranking_matches_brute_force(spark):
    vectors = np.random.default_rng(1).integers(-4, 5, (400, 8))
    ids = np.arange(400)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "vector": vectors.tolist()})
    )
    actual = top_inner_products(
        vectors_df.filter("vec_id % 4 = 0"), vectors_df, 3, block_values=500
    )
    assert sorted(actual.collect()) == brute_force_top_k(
        ids, vectors, slice(None, None, 4), 3
    )


def test_handles_edge_case_vectors(spark):
    input_rows = [
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [-0.1]),
        (2, [-0.1]),
        (3, []),
        (4, [0.9, 2.0, 7.0]),
        (None, [9.0]),
    ]
    input_rows += [
        (5, None),
        (6, [None, 1.0]),
        (7, [float("nan")]),
        (8, [float("-inf")]),
        (9, [1e300]),
        (10, [1e12]),
    ]
    vectors_df = spark.createDataFrame(input_rows, "vec_id long, vector array<double>")
    vectors_df = vectors_df.withColumn("vector", quantize(col("vector"), 2))
    actual = top_inner_products(vectors_df.filter("vec_id IN (1, 6)"), vectors_df, 5)
    assert sorted(actual.collect()) == [
        (1, 1, 4, 10),
        (1, 2, 3, 0),
        (1, 3, 2, -2),
        (1, 4, 2, -2),
    ]
