"""Exact maximum inner product search using columnar branch and bound.

Rows and queries are hash-partitioned into blocks of bounded size, and each task searches one pair of
blocks. Vectors are stored by dimension, and scores are accumulated one block of dimensions at a time.
The remaining dimensions contribute at most the product of the two remaining norms, so a row is pruned
once it cannot exceed the query's k-th best score (de Vries, Mamoulis, Nes and Kersten, 2002).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tillcast.llm.arrays import sizes_to_offsets
from tillcast.session import get_parallelism
from tillcast.sources.scratch import checkpoint

BLOCK_VALUES = 2**20
DIMENSION_BLOCKS = 8
QUERIES_AT_ONCE, ROWS_AT_ONCE = 128, 2048
SPARSE_THRESHOLD = 1 / 16
MAX_SQUARED_NORM = 2.0**62
NO_SCORE = np.iinfo(np.int64).min
MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, non-finite or overflows a long."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    skip_own: bool = True,
    vec_id: str = "vec_id",
    vector: str = "vector",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must have integer ids and integer vectors. Ties are broken by ascending id, and
    ``skip_own`` excludes rows with the query's own id. A vector is ignored if it or its id is null, if
    it contains a null, or if it is large enough for scores to overflow. Shorter vectors are
    zero-padded. Duplicate rows are ranked separately, duplicate queries are deduplicated, and different
    vectors with the same query id share one ranking. Each block holds about ``block_values`` components.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = checkpoint(_filter_valid_vectors(queries, vec_id, vector).distinct())
    rows = checkpoint(
        _filter_valid_vectors(rows, vec_id, vector)
        .groupBy("id", "vector")
        .agg(count("*").alias("copies"))
    )
    num_query_blocks, num_row_blocks = (
        (df.agg(F.sum(size("vector") + overhead)).first()[0] or 0) // block_values + 1
        for df, overhead in ((queries, k), (rows, 1))
    )

    def group_by_block_pair(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ):
        bucketed = df.withColumn(
            block_col, pmod(xxhash64("id", "vector"), lit(num_blocks)).cast("int")
        )
        bucketed = bucketed.withColumn(
            other_block_col, explode(sequence(lit(0), lit(num_other_blocks - 1)))
        )
        num_partitions = max(get_parallelism(df.sparkSession), num_row_blocks)
        return bucketed.repartition(num_partitions, "query_block", "row_block").groupBy(
            "query_block", "row_block"
        )

    def search_block_pair(query_table: pa.Table, row_table: pa.Table) -> pa.Table:
        row_table = row_table.sort_by("id")
        row_table = row_table.take(
            np.repeat(
                np.arange(len(row_table)), np.minimum(row_table["copies"].to_numpy(), k)
            )
        )
        matches = branch_and_bound(
            *_to_matrix(query_table), *_to_matrix(row_table), k, skip_own
        )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), matches)))

    grouped_queries = group_by_block_pair(
        queries, "query_block", num_query_blocks, "row_block", num_row_blocks
    )
    grouped_rows = group_by_block_pair(
        rows, "row_block", num_row_blocks, "query_block", num_query_blocks
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = (
        grouped_queries.cogroup(grouped_rows)
        .applyInArrow(search_block_pair, MATCH_SCHEMA)
        .withColumn("rank", rank)
    )
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def branch_and_bound(
    query_ids: np.ndarray,
    queries: np.ndarray,
    row_ids: np.ndarray,
    rows: np.ndarray,
    k: int,
    skip_own: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query ids, row ids and scores of each query's top ``k`` rows.

    Vectors are matrix columns, and ``row_ids`` must be sorted ascending. Rows are scanned in batches
    of increasing size, so the early batches set thresholds that prune the rest.
    """
    num_dims = min(len(queries), len(rows))
    dim_offsets = np.unique(np.linspace(0, num_dims, DIMENSION_BLOCKS + 1).astype(int))
    query_norms = _remaining_norms(queries[:num_dims], dim_offsets)
    row_norms = _remaining_norms(rows[:num_dims], dim_offsets)
    score_bound = query_norms[0].max(initial=0) * row_norms[0].max(initial=0)
    # Use the narrowest dtype that keeps every partial sum exact. The tolerance covers rounding error in the bounds.
    dtype = (
        np.float32
        if score_bound < 2**23
        else np.float64 if score_bound < 2**52 else np.int64
    )
    queries = queries.astype(dtype)
    rows = rows.astype(dtype)
    tolerance = 1e-6 * score_bound

    top_scores = np.full((len(query_ids), k), NO_SCORE)
    top_ids = np.zeros((len(query_ids), k), np.int64)
    for query_start in range(0, len(query_ids), QUERIES_AT_ONCE):
        query_batch = slice(query_start, query_start + QUERIES_AT_ONCE)
        row_start = 0
        while row_start < len(row_ids):
            row_batch = slice(
                row_start, row_start + min(max(row_start, 4 * k), ROWS_AT_ONCE)
            )
            operands = (
                queries[:, query_batch],
                query_norms[:, query_batch],
                rows[:, row_batch],
                row_norms[:, row_batch],
            )
            query_idx, row_idx, scores = _prune_and_score(
                *operands, dim_offsets, top_scores[query_batch, -1] - tolerance
            )
            ids = row_ids[row_batch][row_idx]
            is_better = (scores > top_scores[query_batch, -1][query_idx]) & ~(
                skip_own & (ids == query_ids[query_batch][query_idx])
            )
            _update_top_k(
                top_scores[query_batch],
                top_ids[query_batch],
                query_idx[is_better],
                ids[is_better],
                scores[is_better],
            )
            row_start = row_batch.stop
    has_match = top_scores > NO_SCORE
    return (
        np.repeat(query_ids, has_match.sum(axis=1)),
        top_ids[has_match],
        top_scores[has_match],
    )


def _prune_and_score(
    queries: np.ndarray,
    query_norms: np.ndarray,
    rows: np.ndarray,
    row_norms: np.ndarray,
    dim_offsets: np.ndarray,
    thresholds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and full score of each pair that is not pruned.

    Scores are kept in a dense matrix while many candidates remain, then compacted after every block.
    """
    blocks = enumerate(map(slice, dim_offsets[:-1], dim_offsets[1:]), 1)
    scores = np.zeros((queries.shape[1], rows.shape[1]), rows.dtype)
    is_candidate = np.ones(scores.shape, bool)
    thresholds = thresholds.astype(np.float32)
    for next_block, block in blocks:
        scores += queries[block].T @ rows[block]
        is_candidate = (
            scores + np.outer(query_norms[next_block], row_norms[next_block])
            >= thresholds[:, None]
        )
        if np.count_nonzero(is_candidate) < SPARSE_THRESHOLD * is_candidate.size:
            break
    query_idx, row_idx = np.divmod(np.flatnonzero(is_candidate), rows.shape[1])
    scores = scores[query_idx, row_idx]
    for next_block, block in blocks:
        scores += (queries[block][:, query_idx] * rows[block][:, row_idx]).sum(axis=0)
        is_candidate = (
            scores + query_norms[next_block, query_idx] * row_norms[next_block, row_idx]
            >= thresholds[query_idx]
        )
        query_idx = query_idx[is_candidate]
        row_idx = row_idx[is_candidate]
        scores = scores[is_candidate]
    return query_idx, row_idx, scores.astype(np.int64)


def _update_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge new matches into each query's sorted top-k results, in place."""
    num_queries, k = top_scores.shape
    query_idx = np.concatenate([np.repeat(np.arange(num_queries), k), query_idx])
    ids = np.concatenate([top_ids.ravel(), ids])
    scores = np.concatenate([top_scores.ravel(), scores])
    top_idx = np.lexsort((ids, ~scores, query_idx))[
        sizes_to_offsets(np.bincount(query_idx))[:-1, None] + np.arange(k)
    ]
    top_scores[:], top_ids[:] = scores[top_idx], ids[top_idx]


def _remaining_norms(vectors: np.ndarray, dim_offsets: np.ndarray) -> np.ndarray:
    """Return each vector's L2 norm over the dimensions from each offset onwards."""
    squared_norms = np.zeros((len(dim_offsets), vectors.shape[1]))
    for i in reversed(range(len(dim_offsets) - 1)):
        squared_norms[i] = squared_norms[i + 1] + np.square(
            vectors[dim_offsets[i] : dim_offsets[i + 1]], dtype=float
        ).sum(axis=0)
    return np.sqrt(squared_norms).astype(np.float32)


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a zero-padded matrix with one row per dimension and one column per vector."""
    vectors = table["vector"].combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    padded = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    padded[np.arange(padded.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return table["id"].to_numpy(), np.ascontiguousarray(padded.T)


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    vectors = df.select(
        col(vec_id).cast("long").alias("id"),
        col(vector).cast("array<long>").alias("vector"),
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return vectors.filter(col("id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))
