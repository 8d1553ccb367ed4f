"""Exact top-k inner-product search using the three-phase uniform threshold (TPUT) algorithm (Cao and Wang, 2004).

A score is the sum of partial scores over a few slices of the dimensions, so each query has one score list
per slice and block of vectors. Queries and vectors are cogrouped into tiles of bounded size.

1. Take the top entries of each list. Their k-th highest total is a safe lower bound (cutoff) for the query.
2. Send the cutoff to all blocks. A total can only reach it if some partial score is at least cutoff / slices,
   so only entries that meet this uniform threshold are candidates.
3. Compute exact scores, locally in each tile, for the candidates whose upper bound still reaches the cutoff.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from kilotrace.llm.arrays import from_lists, expand_ranges
from kilotrace.llm.documents import materialize, measured
from kilotrace.operators.ranking import top_n_per_key

_NO_CUTOFF = -(1 << 62)
_FLOAT64_EXACT_LIMIT = 1 << 52
_QUERY_BATCH_SIZE = 256
_PAIR_BATCH_SIZE = 4096


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` as floor(scale * x), returning ``vec_id`` and an integer ``vector``.

    Rows are dropped if the id or embedding is null, or if any component is null or non-finite.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"
    )
    valid_embeddings = embeddings.select("vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite}"
    )
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return valid_embeddings.selectExpr("bigint(vec_id) AS vec_id", vector_expr)


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    slices: int = 2,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs use the output schema of :func:`quantize`. Self-matches by id are excluded, and ties go to the
    smaller id. Ids are deduplicated, keeping the lexicographically smallest vector. Short vectors are
    zero-padded. Raises ``ValueError`` if components are so large that a score could overflow 64 bits.
    """
    vectors, queries = (
        df.groupBy("vec_id").agg(F.min("vector").alias("vector"))
        for df in (vectors, queries)
    )
    # Only the first k identical vectors can rank in the top k. Keep one extra in case the query is among them.
    vectors, queries = materialize(
        top_n_per_key(vectors, ["vector"], ["vec_id"], k + 1)
    ), materialize(queries)
    (n_vectors, dim, norm), (n_queries, query_dim, query_norm) = _compute_vector_stats(
        vectors
    ), _compute_vector_stats(queries)
    dim, score_bound = max(dim, query_dim, 1), norm * query_norm
    if score_bound >= -_NO_CUTOFF / 2:
        raise ValueError(
            "Vector components are too large for 64-bit scores; quantize with a smaller scale"
        )
    dtype = np.float64 if score_bound < _FLOAT64_EXACT_LIMIT else np.int64
    n_blocks = n_vectors // block_rows + 1
    n_query_blocks = n_queries // block_rows + 1

    def search_top_k(query_df: DataFrame, select_candidates: Callable) -> DataFrame:
        def search(tile_queries: pa.Table, tile_vectors: pa.Table) -> pa.Table:
            return _search_tile(
                tile_queries, tile_vectors, select_candidates, k, slices, dim, dtype
            )

        keys = ("query_block", "block")
        left = query_df.withColumn(keys[0], _block(n_query_blocks)).withColumn(
            keys[1], _explode_block_ids(n_blocks)
        )
        right = vectors.withColumn(keys[1], _block(n_blocks)).withColumn(
            keys[0], _explode_block_ids(n_query_blocks)
        )
        tiles = left.groupBy(*keys).cogroup(right.groupBy(*keys))
        candidates = tiles.applyInArrow(
            search, "query_id long, vec_id long, score long"
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)

    initial_top_k = search_top_k(
        queries.withColumn("cutoff", lit(_NO_CUTOFF)), _select_top_entries
    )
    cutoffs = materialize(
        initial_top_k.filter(col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS cutoff"
        )
    )
    queries_with_cutoff = queries.join(measured(cutoffs), "vec_id", "left").fillna(
        {"cutoff": _NO_CUTOFF}
    )
    return search_top_k(queries_with_cutoff, _select_above_threshold)


def _compute_vector_stats(df: DataFrame) -> list:
    """Return the row count, maximum vector dimension and maximum Euclidean norm."""
    norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    return [
        value or 0
        for value in df.selectExpr(
            "count(*)", "max(size(vector))", f"max({norm})"
        ).first()
    ]


def _block(n_blocks: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_blocks))


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(expr(f"sequence(0L, {n_blocks - 1}L)"))


def _search_tile(
    queries: pa.Table,
    vectors: pa.Table,
    select_candidates: Callable,
    k: int,
    slices: int,
    dim: int,
    dtype: type,
) -> pa.Table:
    """Compute exact scores for the entries from ``select_candidates`` and keep the top ``k`` per query."""
    vec_ids = vectors["vec_id"].to_numpy()
    matrix = _to_matrix(vectors, dim, dtype)
    dim_slices = np.array_split(np.arange(dim), slices)
    results = [np.zeros((3, 0), np.int64)]
    for batch in (
        queries.to_batches(_QUERY_BATCH_SIZE) if len(vectors) and len(queries) else ()
    ):
        query_ids, query_matrix = batch["vec_id"].to_numpy(), _to_matrix(
            batch, dim, dtype
        )
        cutoffs = batch["cutoff"].to_numpy()
        lists = (
            (query_matrix[:, dims] @ matrix[:, dims].T).astype(np.int64)
            for dims in dim_slices
        )
        rows, columns = np.divmod(
            select_candidates(lists, cutoffs, k, slices), len(vectors)
        )
        scores = _compute_exact_scores(query_matrix, matrix, rows, columns)

        eligible = np.flatnonzero(
            (scores >= cutoffs[rows]) & (query_ids[rows] != vec_ids[columns])
        )
        order = eligible[
            np.lexsort((vec_ids[columns[eligible]], -scores[eligible], rows[eligible]))
        ]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
        ]
        results.append(
            np.stack([query_ids[rows[top_k]], vec_ids[columns[top_k]], scores[top_k]])
        )
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_matrix(table: pa.Table | pa.RecordBatch, dim: int, dtype: type) -> np.ndarray:
    values, offsets = from_lists(table["vector"])
    matrix = np.zeros(len(table) * dim, dtype)
    matrix[expand_ranges(np.arange(len(table)) * dim, np.diff(offsets))] = values
    return matrix.reshape(len(table), dim)


def _select_top_entries(
    lists: Iterator[np.ndarray], cutoffs: np.ndarray, k: int, slices: int
) -> np.ndarray:
    """Return flat indices of the top ``k + 1`` entries of each score list. The extra one allows for a self-match."""
    entries = []
    for scores in lists:
        n_top = min(k + 1, scores.shape[1])
        top_columns = np.argpartition(scores, -n_top, axis=1)[:, -n_top:]
        entries.append(top_columns + scores.shape[1] * np.arange(len(scores))[:, None])
    return np.unique(np.hstack(entries))


def _select_above_threshold(
    lists: Iterator[np.ndarray], cutoffs: np.ndarray, k: int, slices: int
) -> np.ndarray:
    """Return entries whose upper bound reaches the cutoff, bounding sub-threshold partial scores by threshold - 1."""
    max_pruned_score = -(-cutoffs // slices) - 1
    entries, excess = [], []
    for scores in lists:
        rows, columns = np.nonzero(scores > max_pruned_score[:, None])
        entries.append(rows * scores.shape[1] + columns)
        excess.append(scores[rows, columns] - max_pruned_score[rows])
    entries, inverse = np.unique(np.concatenate(entries), return_inverse=True)
    rows = entries // scores.shape[1]
    upper_bounds = slices * max_pruned_score[rows]
    np.add.at(upper_bounds, inverse, np.concatenate(excess))
    return entries[upper_bounds >= cutoffs[rows]]


def _compute_exact_scores(
    queries: np.ndarray, matrix: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), np.int64)
    for start in range(0, len(rows), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        scores[batch] = np.einsum(
            "ij,ij->i", queries[rows[batch]], matrix[columns[batch]]
        )
    return scores
