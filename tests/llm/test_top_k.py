import math
import random

import pyarrow.parquet as pq
import pytest

from kilotrace.llm import queries
from kilotrace.llm.top_k import exact_top_k, quantize
from tests.llm.support import table

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_scores(rows: list[tuple], query_stride: int) -> list[tuple]:
    vectors = {}
    for vec_id, embedding in rows:
        if None not in (vec_id, embedding) and all(
            x is not None and math.isfinite(x) for x in embedding
        ):
            vector = [math.floor(256 * x) for x in embedding]
            vectors[vec_id] = min(vector, vectors.get(vec_id, vector))
    results = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % query_stride == 0):
        candidates = vectors.keys() - {query_id}
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(vectors[query_id], vectors[candidate])),
                candidate,
            )
            for candidate in candidates
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:5], start=1)
        ]
    return results


def search(spark, rows: list[tuple], query_stride: int, **options) -> list[tuple]:
    vectors_df = quantize(table(spark, rows, SCHEMA))
    return sorted(
        exact_top_k(
            vectors_df, vectors_df.filter(f"vec_id % {query_stride} = 0"), **options
        ).collect()
    )


@pytest.mark.parametrize(
    ("slices", "block_rows", "size"), [(2, 4096, 1.0), (3, 60, 0.005), (2, 200, 3e5)]
)
def test_top_k_matches_brute_force(spark, slices, block_rows, size):
    rng = random.Random(1)
    embeddings = [[rng.uniform(-size, size) for _ in range(9)] for _ in range(400)]
    embeddings += [[size] * 9] * 150 + [[0.0] * 9, [], [size], [-size] * 12] * 5
    embeddings += [None, [1.0, None], [math.nan], [math.inf], [-math.inf]] * 3
    rng.shuffle(embeddings)
    rows = [
        *enumerate(embeddings, start=-20),
        (None, [size] * 9),
        (0, [-size] * 9),
        (0, [-size] * 9),
    ]

    assert search(
        spark, rows, 4, slices=slices, block_rows=block_rows
    ) == brute_force_scores(rows, 4)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_than_k_candidates(spark, count):
    rows = [(n, [1.0 - n]) for n in range(count)]
    assert search(spark, rows, 1) == brute_force_scores(rows, 1)


def test_raises_on_score_overflow(spark):
    with pytest.raises(ValueError, match="too large"):
        search(spark, [(0, [1e9]), (1, [1e9])], 1)


def test_query_on_sample_data(spark, sample_dir):
    columns = pq.read_table(
        f"{sample_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
    ).to_pydict()
    assert sorted(
        queries.nearest_vectors(spark, sample_dir).collect()
    ) == brute_force_scores(list(zip(*columns.values())), 50)
