"""Test every query on rows with null or empty content, so that entire batches contain zero bytes of data."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from zlib import crc32

import pytest

from kilotrace.llm import queries
from tests.llm.support import table

EMPTY_SHA256 = sha256(b"").hexdigest()
EXPECTED = {
    queries.near_duplicates: [(n, 0, n, True) for n in (1, 2)],
    queries.repeated_passages: [(n, 0, 0, 0, EMPTY_SHA256) for n in (1, 2)],
    queries.formatted_chats: [
        (1, 1, sha256(b"\n\n").hexdigest(), 0, EMPTY_SHA256, 24, False)
    ],
    queries.text_quality: [(n, None, None, None, False) for n in (1, 2)],
    queries.bpe_round_trip: [(n, 0, EMPTY_SHA256, EMPTY_SHA256) for n in (1, 2)],
    queries.benchmark_overlap: [(n, 0, 0, 0, EMPTY_SHA256, False) for n in (1, 2)],
    queries.nearest_vectors: [(0, 1, 1, 0)],
    queries.toxicity_scores: [(n, False, pytest.approx(0, abs=0.1), 0) for n in (1, 2)],
    queries.token_files: [(n, n - 1, 1, crc32(b"\2\0\0\0")) for n in (1, 2)],
    queries.secret_findings: [(n, 0, 0, 0, EMPTY_SHA256, "") for n in (1, 2)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("blank"))
    tables = {
        "documents": (
            [(1, None, None), (2, "", None)],
            "doc_id long, text string, lang string",
        ),
        "labels": (
            [(1, 1, 0), (2, None, None), (None, 1, 1)],
            "doc_id long, quality int, toxic int",
        ),
        "benchmark": ([(1, None), (None, "")], "item_id long, text string"),
        "conversations": (
            [(1, None, None, None)],
            "conv_id long, turn long, role string, text string",
        ),
        "embeddings": (
            [(0, []), (1, []), (2, None)],
            "vec_id long, embedding array<float>",
        ),
    }
    for name, (rows, schema) in tables.items():
        table(spark, rows, schema).write.parquet(f"{data_dir}/{name}.parquet")
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).collect(), query
            )
            for query in EXPECTED
        }


@pytest.mark.parametrize("query", EXPECTED)
def test_query_handles_null_and_empty_values(results, query):
    assert sorted(results[query].result()) == EXPECTED[query]
