import random
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from kilotrace.llm import bpe, pretokens, queries
from kilotrace.llm.arrays import to_lists
from kilotrace.llm.documents import cache_per_worker
from kilotrace.llm.memory import limited_batches
from tests.llm.support import random_text

MB = 1024**2
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def run_in_subprocess(func):
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(func).result()


def resident_bytes() -> int:
    return 1024 * int(
        Path("/proc/self/status").read_text().split("RssAnon:")[1].split()[0]
    )


def growth_of_a_worker() -> dict[str, int]:
    # Like a real worker, this stub retains a broadcast value only while a task's function references it.
    session = SimpleNamespace(
        sparkContext=SimpleNamespace(
            broadcast=lambda value: SimpleNamespace(value=value)
        )
    )
    get_codec = cache_per_worker(
        session,
        bpe.Codec,
        bpe.read_ranks(pretokens.get_tokenizer_path(queries.RANKS_FILE)),
    )
    texts = pa.array([random_text(random.Random(seed), 1000) for seed in range(300)])
    get_codec().decode(get_codec().encode(texts[:1]))
    baseline_rss = resident_bytes()
    get_codec().decode(get_codec().encode(texts))
    growth_between_batches = resident_bytes() - baseline_rss
    del get_codec
    return {
        "between batches": growth_between_batches,
        "after the job": resident_bytes() - baseline_rss,
    }


def peak_beyond_what_is_remembered() -> int:
    encoder = pretokens.SegmentEncoder(
        lambda segments: to_lists(
            pa.repeat(np.int32(1), 250 * len(segments)),
            250 * np.arange(len(segments) + 1),
        )
    )
    for batch in range(80):
        encoder(pa.array([f"{batch}-{row}" for row in range(500)]), np.ones(500, bool))
    return pa.default_memory_pool().max_memory() - pa.total_allocated_bytes()


@pytest.fixture(scope="module")
def growth() -> dict[str, int]:
    return run_in_subprocess(growth_of_a_worker)


def test_worker_releases_working_memory_between_batches(growth):
    assert growth["between batches"] < 25 * MB


def test_worker_releases_codec_after_job(growth):
    assert growth["after the job"] < 5 * MB


def test_caching_new_segments_does_not_copy_entire_cache():
    assert run_in_subprocess(peak_beyond_what_is_remembered) < 10 * MB


@pytest.mark.parametrize(("remembered_bytes", "forgets"), [(MB, False), (2000, True)])
def test_segments_encode_correctly_across_cache_pages(
    monkeypatch, remembered_bytes, forgets
):
    monkeypatch.setattr(pretokens, "_PAGE_BYTES", 500)
    monkeypatch.setattr(pretokens, "_REMEMBERED_BYTES", remembered_bytes)
    rng, cache_misses = random.Random(1), []

    def encode_as_bytes(segments: pa.Array) -> pa.ListArray:
        cache_misses.extend(segments.to_pylist())
        return pa.array(
            [list(segment.encode()) for segment in segments.to_pylist()],
            pa.list_(pa.int32()),
        )

    encoder = pretokens.SegmentEncoder(encode_as_bytes)
    for n_words in [0, 10, 30, 1] * 10:
        texts = [random_text(rng, n_words), "", random_text(rng, n_words)]
        assert encoder(pa.array(texts), np.zeros(3, bool)).to_pylist() == [
            list(text.encode()) for text in texts
        ]
    assert (len(cache_misses) > len(set(cache_misses))) == forgets


def test_stage_limits_arrow_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    documents_df = spark.range(0, 400, 1, 1).selectExpr(
        "id AS doc_id", "concat(id, repeat(' kalo', 6000)) AS text"
    )
    try:
        batch_sizes = (
            corpus_pipeline.mask_secrets(spark, documents_df, "")
            .mapInArrow(get_batch_sizes, "bytes long")
            .collect()
        )
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_CONF)

    assert sum(row.bytes for row in batch_sizes) > 400 * 30_000
    assert max(row.bytes for row in batch_sizes) <= 4 * MB


@pytest.mark.parametrize("own_limit", [None, "1000"])
def test_restores_session_batch_limit(spark, configure, own_limit):
    configure({ARROW_BATCH_BYTES_CONF: own_limit} if own_limit else {})
    with limited_batches(spark):
        assert int(spark.conf.get(ARROW_BATCH_BYTES_CONF)) <= int(own_limit or 4 * MB)
    assert spark.conf.get(ARROW_BATCH_BYTES_CONF, None) == own_limit
