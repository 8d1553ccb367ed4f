import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from kilotrace.llm import queries
from kilotrace.llm.pretokens import get_tokenizer_path
from kilotrace.llm.range_coder import MAX_VOCABULARY, compress, decompress
from kilotrace.llm.token_files import (
    pack_frame,
    read_token_files,
    unpack_frame,
    write_token_files,
)
from tests.llm.support import EDGE_CASE_TEXTS, random_text, table


def reference_token_ids(rows: list[tuple], tokenizer_name: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    return list(
        zip((doc_id for doc_id, _ in rows), ids, accumulate(map(len, ids), initial=0))
    )


def bits_per_id(ids: np.ndarray, vocab_size: int) -> float:
    payload = compress(ids, vocab_size)
    assert np.array_equal(decompress(payload, len(ids), vocab_size), ids)
    return 8 * len(payload) / max(len(ids), 1)


@pytest.mark.parametrize("vocabulary", [1, 2, 50_257, MAX_VOCABULARY])
@pytest.mark.parametrize("count", [0, 1, 513, 20_000])
def test_compression_round_trip(count, vocabulary):
    rng = np.random.default_rng(count)
    bits_per_id(
        np.where(
            rng.random(count) < 0.02,
            rng.integers(vocabulary, size=count),
            vocabulary - 1,
        ),
        vocabulary,
    )


def test_compression_uses_every_context_order():
    rng = np.random.default_rng(1)
    cycle = np.tile(rng.permutation(257), 800)
    # Predicting the next ID in this sequence requires an order-2 context.
    pairs = np.tile(
        [
            symbol
            for a in range(16)
            for b in range(a, 16)
            for symbol in ([a, b] if a != b else [a])
        ],
        800,
    )

    assert bits_per_id(rng.integers(50_000, size=200_000), 50_000) < 18
    assert bits_per_id(rng.integers(16, size=200_000), 50_000) < 4.4
    assert bits_per_id(np.where(rng.random(len(cycle)) < 0.1, 300, cycle), 50_000) < 2.5
    assert bits_per_id(pairs[: 511 * 400], 50_000) < 0.5


def test_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="vocabulary"):
        compress(np.array([5]), 5)


def test_detects_corruption_in_any_frame_byte():
    block = pa.table(
        {
            "doc_id": [None, -(2**63), 2**63 - 1],
            "ids": pa.array([[2], [7, 2], [2]], pa.list_(pa.int32())),
        }
    )
    frame = pack_frame(block, 10)
    assert unpack_frame(frame).to_pylist() == block.to_pylist()
    for offset in range(len(frame)):
        with pytest.raises(ValueError, match="damaged"):
            unpack_frame(
                frame[:offset] + bytes([frame[offset] ^ 1]) + frame[offset + 1 :]
            )


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_round_trip_preserves_document_order_across_files(
    spark, configure, tmp_path, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    path = str(tmp_path / "tokens")
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(rng, 30) for _ in range(40)),
        random_text(rng, 30_000),
    ]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]

    write_token_files(
        table(spark, rng.sample(rows, len(rows))),
        path,
        get_tokenizer_path(name),
        2,
        block_tokens=300,
    )

    assert read_token_files(spark, path).orderBy(
        "start"
    ).collect() == reference_token_ids(rows, name)
    files = sorted((tmp_path / "tokens").glob("*.parquet"))
    assert [pq.read_table(file)["shard"][0].as_py() for file in files] == list(range(8))


def test_empty_input(spark, tmp_path):
    write_token_files(
        table(spark, []),
        str(tmp_path / "tokens"),
        get_tokenizer_path(queries.TOKENIZER_FILE),
        2,
    )
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    columns = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    assert sorted(queries.token_files(spark, sample_dir).collect()) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, ids, start in reference_token_ids(
            sorted(zip(*columns.values())), queries.TOKENIZER_FILE
        )
    ]


@pytest.mark.parametrize(("special_as_text", "boundaries"), [(False, 2), (True, 1)])
def test_special_as_text_prevents_spurious_document_boundaries(
    spark, tmp_path, special_as_text, boundaries
):
    path = str(tmp_path / "tokens")
    tokenizer_path = get_tokenizer_path(queries.TOKENIZER_FILE)
    text = "ka<|endoftext|> lo"
    write_token_files(
        table(spark, [(1, text)]),
        path,
        tokenizer_path,
        50256,
        special_as_text=special_as_text,
    )

    ids = read_token_files(spark, path).first().ids

    assert ids.count(50256) == boundaries
    assert (
        Tokenizer.from_file(tokenizer_path).decode(ids[:-1], skip_special_tokens=False)
        == text
    )
