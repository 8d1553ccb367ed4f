import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kilotrace.llm import bpe, queries
from kilotrace.llm.pretokens import get_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    sort_null_safe,
    random_text,
    table,
    tiktoken_encoding,
)


@pytest.fixture(scope="module")
def codec() -> bpe.Codec:
    return bpe.Codec(bpe.read_ranks(get_tokenizer_path(queries.RANKS_FILE)))


@settings(deadline=None, max_examples=25)
@given(
    st.lists(
        st.text("as'l1é漢 \n\t\x1c\x85  —.,", max_size=20), min_size=30, max_size=60
    )
)
def test_encode_matches_tiktoken_on_mixed_characters(codec, texts):
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [
        tiktoken_encoding().encode_ordinary(text) for text in texts
    ]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_encode_matches_tiktoken_on_very_long_words(codec):
    texts = [
        " " + "a" * 5001,
        random_text(random.Random(1), 400).replace(" ", ""),
        "x " + "=" * 400,
        "漢字かな" * 200,
    ]
    texts += [
        " " * 3000 + "\n" * 3001,
        "".join(random.Random(2).choices("0123456789", k=3000)),
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == [
        tiktoken_encoding().encode_ordinary(text) for text in texts
    ]


def test_decode_rejects_unknown_token_id(codec):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        codec.decode(pa.array([[1, 60_000]], pa.list_(pa.int32())))


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        (queries.RANKS_FILE, bpe.SPLIT_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", r"\S+ ?|\s"),
    ],
)
def test_edge_case_rows_round_trip(spark, name, pattern):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (50, "so very long " * 100_000),
    ]
    path = get_tokenizer_path(name)

    actual = bpe.decode(bpe.encode(table(spark, rows), path, pattern), path)

    encode = tiktoken_encoding(name, pattern).encode_ordinary
    assert sort_null_safe(actual.collect()) == sort_null_safe(
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    path = get_tokenizer_path(queries.RANKS_FILE)
    assert bpe.decode(bpe.encode(table(spark, rows), path), path).collect() == [
        (1, [], b"")
    ] * len(rows)


def test_query_matches_tiktoken_on_sample_data(spark, sample_dir):
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        token_ids = np.array(tiktoken_encoding().encode_ordinary(row["text"]), "<u4")
        expected.append(
            (
                row["doc_id"],
                len(token_ids),
                sha256(token_ids).hexdigest(),
                sha256(row["text"].encode()).hexdigest(),
            )
        )
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )
