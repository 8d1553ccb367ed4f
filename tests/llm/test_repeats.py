import hashlib
import random
import re
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kilotrace.llm import queries, repeats
from kilotrace.llm.repeats import remove_repeated_passages
from kilotrace.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edited,
    sort_null_safe,
    random_text,
    table,
)
from tests.support import rows_moved


def brute_force_repeated_passages(rows: list[tuple], size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                duplicate_mask[start : start + size] = b"x" * size
            seen.add(data[start : start + size])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return results


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 3), max_size=40), st.integers(1, 4))
def test_suffix_array_and_lcp_match_brute_force(pattern, copies):
    text = [*pattern * copies, 0]
    suffixes = suffix_array(np.array(text, np.uint16))
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [0] + [
        len(commonprefix([text[a:], text[b:]])) for a, b in pairwise(suffixes)
    ]
    assert (
        permuted_lcp(np.array(text, np.uint16), suffixes)[suffixes].tolist()
        == expected_lcp
    )


@pytest.mark.parametrize(
    ("min_bytes", "shard_bytes"), [(100, 1 << 20), (100, 4000), (21, 20_000)]
)
def test_deduplication_matches_brute_force(spark, min_bytes, shard_bytes):
    rng = random.Random(1)
    base = random_text(rng, 300)
    passage = random_text(rng, 40, syllables="é 漢 a ö")
    line = random_text(rng, 14)
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        *(edited(rng, base, 6) for _ in range(10)),
        base[:100],
        base[50:149],
    ]
    texts += [
        f"{random_text(rng, 20)}{rng.choice([passage, line])}{random_text(rng, 20)}"
        for _ in range(60)
    ]
    texts += [
        "a" * 101,
        "a" * 3000,
        "ab" * 900,
        "abcdefg" * 16,
        f"{line} " * 9,
        random_text(rng, 50_000) + passage,
    ]
    text_to_split = random_text(rng, 40)
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))
    rows += [
        (300, text_to_split[:60]),
        (301, text_to_split[60:120]),
        (302, text_to_split[:120]),
    ]

    result_df = remove_repeated_passages(table(spark, rows), min_bytes, shard_bytes)

    assert sorted(result_df.collect()) == brute_force_repeated_passages(rows, min_bytes)


def test_line_shared_by_all_documents_does_not_skew_shards(spark):
    rng = random.Random(2)
    line = random_text(rng, 30)[:90]
    rows = [
        (n, 0, 0, f"{rng.randbytes(40).hex()}{line}{rng.randbytes(40).hex()}".encode())
        for n in range(1000)
    ]
    passages_df = spark.createDataFrame(
        rows, "doc_id long, text_hash int, start int, text binary"
    )

    shards_df = repeats._assign_shards(
        passages_df, 100, [32, 64, 88, 100], shard_bytes=20_000
    )

    sizes_df = (
        shards_df.selectExpr("shard", "length(text) AS bytes")
        .groupBy("shard")
        .sum("bytes")
    )
    assert max(size for _, size in sizes_df.collect()) < 40_000


def test_unique_text_is_not_shuffled_per_segment(spark, tmp_path):
    rng = random.Random(3)
    rows = [(n, rng.randbytes(20_000).hex()) for n in range(20)]
    rows.append((20, rows[0][1][500:700]))

    with rows_moved(spark, tmp_path / "log") as metrics:
        actual = sorted(remove_repeated_passages(table(spark, rows)).collect())

    assert actual == brute_force_repeated_passages(rows, 100)
    assert metrics["shuffled"] < 1000


def test_deduplicates_across_small_blocks_with_skewed_anchors(spark):
    rng = random.Random(4)
    base = random_text(rng, 200)
    line = random_text(rng, 30)
    texts = [
        *(edited(rng, base, 5) for _ in range(4)),
        base,
        base,
        "ab" * 70,
        "c" * 40_000,
        "",
        "short",
    ]
    texts += [
        f"{random_text(rng, 20)}{line[: rng.randint(60, 150)]}{random_text(rng, 20)}"
        for _ in range(80)
    ]
    rows = list(zip(rng.sample(range(-200, 200), len(texts)), texts))

    result_df = remove_repeated_passages(table(spark, rows * 2), block_bytes=10_000)

    assert sorted(result_df.collect()) == sorted(
        brute_force_repeated_passages(rows, 100) * 2
    )


def test_null_and_duplicate_ids(spark):
    first, second = (random_text(random.Random(seed), 40)[:150] for seed in range(2))
    rows = [
        (None, first),
        (-1, first),
        (2, second),
        (2, second),
        (3, second),
        (3, None),
    ]

    result_df = remove_repeated_passages(table(spark, rows)).selectExpr(
        "doc_id", "n_bytes", "length(kept)"
    )

    expected = [
        (None, 150, 150),
        (-1, 150, 0),
        (2, 150, 150),
        (2, 150, 150),
        (3, 150, 0),
        (3, 0, 0),
    ]
    assert sort_null_safe(result_df.collect()) == sort_null_safe(expected)


def test_empty_input(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    columns = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_repeated_passages(
            list(zip(*columns.values())), 100
        )
    ]
