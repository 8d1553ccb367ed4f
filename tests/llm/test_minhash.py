import random
import re
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from kilotrace.llm import minhash, queries
from kilotrace.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edited,
    sort_null_safe,
    random_text,
    table,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_duplicates(rows: list[tuple], shingle_words: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }
    components = {doc_id: doc_id for doc_id in shingles}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingles.items(), 2):
        if shingles_a and 5 * (overlap := len(shingles_a & shingles_b)) >= 4 * (
            len(shingles_a) + len(shingles_b) - overlap
        ):
            min_label, max_label = sorted((components[id_a], components[id_b]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in components.items()
    )


@pytest.mark.parametrize(
    "block_documents", [1000, 6], ids=["whole cells", "cells in blocks"]
)
def test_components_match_brute_force(spark, block_documents):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "ONE\tTWO",
        "one two three",
        "É",
        "é",
        "a a a a a a",
        "a a a a",
    ]
    for base_text in (random_text(rng, 120) for _ in range(3)):
        texts += [edited(rng, base_text, rng.randint(0, 5)) for _ in range(30)]
    for _ in range(25):
        texts.append(edited(rng, texts[-1], 2))
    shared_prefix = random_text(rng, 70)
    long_text = random_text(rng, 150_000)
    texts += [
        f"{shared_prefix} {random_text(rng, rng.randint(5, 30))}" for _ in range(30)
    ] + [long_text, edited(rng, long_text, 900)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))

    actual = find_near_duplicates(
        table(spark, rows),
        SimilarityConfig(shingle_words=4, block_documents=block_documents),
    )

    assert sorted(actual.select(*COLUMNS).collect()) == brute_force_near_duplicates(
        rows, 4
    )


def test_jaccard_threshold_is_inclusive_and_exact(spark):
    words = [f"w{n}" for n in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (3, " ".join(words[21:]))]
    actual = find_near_duplicates(table(spark, rows)).select(*COLUMNS)
    assert sorted(actual.collect()) == [
        (1, 100, 1, True),
        (2, 80, 1, False),
        (3, 79, 3, True),
    ]


def test_large_near_duplicate_component_skips_pairwise_block_comparison(
    spark, monkeypatch
):
    rng = random.Random(2)
    tile_row_counts = []
    original_links = minhash._links
    monkeypatch.setattr(
        minhash,
        "_links",
        lambda tiles, *args: tile_row_counts.append(tiles.count())
        or original_links(tiles, *args),
    )
    base_text = random_text(rng, 200)

    rows = [(doc_id, edited(rng, base_text, 1)) for doc_id in range(1500)]
    actual = find_near_duplicates(
        table(spark, rows), SimilarityConfig(block_documents=50)
    )

    assert actual.select("component_id").distinct().collect() == [(0,)]
    assert sum(tile_row_counts) < 3 * len(rows)


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text_a, text_b, text_c = (random_text(random.Random(seed), 50) for seed in range(3))
    rows = [
        (None, text_a),
        (4, text_a),
        (4, text_a),
        (4, text_b),
        (9, text_b),
        (None, text_c),
        (5, None),
        (6, ""),
    ]
    documents = table(spark, rows)

    deduplicated = drop_near_duplicates(documents)

    assert deduplicated.columns == documents.columns
    expected = [(4, text_a), (4, text_b), (None, text_c), (5, None), (6, "")]
    assert sort_null_safe(
        deduplicated.select("doc_id", "text").collect()
    ) == sort_null_safe(expected)


def test_handles_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    columns = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    assert sorted(
        queries.near_duplicates(spark, sample_dir).collect()
    ) == brute_force_near_duplicates(list(zip(*columns.values())), 4)
