import random
import re
from collections import defaultdict
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from kilotrace.llm import queries
from kilotrace.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edited,
    sort_null_safe,
    random_text,
    table,
)
from tests.support import get_executed_plan

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_contamination(
    documents: list[tuple], items: list[tuple]
) -> list[tuple]:
    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index, results = defaultdict(set), []
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in documents:
        words, hit_positions, matched_ids = tokenize(text), set(), set()
        for start, stop in (
            (start, start + size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        ):
            if words[start:stop] in ngram_index:
                hit_positions.update(range(start, stop))
                matched_ids |= ngram_index[words[start:stop]] - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids)),
                20 * len(hit_positions) >= max(len(words), 1),
            )
        )
    return results


def test_contamination_matches_brute_force(spark):
    rng = random.Random(1)
    long_texts = [random_text(rng, size) for size in (13, 14, 40, 40)]
    texts = [
        *long_texts,
        long_texts[2],
        "Solo",
        "two words",
        "ünï ΟΔΟΣ",
        "a b c d e",
        "ha " * 20,
        None,
        "?!",
    ]
    items = [
        *enumerate(texts, start=7),
        (None, "nameless item here"),
        (7, "same id again"),
    ]
    passages = [
        *long_texts,
        *(edited(rng, long_texts[3], 1) for _ in range(8)),
        long_texts[2].upper().replace(" ", "_\n"),
    ]
    passages += [
        long_texts[0].rpartition(" ")[0],
        "solo",
        "two, words",
        "ha " * 3000,
        "nameless item here same id again",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *passages,
        *(
            f"{random_text(rng, 9)} {passage} {random_text(rng, 9)}"
            for passage in passages
        ),
    ]
    texts += [
        f"{long_texts[0]} {random_text(rng, count)}" for count in (247, 248, 60_000)
    ] + ["ünï οδος", "ünï ΟΔΟΣ", "b c d e"]
    documents = [
        *enumerate(texts),
        (None, long_texts[1]),
        (3, long_texts[0]),
        (3, long_texts[0]),
    ]

    actual = find_contamination(
        table(spark, documents), table(spark, items, ITEMS_SCHEMA)
    ).drop("text_hash")

    assert sort_null_safe(actual.collect()) == sort_null_safe(
        brute_force_contamination(documents, items)
    )


def test_partial_containment_detects_single_word_edit(spark):
    item_words = [f"w{n}" for n in range(13)]
    rows = [
        (
            num_edits,
            " ".join(
                "x" if n in (6, 1)[:num_edits] else item_words[n] for n in range(13)
            ),
        )
        for num_edits in range(3)
    ]
    documents = table(spark, rows)

    decontaminated = drop_contaminated(
        documents,
        table(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA),
        containment=0.7,
    )

    assert decontaminated.columns == documents.columns
    assert decontaminated.select("doc_id").collect() == [(2,)]


@pytest.mark.parametrize(
    ("documents", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])]
)
def test_handles_empty_input(spark, documents, items):
    actual = find_contamination(
        table(spark, documents), table(spark, items, ITEMS_SCHEMA)
    ).drop("text_hash")
    assert actual.collect() == brute_force_contamination(documents, items)


def test_query_matches_brute_force_on_sample_data_without_python_udfs(
    spark, sample_dir
):
    documents, items = (
        list(
            zip(
                *pq.read_table(f"{sample_dir}/{name}.parquet")
                .select([0, 1])
                .to_pydict()
                .values()
            )
        )
        for name in ("documents", "benchmark")
    )

    actual = queries.benchmark_overlap(spark, sample_dir)

    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(actual)
    )
    assert sorted(actual.collect()) == sorted(
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force_contamination(
            documents, items
        )
    )
