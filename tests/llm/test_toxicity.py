import random

import pytest

from kilotrace.llm import queries
from kilotrace.llm.documents import read_table
from kilotrace.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import EDGE_CASE_TEXTS, random_text, table

LABELS = "doc_id long, toxic int"


def test_learns_bigrams_when_unigrams_are_uninformative(spark):
    # Synthetic data: each word is toxic for one fictional group and benign for the other.
    rng = random.Random(1)
    cases = [
        ("gnomes grub", 1),
        ("gnomes moss", 0),
        ("trolls moss", 1),
        ("trolls grub", 0),
    ]
    rows = [(n, f"{random_text(rng, 4)} {cases[n % 4][0]}!") for n in range(1200)]
    labels_df = spark.createDataFrame(
        [(n, cases[n % 4][1]) for n in range(1000)], LABELS
    )

    scores = score_toxicity(
        table(spark, rows[1000:]), train_toxicity(table(spark, rows), labels_df)
    ).collect()

    assert sum(
        (score >= 0.5) == cases[doc_id % 4][1] for doc_id, score in scores
    ) >= 0.95 * len(scores)


def test_handles_edge_cases_and_toxic_term_at_end_of_long_text(spark):
    rng = random.Random(2)
    # "grub" is a synthetic placeholder for a toxic term.
    rows = [
        (n, random_text(rng, rng.randint(5, 400)) + " Grub!" * (n % 5 == 0))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (400, 0),
        (999, 1),
    ]
    long_text = random_text(rng, 100_000)
    rows += [
        *enumerate(EDGE_CASE_TEXTS, start=400),
        (None, "ka"),
        (500, long_text),
        (501, f"{long_text} grub"),
        *rows[:3],
    ]
    documents_df = table(spark, rows)

    model = train_toxicity(
        documents_df, spark.createDataFrame(labels, LABELS), sample_terms=40_000
    )
    scored_rows = score_toxicity(documents_df, model).collect()

    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows)
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert scores[400] == scores[401] < 0.5
    assert scores[500] < 0.5 < scores[501]


@pytest.mark.parametrize("rows", [[], [(1, "ka"), (2, None)], [(1, "")]])
def test_scores_are_neutral_without_labels(spark, rows):
    model = train_toxicity(table(spark, rows), spark.createDataFrame([], LABELS))
    assert [
        row.score for row in score_toxicity(table(spark, rows), model).collect()
    ] == [0.5] * len(rows)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    rows = scored_df.join(read_table(spark, sample_dir, "labels"), "doc_id").collect()

    correctly_ranked = [
        toxic.score > clean.score
        for toxic in rows
        if toxic.toxic
        for clean in rows
        if not clean.toxic
    ]
    assert sum(correctly_ranked) >= 0.95 * len(correctly_ranked)
    assert sum(row.predicted == row.toxic for row in rows) >= 0.95 * len(rows)
