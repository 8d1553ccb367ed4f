import math
import random
from collections import Counter
from functools import cache

import pytest

from kilotrace.llm import queries
from kilotrace.llm.documents import read_table
from kilotrace.llm.kneser_ney import compute_perplexity, train
from kilotrace.llm.quality import classify_quality, drop_low_quality
from tests.llm.support import EDGE_CASE_TEXTS, sort_null_safe, random_text, table
from tests.support import rows_moved

SCHEMA = "doc_id long, text string, lang string"


def byte_ngrams(text: str, order: int) -> list[bytes]:
    padded = b"\xff" * (order - 1) + text.encode()
    return [padded[start : start + order] for start in range(len(padded) - order + 1)]


def reference_ngram_model(texts: list[str], order: int):
    counts = {
        order: Counter(gram for text in texts for gram in byte_ngrams(text, order))
    }
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])

    @cache
    def discount(n: int, count: int) -> float:
        count_freq = Counter(counts[n].values())
        k = min(count, 3)
        if k and all(count_freq[c] for c in (1, 2, 3, 4)):
            estimate = (
                k
                - (k + 1)
                * count_freq[1]
                / (count_freq[1] + 2 * count_freq[2])
                * count_freq[k + 1]
                / count_freq[k]
            )
            return estimate if estimate > 0 else k / 2
        return k / 2

    @cache
    def probability(gram: bytes) -> float:
        if not gram:
            return 1 / 256
        n = len(gram)
        context_counts = [
            count for other, count in counts[n].items() if other[:-1] == gram[:-1]
        ]
        if not context_counts:
            return probability(gram[1:])
        backoff_mass = sum(discount(n, count) for count in context_counts)
        return (
            counts[n][gram]
            - discount(n, counts[n][gram])
            + backoff_mass * probability(gram[1:])
        ) / sum(context_counts)

    return probability


def test_perplexity_matches_reference_and_probabilities_sum_to_one(spark):
    rng = random.Random(1)
    trusted = [random_text(rng, 15) for _ in range(12)] + EDGE_CASE_TEXTS[4:7]
    texts = [*EDGE_CASE_TEXTS[1:], trusted[0], "k", "ka", random_text(rng, 20_000)]
    model = train(table(spark, enumerate([*trusted, None])), order=4)
    reference_model = reference_ngram_model(trusted, 4)

    result_df = compute_perplexity(
        table(spark, enumerate(texts)).select("doc_id", "text"), model, block_bytes=100
    )

    log_probs = [
        [math.log(reference_model(gram)) for gram in byte_ngrams(text, 4)]
        for text in texts
    ]
    assert sorted(result_df.collect()) == [
        (
            doc_id,
            len(values),
            (
                pytest.approx(math.exp(-sum(values) / len(values)), rel=1e-5)
                if values
                else None
            ),
        )
        for doc_id, values in enumerate(log_probs)
    ]
    contexts = [
        int.from_bytes(b"\1" + context + b"\0")
        for context in (b"ren", b"xyz", b"\xff\xff\xff")
    ]
    ngrams_df = spark.createDataFrame(
        [(context + byte,) for context in contexts for byte in range(256)], "gram long"
    )
    assert model.probabilities(ngrams_df).groupBy().sum("probability").first()[
        0
    ] == pytest.approx(len(contexts))


def test_shuffle_size_does_not_scale_with_per_block_vocabulary(spark, tmp_path):
    text = random_text(random.Random(3), 2000)
    model = train(table(spark, [(0, text)]))
    shuffle_counts = []
    for copies in (1, 12):
        texts_df = table(spark, enumerate([text] * copies)).select("doc_id", "text")
        with rows_moved(spark, tmp_path / f"log-{copies}") as metrics:
            assert (
                len(
                    {
                        row.perplexity
                        for row in compute_perplexity(
                            texts_df, model, block_bytes=100
                        ).collect()
                    }
                )
                == 1
            )
        shuffle_counts.append(metrics["shuffled"])

    assert shuffle_counts[1] - shuffle_counts[0] < 2 * len(set(byte_ngrams(text, 5)))


def test_each_language_has_its_own_threshold(spark):
    rng = random.Random(2)
    syllables_by_lang = {
        "plain": "ba be",
        "varied": " ".join(a + b for a in "dgkmnprstz" for b in "aeiou"),
    }
    clean_texts = [
        (random_text(rng, 300, syllables=syllables_by_lang[lang]), lang)
        for lang in syllables_by_lang
        for _ in range(60)
    ]
    varied = random_text(rng, 300, syllables=syllables_by_lang["varied"])
    edge_case_rows = [
        (200, varied, "varied"),
        (200, varied, "varied"),
        (None, varied, None),
        (201, "ba 17.3", "plain"),
    ]
    # Deliberately corrupted synthetic text.
    bad_rows = [
        (202, varied, "plain"),
        (200, varied.replace(" ", "### "), "varied"),
        (203, None, "plain"),
        (204, "", "xx"),
    ]
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(clean_texts)] + edge_case_rows
    documents_df = table(spark, rows + bad_rows, SCHEMA)

    filtered_df = drop_low_quality(
        documents_df, table(spark, [(n, "") for n in [*range(0, 120, 2), 0, None]])
    )

    assert filtered_df.columns == documents_df.columns
    assert sort_null_safe(
        filtered_df.select("doc_id", "text", "lang").collect()
    ) == sort_null_safe(rows)


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text", "en"), (2, "other text", None)]]
)
def test_accepts_all_documents_without_trusted_text(spark, rows):
    result_df = classify_quality(table(spark, rows, SCHEMA), table(spark, []))
    assert result_df.select("perplexity", "accepted").collect() == [
        (pytest.approx(256), True)
    ] * len(rows)


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    trusted_df = queries.trusted_ids(spark, sample_dir).filter("doc_id % 2 = 0")
    predictions_df = classify_quality(
        read_table(spark, sample_dir, "documents"), trusted_df
    )

    held_out_df = predictions_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).filter("doc_id % 2 = 1")
    acceptance_rates = dict(
        held_out_df.selectExpr("quality", "int(accepted) AS share")
        .groupBy("quality")
        .avg("share")
        .collect()
    )
    assert acceptance_rates[1] >= 0.99
    assert acceptance_rates[0] <= 0.25
