import random
from hashlib import sha256

import corpus_pipeline
from kilotrace.llm.documents import read_table
from tests.llm.support import (
    edited,
    sort_null_safe,
    random_text,
    table,
    tiktoken_encoding,
)


def save_tables(
    spark, data_dir, texts: list[tuple], benchmark_items: list[tuple]
) -> str:
    documents = [(doc_id, text, "xx", None, len(text or "")) for doc_id, text in texts]
    tables = {
        "documents": table(
            spark,
            documents,
            "doc_id long, text string, lang string, source string, n_chars long",
        ),
        "labels": table(
            spark, [(doc_id, 1) for doc_id, _ in texts[:40]], "doc_id long, quality int"
        ),
        "benchmark": table(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        *enumerate(random_text(rng, 200) for _ in range(60)),
        (None, random_text(rng, 40_000)),
    ]
    benchmark_text = random_text(rng, 30)
    # The corrupted text and the credential are synthetic test data.
    text_with_secret = random_text(rng, 200) + " password=notarealone"
    dirty_rows = [
        (100, "### $$$ " * 80),
        (101, None),
        (102, ""),
        clean_rows[3],
        (103, edited(rng, clean_rows[5][1], 1)),
    ]
    dirty_rows += [
        (104, f"{random_text(rng, 100)} {benchmark_text}"),
        (105, text_with_secret),
    ]
    data_dir = save_tables(
        spark, tmp_path, clean_rows + dirty_rows, [(1, benchmark_text)]
    )
    output_dir = str(tmp_path / "out")

    encoded = corpus_pipeline.run(spark, data_dir, output_dir).collect()

    decoded = [(row.doc_id, tiktoken_encoding().decode(row.ids)) for row in encoded]
    assert sort_null_safe(decoded) == sort_null_safe(
        [
            *clean_rows,
            (105, text_with_secret.replace("password=notarealone", "[REDACTED]")),
        ]
    )
    assert [row.decoded_sha256 for row in encoded] == [
        sha256(text.encode()).hexdigest() for _, text in decoded
    ]
    stage_outputs = [
        read_table(spark, output_dir, name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.count() for df in stage_outputs] == [65, 63, 62, 62]
    assert all(
        df.dtypes == read_table(spark, data_dir, "documents").dtypes
        for df in stage_outputs
    )
    assert stage_outputs[-1].filter("n_chars <> length(text)").isEmpty()


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, save_tables(spark, tmp_path, [], [])).collect() == []
    )
