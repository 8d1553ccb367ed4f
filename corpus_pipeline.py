"""From raw documents to token ids: filter by quality, deduplicate, decontaminate, mask secrets, encode.

``sf_dir`` is a directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``. Every stage
except the last preserves its input columns. Stages that send text to Python workers cap the session's Arrow
batch size. Their results are evaluated lazily, so they leave the cap in place; :func:`run` resets it on exit.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from kilotrace import build_session
from kilotrace.llm import bpe
from kilotrace.llm.decontamination import drop_contaminated
from kilotrace.llm.documents import read_table
from kilotrace.llm.memory import limit_batches, limited_batches
from kilotrace.llm.minhash import SimilarityConfig, drop_near_duplicates
from kilotrace.llm.pretokens import get_tokenizer_path
from kilotrace.llm.quality import drop_low_quality
from kilotrace.llm.queries import RANKS_FILE, trusted_ids
from kilotrace.llm.secret_scan import redact_secrets
from kilotrace.sources.scratch import output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no text or with high perplexity under a model trained on the trusted documents."""
    limit_batches(spark)
    return drop_low_quality(docs, trusted_ids(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id from each group of exact or near duplicates."""
    limit_batches(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials without dropping any documents, and recompute ``n_chars`` if present."""
    limit_batches(spark)
    masked_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, with a hash of the decoded text for auditing."""
    limit_batches(spark)
    encoded_df = bpe.round_trip(docs, get_tokenizer_path(RANKS_FILE))
    return encoded_df.selectExpr(
        "doc_id",
        "ids",
        "bigint(size(ids)) AS n_tokens",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes a new dataset named after the stage, which the next reads."""
    output_path = output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    with limited_batches(spark):
        for name, stage in STAGES:
            stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}.parquet")
            docs = read_table(spark, output_path, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
