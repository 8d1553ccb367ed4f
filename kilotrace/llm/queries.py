"""Queries that run the operators on the full tables in a data directory and return compact, comparable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from kilotrace.llm import bpe
from kilotrace.llm.chat import digest_conversations, format_conversations
from kilotrace.llm.decontamination import find_contamination
from kilotrace.llm.documents import read_table
from kilotrace.llm.minhash import SimilarityConfig, find_near_duplicates
from kilotrace.llm.pretokens import get_tokenizer_path
from kilotrace.llm.quality import classify_quality
from kilotrace.llm.repeats import remove_repeated_passages
from kilotrace.llm.secret_scan import PLAINTEXT_KINDS, find_secrets
from kilotrace.llm.token_files import read_token_files, write_token_files
from kilotrace.llm.top_k import exact_top_k, quantize
from kilotrace.llm.toxicity import score_toxicity, train_toxicity
from kilotrace.sources.scratch import output_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.8 on 4-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return find_near_duplicates(documents, SimilarityConfig(shingle_words=4)).drop(
        "text_hash"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 100+ bytes; return each document's removal counts and remaining text digest."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each conversation's turns and training text, reconstructed from its formatted segments."""
    return digest_conversations(
        format_conversations(read_table(spark, data_dir, "conversations"))
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether it is accepted."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), trusted_ids(spark, data_dir)
    ).drop("text_hash")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return digests of each document's token ids and decoded bytes."""
    ranks_path = get_tokenizer_path(RANKS_FILE, tokenizer_dir)
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), ranks_path, packed=True
    ).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_exprs = [
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
    ]
    return contamination.selectExpr(
        "doc_id", "n_words", "n_hit", *item_exprs, "contaminated"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for every 50th embedding, excluding self-matches."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return exact_top_k(vectors, vectors.filter("vec_id % 50 = 0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for 20% of the ids are ``held_out`` to evaluate accuracy."""
    held_out = expr("crc32(string(doc_id)) % 5 = 0")
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = expr("int(score >= 0.5) AS predicted")
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as compressed token files, then read back each document's offset, length and checksum."""
    path = f"{output_folder(spark, output_dir)}/tokens"
    documents = read_table(spark, data_dir, "documents")
    write_token_files(
        documents,
        path,
        get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    stored_tokens = read_token_files(spark, path, packed=True)
    return stored_tokens.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credentials found in each document, as counts per plaintext kind and ``kind:start:end`` spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAINTEXT_KINDS
        ),
        sha2(format_spans(filter_spans(*PLAINTEXT_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
