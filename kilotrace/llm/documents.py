"""Shared schema conventions and helpers for document tables.

A document is a row with an integer ``doc_id`` and a ``text``, both nullable. Operators select only the
columns they need, so extra columns never cause name collisions, and return one row per input row. Ids
need not be unique: the document key is the id together with a hash of the text.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from kilotrace.llm.memory import ManagedValue
from kilotrace.operators.joins import broadcast_if_small
from kilotrace.sources.scratch import prompt_shuffle_cleanup, materialize_table
from kilotrace.sources.tables import ParquetSource

DOCUMENT_KEY_COLUMNS = ("doc_id", "text_hash")

_BROADCAST_BYTES = 16 * 1024**2
_SMALL_FILE_BYTES = 128 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return ParquetSource(spark, data_dir).read(name)


def select_keyed_documents(
    documents: DataFrame, *extra_columns: str | Column
) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, ``text`` and any extra columns, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return documents.select(
        doc_id, F.hash(text).alias("text_hash"), text.alias("text"), *extra_columns
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small single-file input across all cores, since a single row group would run as one task."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(parallelism)
        if estimated_bytes <= _SMALL_FILE_BYTES and len(df.inputFiles()) == 1
        else df
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write an intermediate result to shared scratch storage and clean up its upstream shuffle files."""
    with prompt_shuffle_cleanup(df.sparkSession):
        return materialize_table(df)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that lazily calls ``factory(*args)`` once per Python worker and caches it across tasks.

    A worker releases the value's memory when it starts a task that does not use it.
    """
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        if "built" not in broadcast_state.value:
            broadcast_state.value["built"] = ManagedValue(
                factory(*broadcast_state.value["arguments"])
            )
        return broadcast_state.value["built"].value

    return get_or_create


def measured(df: DataFrame) -> DataFrame:
    """Mark a join input for broadcast if its measured size is small enough; otherwise leave it to be shuffled."""
    return broadcast_if_small(df, _BROADCAST_BYTES)


def exclude_documents(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``excluded_keys`` on the document key, preserving all input columns."""
    return _join_on_document_key(documents, excluded_keys, "left_anti")


def only(documents: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Semi-join ``documents`` with ``included_keys`` on the document key, preserving all input columns."""
    return _join_on_document_key(documents, included_keys, "left_semi")


def _join_on_document_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    distinct_keys = measured(keys.select(*DOCUMENT_KEY_COLUMNS).distinct()).alias(
        "listed"
    )
    join_condition = "document.doc_id <=> listed.doc_id AND hash(coalesce(string(document.text), '')) = listed.text_hash"
    return documents.alias("document").join(distinct_keys, expr(join_condition), how)
