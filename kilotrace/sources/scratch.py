"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from kilotrace.errors import InputError
from kilotrace.sources.files import Folder

_scoped_tables: ContextVar[list[Folder] | None] = ContextVar(
    "scoped_tables", default=None
)


def scratch_root(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None
        or urlparse(configured_dir).path.strip("./") not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise InputError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="kilotrace-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch directory path."""
    return str(output_dir) if output_dir else scratch_folder(spark, "output")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame for reuse by multiple downstream steps."""
    if _scoped_tables.get() is not None:
        return materialize_table(df)
    scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame like :func:`checkpoint`, but as Parquet.

    The table is compressed and has known size statistics. This suits point-level data and iterative self-joins,
    whose size estimates would otherwise compound with each iteration.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "table")
    if (tracked_tables := _scoped_tables.get()) is not None:
        tracked_tables.append(Folder(spark, path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the checkpoints and scratch tables created in this context. Required for long-running jobs."""
    tracked_tables = []
    token = _scoped_tables.set(tracked_tables)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for table in tracked_tables:
            table.remove()


def materialize_bucketed_table(
    df: DataFrame, key: str, min_buckets: int = 1
) -> DataFrame:
    """Like :func:`materialize_table`, but bucketed by ``key`` so that joins and aggregations on it avoid a shuffle.

    Each task writes one file per bucket it has rows for, so each input partition should contain few distinct keys.
    Bucketing requires a catalog table; the catalog entry is dropped immediately and the data files remain.
    """
    spark = df.sparkSession
    table_name = f"kilotrace_{uuid.uuid4().hex}"
    num_buckets = max(min_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    writer = df.write.bucketBy(
        min(num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))),
        key,
    )
    writer.saveAsTable(
        table_name,
        format="parquet",
        path=scratch_folder(spark, "buckets"),
        compression="zstd",
    )
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each query instead of waiting for garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    was_enabled = spark.conf.get(config_key) == "true"
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(config_key, "false")
