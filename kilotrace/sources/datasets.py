"""Read and write datasets that jobs overwrite in full: stage outputs and final exports."""

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count

from kilotrace.errors import InputError, VerificationError
from kilotrace.sources.csv_files import CSV_DIALECT
from kilotrace.sources.files import Folder, listing_without_locations
from kilotrace.sources.tables import expecting_input

_SPARK_OUTPUT_GLOB = "{part-*,_SUCCESS,_temporary,.*.crc}"
# Spark sizes input splits for reading file contents, so a metadata-only task can handle many of them.
_SPLITS_PER_LOOKUP_TASK = 100


def _safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer in overwrite mode. Raise if the path contains anything but complete or partial Spark output."""
    if not Folder(df.sparkSession, path).holds_only(_SPARK_OUTPUT_GLOB):
        raise InputError(
            f"{path} holds files that are not the output of an earlier run; choose another path"
        )
    return df.write.mode("overwrite")


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved Parquet dataset, raising ``InputError`` if it does not exist."""
    with expecting_input("dataset", path):
        return spark.read.parquet(path)


def write_stage(
    df: DataFrame, path: str, first_read: Callable[[DataFrame], int] | None = None
) -> int:
    """Overwrite a Snappy Parquet dataset, then verify and return its row count.

    Rows are counted during the write, and verification reads only the Parquet footers. ``first_read`` is a callback
    that needs to scan the saved data anyway and returns its row count. If that matches, the footer check is skipped.
    Otherwise the footer count is authoritative, since tasks retried after executor loss can double-count rows.
    """
    observation = Observation()
    _safe_overwrite_writer(
        df.observe(observation, count("*").alias("rows")), path
    ).parquet(path, compression="snappy")
    expected_count = observation.get["rows"]
    saved_df = df.sparkSession.read.schema(df.schema).parquet(path)
    if first_read and first_read(saved_df) == expected_count:
        return expected_count
    actual_count = saved_df.count()
    if actual_count != expected_count:
        raise VerificationError(
            f"{path} holds {actual_count} rows, but {expected_count} were written"
        )
    return actual_count


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a directory of CSV files with headers. Nulls are written as empty fields; empty strings are quoted."""
    _safe_overwrite_writer(df, path).options(**CSV_DIALECT).csv(path)


def sort_profiles(profiles: DataFrame, files: int = 1) -> DataFrame:
    """Range-partition and sort by ``id`` so that the output is globally sorted in file name order."""
    return profiles.repartitionByRange(files, "id").sortWithinPartitions("id")


def export_parquet(profiles: DataFrame, path: str, files: int = 1) -> int:
    """Export one row per person, sorted by id. One task writes each file, so increase ``files`` for large cohorts."""
    return write_stage(sort_profiles(profiles, files), path)


def export_csv(profiles: DataFrame, path: str, files: int = 1) -> None:
    """Export profiles like :func:`export_parquet`, but as CSV."""
    write_csv(sort_profiles(profiles, files), path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the paths, sizes and modification times of all files under ``path`` without reading their contents."""
    with listing_without_locations(spark):
        files = spark.read.option("recursiveFileLookup", "true").load(
            path, format="binaryFile"
        )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        files.rdd.getNumPartitions() // _SPLITS_PER_LOOKUP_TASK,
    )
    digest_expr = "concat_ws('-', count(*), hex(bit_xor(xxhash64(path, length, modificationTime))))"
    return files.coalesce(num_partitions).selectExpr(digest_expr).first()[0]
