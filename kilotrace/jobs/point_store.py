"""Persisted GPS points, updated incrementally with files uploaded from returned GPS loggers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from kilotrace.plans.points import FIX_COLUMNS, POINT_COLUMNS, POINT_SCHEMA
from kilotrace.plans.uploads import rejected_uploads, uploaded_points
from kilotrace.sources.datasets import write_stage
from kilotrace.sources.scratch import checkpoint
from kilotrace.sources.stored_table import KeyedTable, by_week

# Duplicate rows for a GPS fix are ranked by these columns in descending order, and the first is kept.
_DEDUP_ORDER_COLUMNS = ("uploaded_at", "upload_id", "speed", "valid")


def ingest_uploads(uploads_df: DataFrame, quarantine_path: str) -> DataFrame:
    """Quarantine corrupt files and lines with a rejection reason, and return the remaining points."""
    write_stage(rejected_uploads(uploads_df), quarantine_path)
    return uploaded_points(uploads_df)


class PointStore:
    """Table with one row per GPS fix, partitioned by week.

    Merging a late-arriving file reads only the affected partitions and writes only that file's fixes.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{POINT_SCHEMA}, upload_id bigint, uploaded_at timestamp_ntz"
        self._table = KeyedTable(spark, path, schema, FIX_COLUMNS, by_week("local_ts"))
        self._precedence = [desc_nulls_last(name) for name in _DEDUP_ORDER_COLUMNS]

    def initialize(self, points_df: DataFrame) -> None:
        """Load the initial points from the live feed. No-op if the store already exists."""
        initial_df = points_df.selectExpr(
            "*",
            "bigint(NULL) AS upload_id",
            "cast(NULL AS timestamp_ntz) AS uploaded_at",
        )
        self._table.fill(initial_df, self._precedence)

    def merge(self, uploaded_df: DataFrame) -> None:
        """Upsert uploaded points. The latest upload takes precedence regardless of merge order."""
        updates_df = checkpoint(
            uploaded_df.withColumnRenamed("received_at", "uploaded_at")
        )
        self._table.merge(updates_df, self._precedence)

    def read(self) -> DataFrame:
        return self._table.read().select(*POINT_COLUMNS, "upload_id")
