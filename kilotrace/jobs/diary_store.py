"""Persisted raw trip diary, updated incrementally from interviewers' corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kilotrace.operators.ranking import top_n_per_key
from kilotrace.plans.corrections import (
    CHANGE_COLUMNS,
    get_latest_changes,
    latest_change_order,
)
from kilotrace.plans.trips import TRIP_KEY_COLUMNS
from kilotrace.sources.scratch import checkpoint
from kilotrace.sources.stored_table import DEFAULT_BUCKETS, KeyedTable, by_hash
from kilotrace.sources.tables import SCHEMAS


class DiaryStore:
    """Trip table that records each row's latest change and keeps deleted trips as tombstones.

    This makes merges idempotent: replayed changes and stale, out-of-order changes have no effect.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self._table = KeyedTable(
            spark,
            path,
            SCHEMAS["trip_corrections"],
            TRIP_KEY_COLUMNS,
            by_hash(TRIP_KEY_COLUMNS, buckets),
        )

    def initialize(self, trips_df: DataFrame) -> None:
        """Load the initial diary snapshot. No-op if the store already exists."""
        if not self._table.exists:
            null_change_cols = (
                "bigint(NULL) AS change_id",
                "cast(NULL AS timestamp_ntz) AS edited_at",
            )
            self._table.upsert(
                trips_df.selectExpr("*", *null_change_cols, "'upsert' AS change_kind")
            )

    def merge(self, corrections_df: DataFrame) -> dict[str, int]:
        """Apply corrections and return how many trips were ``inserted``, ``updated`` and ``deleted``."""
        changes_df = checkpoint(get_latest_changes(corrections_df))
        change_counts = self._count_effects(changes_df)
        self._table.merge(changes_df, latest_change_order())
        return change_counts

    def read(self) -> DataFrame:
        return self._table.read().filter("change_kind = 'upsert'").drop(*CHANGE_COLUMNS)

    def _count_effects(self, changes_df: DataFrame) -> dict[str, int]:
        stored_df = top_n_per_key(
            self._table.matching(changes_df, TRIP_KEY_COLUMNS),
            TRIP_KEY_COLUMNS,
            latest_change_order(),
        )
        stored_versions_df = stored_df.selectExpr(
            *TRIP_KEY_COLUMNS,
            "struct(edited_at, change_id) AS stored_version",
            "change_kind = 'upsert' AS was_live"
        )
        new_changes_df = changes_df.join(
            stored_versions_df, list(TRIP_KEY_COLUMNS), "left"
        ).filter(
            "stored_version IS NULL OR struct(edited_at, change_id) > stored_version"
        )
        count_exprs = (
            "count_if(change_kind = 'upsert' AND was_live IS NOT TRUE) AS inserted",
            "count_if(change_kind = 'upsert' AND was_live) AS updated",
            "count_if(change_kind = 'delete' AND was_live) AS deleted",
        )
        return new_changes_df.agg(*map(expr, count_exprs)).first().asDict()
