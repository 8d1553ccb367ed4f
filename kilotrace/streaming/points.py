"""Streaming jobs that incrementally update the point tables and per-person emissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kilotrace.assumptions import Assumptions
from kilotrace.functions.clock import week_start
from kilotrace.functions.parsing import parse_participant_id
from kilotrace.operators.crowds import rebalance_skewed_slices
from kilotrace.operators.joins import lookup_join, adaptive_semi_join
from kilotrace.operators.paths import PATH_POINT_COLUMNS
from kilotrace.operators.slices import deduplicate_within_slice, with_slices
from kilotrace.plans import emissions, matching, points
from kilotrace.plans.trips import TRIP_KEY_COLUMNS, TRIP_LABELS
from kilotrace.sources.scratch import checkpoint
from kilotrace.sources.stored_table import KeyedTable, VersionedTable, by_date
from kilotrace.streaming.feeds import MergeJob, StreamJob

_TRIP_SLICE_SCHEMA = "id string, tripkey string, main_mode_std string, trip_complexity string, slice bigint"
_FIX_SCHEMA = f"{_TRIP_SLICE_SCHEMA}, local_ts timestamp_ntz, lat double, lon double"
_SUMMARY_SCHEMA = (
    f"{_TRIP_SLICE_SCHEMA}, piece int, point_count bigint, segment_count bigint, distance_km double, max_gap_s bigint, "
    "first_ts timestamp_ntz, first_lat double, first_lon double, "
    "last_ts timestamp_ntz, last_lat double, last_lon double, first_week date"
)
_METRICS_SCHEMA = f"id string, {emissions.METRICS_SCHEMA}, first_week date"
_MATCHED_SCHEMA = f"{points.POINT_SCHEMA}, tripkey string, trip_complexity string, main_mode_std string"


class PointIngest(MergeJob):
    """Ingests valid points, deduplicating across all batches, and quarantines invalid rows.

    Each batch is compared only with the date partitions that its points belong to.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._points = VersionedTable(
            spark, self.path("points"), points.POINT_SCHEMA, by_date("local_ts")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        points.rejected_rows(batch_df).write.parquet(
            self.path(f"rejected/batch={batch_id}"), mode="overwrite"
        )
        self._points.add_new(checkpoint(points.valid_points(batch_df).distinct()))

    def result(self) -> DataFrame:
        return self._points.read()


class TripMatching(StreamJob):
    """Matches points to trips and appends them to ``gps_with_trip`` using Spark's exactly-once file sink."""

    def __init__(self, spark: SparkSession, output_dir: str, timed_trips: DataFrame):
        super().__init__(spark, output_dir)
        self._trips = checkpoint(matching.trip_intervals(timed_trips))

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        matched_points = matching.build_matched_points(
            points.valid_points(stream_df), self._trips
        )
        return {
            "match": matched_points.writeStream.format("parquet").option(
                "path", self.path("gps_with_trip")
            )
        }

    def result(self) -> DataFrame:
        matched_points = self.spark.read.schema(_MATCHED_SCHEMA).parquet(
            self.path("gps_with_trip")
        )
        return matching.project_matched_points(matched_points)


class PersonEmissions(MergeJob):
    """Maintains exact values of the seven per-person metrics, even with late and out-of-order points.

    Each batch is added to the stored fixes. Only the affected trip slices are recomputed, and the affected
    participants' metrics are re-aggregated from their stored slice summaries. Every step is idempotent
    because values are replaced rather than incremented, so any part of a batch can be replayed safely.

    Summaries and metrics are partitioned by the week of each person's first trip. People report for about
    a week, so a batch reads only the latest few partitions however long the study runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        timed_trips: DataFrame,
        assumptions: Assumptions = Assumptions(),
    ):
        super().__init__(spark, output_dir)
        self._trips = checkpoint(matching.trip_intervals(timed_trips))
        self._assumptions = assumptions
        partitioning = by_date("first_week")
        self._fixes = VersionedTable(
            spark, self.path("trip_fixes"), _FIX_SCHEMA, by_date("local_ts")
        )
        self._summaries = KeyedTable(
            spark,
            self.path("trip_slices"),
            _SUMMARY_SCHEMA,
            [*TRIP_KEY_COLUMNS, "slice"],
            partitioning,
        )
        self._metrics = KeyedTable(
            spark, self.path("metrics"), _METRICS_SCHEMA, ["id"], partitioning
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        trips = checkpoint(
            adaptive_semi_join(
                self._trips,
                batch_df.select(parse_participant_id("file_name").alias("id")),
                ["id"],
            )
        )
        first_weeks = trips.groupBy("id").agg(
            week_start(F.min("start_ts")).alias("first_week")
        )
        matched_points = matching.inner_join_trips(
            points.balanced_points(batch_df), trips
        )
        incoming_fixes = deduplicate_within_slice(
            matched_points, TRIP_KEY_COLUMNS, (*PATH_POINT_COLUMNS, *TRIP_LABELS)
        )

        affected_fixes = with_slices(
            rebalance_skewed_slices(self._store_fixes(incoming_fixes).drop("slice"))
        )
        updated_summaries = checkpoint(
            lookup_join(
                emissions.summarize_trip_slices(affected_fixes), first_weeks, ["id"]
            )
        )
        self._summaries.upsert(updated_summaries)

        metrics = emissions.person_metrics_from_slices(
            self._summaries.matching(updated_summaries, ["id"]), self._assumptions
        )
        self._metrics.upsert(lookup_join(metrics, first_weeks, ["id"]))

    def _store_fixes(self, incoming_fixes: DataFrame) -> DataFrame:
        """Store the incoming fixes and return all fixes in the affected slices, possibly with duplicates.

        Existing fixes are looked up before the insert to avoid joining a large batch with itself.
        """
        if not self._fixes.partitions:
            self._fixes.commit(incoming_fixes)
            return self._fixes.read()
        incoming_fixes = checkpoint(incoming_fixes)
        existing_fixes = checkpoint(
            self._fixes.matching(incoming_fixes, [*TRIP_KEY_COLUMNS, "slice"])
        )
        self._fixes.add_new(incoming_fixes)
        return existing_fixes.union(incoming_fixes.select(*existing_fixes.columns))

    def result(self) -> DataFrame:
        return self._metrics.read().drop("first_week")
