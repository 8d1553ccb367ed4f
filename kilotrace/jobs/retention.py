"""Retention policy for saved GPS points: delete expired positions while preserving their CO2 totals."""

import uuid
from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from kilotrace.assumptions import EMISSION_FACTORS
from kilotrace.functions.columns import sum_columns
from kilotrace.operators.crowds import draw_sample
from kilotrace.operators.joins import broadcast_if_small, lookup_join
from kilotrace.plans import emissions
from kilotrace.plans.trips import TRIP_KEY_COLUMNS
from kilotrace.sources.files import Folder
from kilotrace.sources.scratch import scratch_scope, materialize_table
from kilotrace.sources.stored_table import VersionedTable, by_week

_LABELS_SCHEMA = "trip_complexity string, main_mode_std string"
_POINTS_SCHEMA = "id string, tripkey string, local_ts timestamp_ntz, lat double, lon double, speed double, valid string"
_ARCHIVE_SCHEMAS = {
    "trips": f"id string, tripkey string, {_LABELS_SCHEMA}, trip_distance_km double, trip_co2_g double",
    "deletions": "id string, deleted_rows bigint",
}
_FIGURES = (
    "deleted_rows",
    "kept_rows",
    "archived_trips",
    "archived_co2_g",
    "live_co2_g",
)


class RetainedPoints(VersionedTable):
    """Matched points partitioned by week, with an archive of aggregates for expired points.

    The rewritten partitions and their archive entry are committed atomically in one version, so a trip is
    always either live or archived, never both, even if a run is interrupted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        factors: Mapping[str, float] = EMISSION_FACTORS,
    ):
        super().__init__(
            spark, path, f"{_POINTS_SCHEMA}, {_LABELS_SCHEMA}", by_week("local_ts")
        )
        self._archive = Folder(spark, f"{path}/archive")
        self._factors = factors

    def initialize(self, matched_df: DataFrame) -> None:
        """Populate a new store. Do nothing if it already exists, so expired points are never restored."""
        if not self.exists:
            self.commit(matched_df)

    def expire(self, cutoff: datetime) -> list[str]:
        """Archive and delete trips that lie entirely before ``cutoff``, along with unmatched points before it.

        Only weekly partitions with expired rows are rewritten. Their old files are deleted if this writer created
        them. Folders from earlier runs are returned instead, and still contain positions until removed manually.
        """
        is_old = expr(f"local_ts < TIMESTAMP_NTZ '{cutoff}'")
        with scratch_scope():
            recent_df = (
                self.read()
                .filter(~is_old & col("tripkey").isNotNull())
                .select(*TRIP_KEY_COLUMNS)
                .distinct()
            )
            active_df = broadcast_if_small(
                materialize_table(recent_df).withColumn("ongoing", lit(True))
            )
            is_expired = is_old & col("ongoing").isNull()
            weeks = self.partitions_of(
                lookup_join(self.read(), active_df, TRIP_KEY_COLUMNS, "left").filter(
                    is_expired
                )
            )
            if weeks:
                points_df = lookup_join(
                    self.read(weeks), active_df, TRIP_KEY_COLUMNS, "left"
                )
                self._replace(
                    weeks,
                    kept=points_df.filter(~is_expired),
                    expired=points_df.filter(is_expired),
                )
        return self.unused_folders()

    def archived_trips(self) -> DataFrame:
        """Return the distance and CO2 of each expired trip with recorded movement."""
        return self._archived("trips")

    def balance_sheet(self) -> DataFrame:
        """Return deleted and retained row counts, archived trip counts, and archived and live CO2 per person."""
        live_df = self.read()
        trips_df = (
            self.archived_trips()
            .groupBy(*TRIP_KEY_COLUMNS)
            .agg(*sum_columns("trip_co2_g"))
        )
        metric_dfs = [
            self._archived("deletions"),
            live_df.selectExpr("id", "1L AS kept_rows"),
            trips_df.selectExpr(
                "id", "1L AS archived_trips", "trip_co2_g AS archived_co2_g"
            ),
            self._measure(live_df).selectExpr("id", "trip_co2_g AS live_co2_g"),
        ]
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
        )
        return combined_df.groupBy("id").agg(*sum_columns(*_FIGURES)).fillna(0)

    def _replace(self, weeks: list[str], kept: DataFrame, expired: DataFrame) -> None:
        entry_id = uuid.uuid4().hex
        stale_folders = self._folders_of(weeks)
        deletions_df = expired.groupBy("id").agg(count("*").alias("deleted_rows"))
        for dataset, totals_df in {
            "trips": self._measure(expired),
            "deletions": deletions_df,
        }.items():
            totals_df.write.parquet(self._archive.child(f"{entry_id}/{dataset}"))
        self._publish(kept, stale_folders, archive=[*self._archive_entries, entry_id])
        for folder in stale_folders:
            if folder.partition("/")[0] in self._own_writes:
                Folder(self._spark, self._data.child(folder)).remove()

    def _measure(self, df: DataFrame) -> DataFrame:
        return emissions.summarize_trips(
            emissions.matched_to_stretches(df, draw_sample(df), self._factors)
        )

    @property
    def _archive_entries(self) -> list[str]:
        return self._versions.latest.get("archive", [])

    def _archived(self, dataset: str) -> DataFrame:
        paths = [
            self._archive.child(f"{entry_id}/{dataset}")
            for entry_id in self._archive_entries
        ]
        if not paths:
            return self._spark.createDataFrame([], _ARCHIVE_SCHEMAS[dataset]).limit(0)
        return self._spark.read.schema(_ARCHIVE_SCHEMAS[dataset]).parquet(*paths)
