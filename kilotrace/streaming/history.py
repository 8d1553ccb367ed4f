"""Version history (SCD Type 2) of diary corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from kilotrace.functions.clock import MINUTE_S, to_period_index
from kilotrace.operators.ranking import with_running_total
from kilotrace.plans.corrections import filter_supported_changes
from kilotrace.plans.trips import TRIP_KEY_COLUMNS
from kilotrace.sources.scratch import checkpoint
from kilotrace.sources.stored_table import DEFAULT_BUCKETS, KeyedTable, by_hash
from kilotrace.sources.tables import SCHEMAS
from kilotrace.streaming.feeds import MergeJob

_SCHEMA = (
    "change_id bigint, version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, is_live boolean, "
    f"change_kind string, {SCHEMAS['trips']}"
)


def number_versions(changes: DataFrame) -> DataFrame:
    """Number each trip's distinct changes by ``valid_from`` and set ``valid_to`` to the next version's start.

    A self-join on the version number avoids a per-trip window, which would be skewed by heavily edited trips.
    """
    minute_index = to_period_index("valid_from", MINUTE_S)
    running_counts = with_running_total(
        changes, TRIP_KEY_COLUMNS, ["valid_from", "change_id"], minute_index, lit(1)
    )
    versions = checkpoint(
        running_counts.withColumn("version_no", expr("int(before + 1)"))
    )
    end_times = versions.selectExpr(
        *TRIP_KEY_COLUMNS, "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return (
        versions.join(end_times, [*TRIP_KEY_COLUMNS, "version_no"], "left")
        .withColumn("is_live", expr("version_no = total AND change_kind = 'upsert'"))
        .drop("before", "total")
    )


class TripHistory(MergeJob):
    """Maintains every version of each corrected trip with its validity period.

    The history of each trip in a batch is rebuilt, so late changes are ordered correctly and duplicates are ignored.
    """

    table = "trip_corrections"

    def __init__(
        self, spark: SparkSession, output_dir: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, output_dir)
        self._history = KeyedTable(
            spark,
            self.path("history"),
            _SCHEMA,
            TRIP_KEY_COLUMNS,
            by_hash(TRIP_KEY_COLUMNS, buckets),
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_changes = filter_supported_changes(batch_df).withColumnRenamed(
            "edited_at", "valid_from"
        )
        existing_changes = self._history.matching(
            incoming_changes, TRIP_KEY_COLUMNS
        ).select(*incoming_changes.columns)
        self._history.upsert(
            number_versions(
                checkpoint(incoming_changes.union(existing_changes).distinct())
            )
        )

    def result(self) -> DataFrame:
        return self._history.read()
