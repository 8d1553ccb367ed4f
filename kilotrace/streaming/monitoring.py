"""Streaming aggregations of the GPS feed: traffic speeds, recording sessions and feed health."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when

from kilotrace.functions.clock import (
    DAY_S,
    HOUR_S,
    MINUTE_S,
    add_seconds,
    to_period_index,
    period_start,
    to_second_index,
    seconds_between,
    week_start,
)
from kilotrace.functions.columns import sum_columns
from kilotrace.functions.geo import grid_cell
from kilotrace.operators.joins import lookup_join
from kilotrace.plans.points import cast_gps, reject_reason, valid_points
from kilotrace.sources.scratch import checkpoint
from kilotrace.sources.stored_table import KeyedTable, by_week
from kilotrace.streaming.feeds import MergeJob

# A point is late if it is received more than this many seconds after its event time.
MAX_DELAY_S = DAY_S


class CellSpeeds(MergeJob):
    """Aggregates reported speeds per grid cell and 15-minute tumbling window.

    Points received over a day late, or before their event time, are quarantined in ``untimely``. Counts and
    sums for the remaining points are added to the stored windows, so files may arrive in any order.
    """

    _KEYS = ("window_start", "cell_y", "cell_x")
    _WINDOW_S = 15 * MINUTE_S

    def __init__(
        self, spark: SparkSession, output_dir: str, cells_per_degree: int = 100
    ):
        super().__init__(spark, output_dir)
        self._cells_per_degree = cells_per_degree
        schema = (
            "window_start timestamp_ntz, cell_y int, cell_x int, "
            "point_count bigint, stopped_count bigint, speed_sum double, max_speed double"
        )
        self._windows = KeyedTable(
            spark, self.path("cell_speeds"), schema, self._KEYS, by_week("window_start")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._windows.has_batch(batch_id):
            return
        points = checkpoint(valid_points(batch_df, "received_at"))
        within_max_delay = col("received_at").between(
            col("local_ts"), add_seconds("local_ts", MAX_DELAY_S)
        )
        is_on_time = coalesce(within_max_delay, lit(False))
        points.filter(~is_on_time).write.parquet(
            self.path(f"untimely/batch={batch_id}"), mode="overwrite"
        )

        incoming_metrics = points.filter(is_on_time).select(
            period_start(
                to_period_index("local_ts", self._WINDOW_S), self._WINDOW_S
            ).alias("window_start"),
            *grid_cell("lat", "lon", self._cells_per_degree),
            *map(expr, ("1 AS point_count", "int(speed = 0) AS stopped_count")),
            *map(expr, ("speed AS speed_sum", "speed AS max_speed")),
        )
        agg_exprs = [
            *sum_columns("point_count", "stopped_count", "speed_sum"),
            expr("max(max_speed) AS max_speed"),
        ]
        existing_metrics = self._windows.matching(incoming_metrics, self._KEYS)
        self._windows.upsert(
            incoming_metrics.unionByName(existing_metrics)
            .groupBy(*self._KEYS)
            .agg(*agg_exprs),
            batch_id,
        )

    def result(self) -> DataFrame:
        metric_exprs = (
            "point_count",
            "stopped_count",
            "speed_sum / point_count AS avg_speed",
            "max_speed",
        )
        return self._windows.read().selectExpr(*self._KEYS, *metric_exprs)


class LoggerSessions(MergeJob):
    """Sessionizes each logger's points, starting a new session after a gap longer than ``max_gap_s``.

    Each batch is aggregated into time spans and merged with its participants' stored sessions, so a late point
    can extend a session or merge two. Points are not stored, and only changed sessions are written.
    """

    def __init__(self, spark: SparkSession, output_dir: str, max_gap_s: int = 600):
        super().__init__(spark, output_dir)
        self._max_gap_s = max_gap_s
        schema = "id string, start_ts timestamp_ntz, end_ts timestamp_ntz, point_count bigint, max_speed double"
        self._sessions = KeyedTable(
            spark, self.path("sessions"), schema, ["id", "end_ts"], by_week("end_ts")
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._sessions.has_batch(batch_id):
            return
        point_spans = valid_points(batch_df).selectExpr(
            "id",
            "local_ts AS start_ts",
            "local_ts AS end_ts",
            "1 AS point_count",
            "speed AS max_speed",
        )
        # Points in the same max_gap_s time bucket always share a session, so pre-aggregate them without sorting.
        spans = checkpoint(
            _merge_spans(
                point_spans.withColumn(
                    "group", to_period_index("start_ts", self._max_gap_s)
                )
            )
        )
        # Prune partitions: sessions that ended before the cutoff week are too old to merge with any new point.
        cutoff_week = spans.select(
            week_start(add_seconds(F.min("start_ts"), -self._max_gap_s)).cast("string")
        ).first()[0]
        recent_partitions = [
            week
            for week in self._sessions.partitions
            if cutoff_week and week >= cutoff_week
        ]
        existing_sessions = checkpoint(
            self._sessions.matching(spans, ["id"], recent_partitions)
        )
        merged_sessions = checkpoint(
            self._sessionize(spans.unionByName(existing_sessions))
        )
        self._sessions.upsert(
            merged_sessions.subtract(existing_sessions),
            batch_id,
            removing=existing_sessions.subtract(merged_sessions),
        )

    def _sessionize(self, spans: DataFrame) -> DataFrame:
        window = Window.partitionBy("id").orderBy("start_ts", "end_ts")
        prev_max_end_ts = F.max("end_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_spans = spans.withColumn(
            "opens", seconds_between(prev_max_end_ts, "start_ts") > self._max_gap_s
        )
        return _merge_spans(
            flagged_spans.withColumn("group", count_if("opens").over(window))
        )

    def result(self) -> DataFrame:
        return self._sessions.read()


def _merge_spans(spans: DataFrame) -> DataFrame:
    agg_exprs = (
        "min(start_ts) AS start_ts",
        "max(end_ts) AS end_ts",
        "sum(point_count) AS point_count",
        "max(max_speed) AS max_speed",
    )
    return spans.groupBy("id", "group").agg(*map(expr, agg_exprs)).drop("group")


class FeedHealth(MergeJob):
    """Tracks row volume, reporting loggers, rejected rows and lateness per arrival hour.

    Metrics are also stored per hour and file, which keeps the distinct file count exact across batches and
    helps trace problems to a logger. Each batch updates both tables incrementally.
    """

    _KEYS = ("hour_start", "file_name")
    _COUNTS = ("row_count", "rejected_rows", "late_rows")
    _FIGURES = "rejected_rows bigint, late_rows bigint, max_delay_s bigint"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        partitioning = by_week("hour_start")
        file_hour_schema = f"hour_start timestamp_ntz, file_name string, row_count bigint, {self._FIGURES}"
        hour_schema = f"hour_start timestamp_ntz, row_count bigint, file_count bigint, {self._FIGURES}"
        self._file_hours = KeyedTable(
            spark, self.path("file_hours"), file_hour_schema, self._KEYS, partitioning
        )
        self._hours = KeyedTable(
            spark, self.path("hours"), hour_schema, ["hour_start"], partitioning
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._file_hours.has_batch(batch_id):
            return
        agg_exprs = [
            *sum_columns(*self._COUNTS),
            expr("max(max_delay_s) AS max_delay_s"),
        ]
        incoming_metrics = checkpoint(
            _row_metrics(batch_df).groupBy(*self._KEYS).agg(*agg_exprs)
        )
        existing_metrics = checkpoint(
            self._file_hours.matching(incoming_metrics, self._KEYS)
        )
        # Update hours before file_hours, so a batch replayed after a partial write can still identify new files.
        if not self._hours.has_batch(batch_id):
            seen_files = existing_metrics.select(
                *self._KEYS, lit(0).alias("file_count")
            )
            increments = (
                lookup_join(incoming_metrics, seen_files, self._KEYS, "left")
                .fillna({"file_count": 1})
                .drop("file_name")
            )
            hourly_metrics = increments.unionByName(
                self._hours.matching(incoming_metrics, ["hour_start"])
            )
            self._hours.upsert(
                hourly_metrics.groupBy("hour_start").agg(
                    *sum_columns("file_count"), *agg_exprs
                ),
                batch_id,
            )
        self._file_hours.upsert(
            incoming_metrics.unionByName(existing_metrics)
            .groupBy(*self._KEYS)
            .agg(*agg_exprs),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._hours.read()


def _row_metrics(raw_df: DataFrame) -> DataFrame:
    delay_s = when(
        reject_reason().isNull(),
        to_second_index("received_at") - to_second_index("parsed.local_ts"),
    )
    hour_start = period_start(to_period_index("received_at", HOUR_S), HOUR_S)
    return (
        cast_gps(raw_df)
        .select(
            hour_start.alias("hour_start"), "file_name", delay_s.alias("max_delay_s")
        )
        .selectExpr(
            "*",
            "1 AS row_count",
            "IF(max_delay_s IS NULL, 1, 0) AS rejected_rows",
            f"IF(max_delay_s > {MAX_DELAY_S}, 1, 0) AS late_rows",
        )
    )
