"""Match GPS points to diary trips with an interval join on time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from kilotrace.operators.intervals import join_intervals
from kilotrace.operators.paths import PATH_POINT_COLUMNS
from kilotrace.operators.slices import deduplicate_within_slice
from kilotrace.plans.trips import TRIP_KEY_COLUMNS, TRIP_LABELS

MATCHED_COLUMNS = (
    "id",
    "tripkey",
    *PATH_POINT_COLUMNS,
    "speed",
    "valid",
    "trip_complexity",
    "main_mode_std",
)


def trip_intervals(
    timed_trips: DataFrame, labels: Sequence[str] = TRIP_LABELS
) -> DataFrame:
    """Select the trip columns needed for the interval join."""
    return timed_trips.select(*TRIP_KEY_COLUMNS, *labels, "start_ts", "end_ts")


def match_points_to_trips(points: DataFrame, timed_trips: DataFrame) -> DataFrame:
    """Left join each point to every trip row whose interval contains it. Unmatched points get null trip columns.

    ``points`` may be a streaming DataFrame. The size of the trips is evaluated eagerly to choose the join strategy.
    """
    return join_intervals(
        points, trip_intervals(timed_trips), "left", may_broadcast=True
    )


def project_matched_points(matched_df: DataFrame) -> DataFrame:
    return matched_df.select(*MATCHED_COLUMNS)


def build_matched_points(points: DataFrame, timed_trips: DataFrame) -> DataFrame:
    """Build the ``gps_with_trip`` dataset."""
    return project_matched_points(match_points_to_trips(points, timed_trips))


def inner_join_trips(
    fixes: DataFrame, timed_trips: DataFrame, labels: Sequence[str] = TRIP_LABELS
) -> DataFrame:
    """Inner join fixes to trips with a non-null key, adding ``labels``. The result is partitioned for slice windows.

    ``fixes`` should already be rebalanced for skew. Both the input and the result may contain duplicates.
    """
    intervals = (
        trip_intervals(timed_trips, labels).filter("tripkey IS NOT NULL").distinct()
    )
    return join_intervals(fixes, intervals).drop("start_ts", "end_ts")


def track_points(fixes: DataFrame, timed_trips: DataFrame) -> DataFrame:
    """Return the deduplicated fixes of each trip, with their slice columns."""
    return deduplicate_within_slice(
        inner_join_trips(fixes, timed_trips, labels=()),
        TRIP_KEY_COLUMNS,
        PATH_POINT_COLUMNS,
    )


def left_join_trips(fixes: DataFrame, timed_trips: DataFrame) -> DataFrame:
    """Like :func:`inner_join_trips`, but keep trips with a null key, and unmatched fixes with null trip columns."""
    return match_points_to_trips(fixes, trip_intervals(timed_trips).distinct())


def filter_outside_trips(events: DataFrame, timed_trips: DataFrame) -> DataFrame:
    """Return the events that fall outside all of the person's trips, including trips with a null key."""
    intervals = timed_trips.select("id", "start_ts", "end_ts").distinct()
    return join_intervals(events, intervals, "left_anti").select(*events.columns)
