"""Nearest-trip matching and undeclared trip detection for GPS points outside all declared trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count_if, expr

from kilotrace.functions.clock import add_seconds, seconds_between
from kilotrace.functions.geo import haversine_km
from kilotrace.operators.intervals import join_intervals
from kilotrace.operators.paths import path_aggregates, summarize_slices, with_entry_step
from kilotrace.operators.slices import SLICE_ORDER, with_slices
from kilotrace.plans.matching import filter_outside_trips, trip_intervals
from kilotrace.plans.trips import restrict_to_cohort


def nearest_trips(
    points: DataFrame, timed_trips: DataFrame, tolerance_s: int = 300
) -> DataFrame:
    """Match each timestamp outside all trips to the nearest trip within ``tolerance_s``, if any.

    ``offset_s`` is negative before the trip and positive after it. Ties between a preceding and a
    following trip resolve to the preceding one.
    """
    unmatched_points = filter_outside_trips(
        points.select("id", "local_ts"), timed_trips
    ).distinct()
    padded_intervals = (
        trip_intervals(timed_trips, labels=())
        .filter("tripkey IS NOT NULL AND start_ts <= end_ts")
        .distinct()
        .withColumns(
            {
                "departure_ts": col("start_ts"),
                "arrival_ts": col("end_ts"),
                "start_ts": add_seconds("start_ts", -tolerance_s),
                "end_ts": add_seconds("end_ts", tolerance_s),
            }
        )
    )
    nearest_boundary_ts = expr("IF(local_ts < departure_ts, departure_ts, arrival_ts)")
    return (
        join_intervals(unmatched_points, padded_intervals, "left")
        .withColumn("offset_s", seconds_between(nearest_boundary_ts, "local_ts"))
        .groupBy("lane", "id", "local_ts")
        .agg(
            expr(
                "min(struct(abs(offset_s), offset_s < 0, tripkey, offset_s)) AS nearest"
            )
        )
        .select("id", "local_ts", "nearest.tripkey", "nearest.offset_s")
    )


def undeclared_trips(
    fixes_with_speed: DataFrame,
    timed_trips: DataFrame,
    cohort: DataFrame,
    min_speed_kmh: float = 2.0,
    max_gap_s: int = 300,
    min_points: int = 5,
    min_direct_km: float = 0.3,
) -> DataFrame:
    """Find runs of moving fixes outside all declared trips that end at least ``min_direct_km`` from their start.

    The slice length equals the maximum gap within a run, so a run boundary never falls inside a slice
    and runs can be detected from the slice summaries alone.
    """
    moving_fixes = filter_outside_trips(
        fixes_with_speed.filter(col("speed") >= min_speed_kmh), timed_trips
    )
    slices = with_entry_step(
        summarize_slices(with_slices(moving_fixes, slice_s=max_gap_s), ["id"]), ["id"]
    )
    person_window = Window.partitionBy("id").orderBy(expr(SLICE_ORDER))
    runs = (
        slices.withColumn(
            "distance_km",
            expr(f"distance_km + IF(entry_s <= {max_gap_s}, entry_km, 0)"),
        )
        .withColumn("run", count_if(expr(f"entry_s > {max_gap_s}")).over(person_window))
        .groupBy("id", "run")
        .agg(*path_aggregates())
        .filter(f"point_count >= {min_points}")
        .filter(
            haversine_km("first_lat", "first_lon", "last_lat", "last_lon")
            >= min_direct_km
        )
    )
    detected_trips = runs.selectExpr(
        "id", "first_ts AS start_ts", "last_ts AS end_ts", "point_count", "distance_km"
    )
    return restrict_to_cohort(detected_trips, cohort)
