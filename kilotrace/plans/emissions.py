"""Compute distance and CO2 per segment, trip and person from GPS fixes matched to trips."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from kilotrace.assumptions import EMISSION_FACTORS, Assumptions
from kilotrace.functions.clock import HOUR_S, seconds_between
from kilotrace.functions.columns import sum_columns, with_column_once
from kilotrace.functions.geo import haversine_km
from kilotrace.functions.modes import emission_factor
from kilotrace.operators.crowds import rebalance_skewed_slices
from kilotrace.operators.joins import lookup_join
from kilotrace.operators.paths import (
    FIRST,
    LAST,
    PATH_POINT_COLUMNS,
    PREVIOUS,
    slices_to_stretches,
    path_order,
    path_aggregates,
    summarize_slices,
)
from kilotrace.operators.slices import with_lag_across_slices, with_slices
from kilotrace.plans.trips import TRIP_KEY_COLUMNS, TRIP_LABELS

METRICS = (
    "total_distance_km_week",
    "total_co2_g_week",
    "co2_kg_per_week",
    "co2_kg_per_day",
    "total_trips_week",
    "avg_trip_distance_km",
    "co2_g_per_km",
)
METRICS_SCHEMA = ", ".join(
    f"{name} {'bigint' if name == 'total_trips_week' else 'double'}" for name in METRICS
)

MAX_GROUND_SPEED_KMH = 200
MAX_AIR_SPEED_KMH = 1200


def with_previous_point(trip_fixes: DataFrame) -> DataFrame:
    """Add ``prev_ts``, ``prev_lat`` and ``prev_lon`` from the previous fix in the same trip."""
    return with_lag_across_slices(
        trip_fixes, TRIP_KEY_COLUMNS, path_order(TRIP_LABELS), PREVIOUS
    )


def filter_moving_segments(segments: DataFrame) -> DataFrame:
    """Drop segments with null or zero distance: first points, stationary points and duplicates."""
    return segments.filter("distance_km > 0")


def with_segment_emissions(
    segments: DataFrame, factors: Mapping[str, float] = EMISSION_FACTORS
) -> DataFrame:
    """Compute CO2 from ``distance_km`` and the main mode's emission factor, even for multi-modal trips."""
    with_factor_df = segments.withColumn(
        "co2_g_per_km", emission_factor("main_mode_std", factors)
    )
    return with_factor_df.withColumn("co2_g", expr("distance_km * co2_g_per_km"))


def trip_segments(
    trip_fixes: DataFrame, factors: Mapping[str, float] = EMISSION_FACTORS
) -> DataFrame:
    """Return one row per moving segment between consecutive fixes of a trip, with its distance and CO2."""
    point_pairs = with_previous_point(trip_fixes).select(
        *TRIP_KEY_COLUMNS, *PATH_POINT_COLUMNS, *PREVIOUS, *TRIP_LABELS
    )
    segments = with_column_once(
        point_pairs, "distance_km", haversine_km("prev_lat", "prev_lon", "lat", "lon")
    )
    return with_segment_emissions(filter_moving_segments(segments), factors)


def with_segment_kind(segments: DataFrame, max_gap_s: int = 300) -> DataFrame:
    """Add ``duration_s`` and ``kind``: ``jump`` if implausibly fast, ``gap`` if over ``max_gap_s``, else ``kept``."""
    max_speed_sql = f"IF(main_mode_std = 'Plane contrail', {MAX_AIR_SPEED_KMH}, {MAX_GROUND_SPEED_KMH})"
    kind_sql = f"""
        CASE WHEN duration_s = 0 THEN 'jump'
             WHEN distance_km / (duration_s / {HOUR_S}) > {max_speed_sql} THEN 'jump'
             WHEN duration_s > {max_gap_s} THEN 'gap'
             ELSE 'kept' END
    """
    return segments.withColumn(
        "duration_s", seconds_between("prev_ts", "local_ts")
    ).withColumn("kind", expr(kind_sql))


def summarize_trip_slices(trip_fixes: DataFrame) -> DataFrame:
    return summarize_slices(trip_fixes, TRIP_KEY_COLUMNS, TRIP_LABELS)


def trip_stretches(
    summaries: DataFrame, factors: Mapping[str, float] = EMISSION_FACTORS
) -> DataFrame:
    """Build stretches (trip segments aggregated per 15-minute slice) from :func:`summarize_trip_slices` output.

    Prefer this to :func:`trip_segments` when only totals are needed, as it takes one pass over the fixes.
    """
    return with_segment_emissions(
        slices_to_stretches(summaries, TRIP_KEY_COLUMNS), factors
    )


def pooled_stretches(
    fixes: DataFrame, factors: Mapping[str, float] = EMISSION_FACTORS
) -> DataFrame:
    """Build stretches keyed only by ``tripkey``, to match previously published figures.

    All unmatched fixes are pooled into one path, so its segments can connect different people's fixes.
    """
    summaries = summarize_slices(fixes, ["tripkey"], ("id", *TRIP_LABELS))
    return with_segment_emissions(slices_to_stretches(summaries, ["tripkey"]), factors)


def matched_to_fixes(matched_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Build sliced trip fixes from persisted matched points, using their persisted sample to rebalance skew."""
    fixes, sampled_fixes = (
        df.filter("tripkey IS NOT NULL").select(
            *TRIP_KEY_COLUMNS, *TRIP_LABELS, *PATH_POINT_COLUMNS
        )
        for df in (matched_df, sample_df)
    )
    return with_slices(rebalance_skewed_slices(fixes, sampled_fixes))


def matched_to_stretches(
    matched_df: DataFrame,
    sample_df: DataFrame,
    factors: Mapping[str, float] = EMISSION_FACTORS,
    pool_unmatched: bool = False,
) -> DataFrame:
    """Build stretches from persisted points. Points outside trips are ignored unless ``pool_unmatched`` is set."""
    if pool_unmatched:
        fixes = rebalance_skewed_slices(
            matched_df.select(*TRIP_KEY_COLUMNS, *TRIP_LABELS, *PATH_POINT_COLUMNS),
            sample_df,
            keys=["tripkey"],
        )
        return pooled_stretches(with_slices(fixes), factors)
    return trip_stretches(
        summarize_trip_slices(matched_to_fixes(matched_df, sample_df)), factors
    )


def summarize_trips(stretches: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum the distance and CO2 of stretches or segments by trip and labels. Trips with no movement are omitted."""
    return (
        filter_moving_segments(stretches)
        .groupBy(*TRIP_KEY_COLUMNS, *TRIP_LABELS)
        .agg(
            expr("sum(distance_km) AS trip_distance_km"),
            expr("sum(co2_g) AS trip_co2_g"),
            *extra_aggs,
        )
    )


def summarize_persons(trip_emissions: DataFrame) -> DataFrame:
    """Aggregate total distance, total CO2, count of trips with a non-null key and mean trip distance per person."""
    agg_exprs = (
        "sum(trip_distance_km) AS total_distance_km_week",
        "sum(trip_co2_g) AS total_co2_g_week",
        "count(tripkey) AS total_trips_week",
        "avg(trip_distance_km) AS avg_trip_distance_km",
    )
    return trip_emissions.groupBy("id").agg(*map(expr, agg_exprs))


def with_derived_metrics(person_totals: DataFrame, days: int = 7) -> DataFrame:
    """Add CO2 in kg per week, kg per day and g per km. The whole input is treated as one "week"."""
    return person_totals.selectExpr(
        "*",
        "total_co2_g_week / 1000 AS co2_kg_per_week",
        f"total_co2_g_week / 1000 / {days} AS co2_kg_per_day",
        "try_divide(total_co2_g_week, total_distance_km_week) AS co2_g_per_km",
    )


def person_metrics(trip_emissions: DataFrame, days: int = 7) -> DataFrame:
    """Compute ``METRICS`` for every person with a measured trip."""
    return with_derived_metrics(summarize_persons(trip_emissions), days).select(
        "id", *METRICS
    )


def person_metrics_from_slices(
    summaries: DataFrame, assumptions: Assumptions = Assumptions()
) -> DataFrame:
    """Compute per-person metrics from ``summaries``, which must include every slice of each person's trips."""
    stretches = trip_stretches(summaries, assumptions.emission_factors)
    return person_metrics(summarize_trips(stretches), assumptions.diary_days)


def zero_fill_metrics(profiles: DataFrame) -> DataFrame:
    return profiles.withColumns(
        {name: expr(f"coalesce({name}, 0)") for name in METRICS}
    )


def attach_person_metrics(people: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join ``metrics`` onto ``people`` by ``id``, filling missing metrics with zero."""
    return zero_fill_metrics(lookup_join(people, metrics, ["id"], "left"))


def build_emission_profiles(
    stretches: DataFrame, cohort: DataFrame, days: int = 7
) -> DataFrame:
    """Enrich the cohort's survey records with their weekly metrics."""
    return attach_person_metrics(
        cohort, person_metrics(summarize_trips(stretches), days)
    )


def trip_facts(diary: DataFrame, stretches: DataFrame) -> DataFrame:
    """Add the measured ``distance_km`` and ``co2_g`` to each distinct trip. Both are null if it has no movement."""
    trip_totals = (
        filter_moving_segments(stretches)
        .groupBy(*TRIP_KEY_COLUMNS)
        .agg(*sum_columns("distance_km", "co2_g"))
    )
    return diary.join(trip_totals, list(TRIP_KEY_COLUMNS), "left")


def trip_tracks(stretches: DataFrame) -> DataFrame:
    """Return the track endpoints, length, detour ratio, longest gap and CO2 of each trip with at least one fix."""
    return (
        stretches.groupBy(*TRIP_KEY_COLUMNS)
        .agg(*path_aggregates(), *sum_columns("co2_g"))
        .withColumn(
            "direct_km", haversine_km("first_lat", "first_lon", "last_lat", "last_lon")
        )
        .selectExpr(
            *TRIP_KEY_COLUMNS,
            "point_count",
            *FIRST,
            *LAST,
            "distance_km AS path_km",
            "direct_km",
            "try_divide(distance_km, direct_km) AS detour",
            "max_gap_s",
            "co2_g",
        )
    )
