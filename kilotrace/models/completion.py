"""Supplement measured emissions with estimates for travel missing from the GPS log or the travel diary."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, stack, when

from kilotrace.assumptions import EMISSION_FACTORS
from kilotrace.functions.clock import HOUR_S, add_seconds, seconds_between
from kilotrace.functions.modes import emission_factor
from kilotrace.operators.intervals import join_intervals
from kilotrace.operators.joins import anti_join
from kilotrace.plans.emissions import MAX_GROUND_SPEED_KMH
from kilotrace.sources.scratch import checkpoint

# Longer trips are assumed to have a date entry error, so overlap is only checked within this window of each endpoint.
_CLAIMED_S = 3 * HOUR_S


def completed_emissions(
    cohort_ids: DataFrame,
    imputed: DataFrame,
    undeclared: DataFrame,
    factors: Mapping[str, float] = EMISSION_FACTORS,
) -> DataFrame:
    """Return each cohort member's measured distance and CO2, with estimates for unlogged and undeclared travel.

    Declared trips without a GPS track use ``predicted_km`` from ``imputed`` and the emission factor for their
    ``main_mode_std``. Undeclared journeys have no known mode, so their measured distance uses the person's mean
    CO2 per km over all declared trips. A journey that overlaps a trip without a track (e.g. one with swapped
    timestamps) is treated as that trip and excluded to avoid double counting. Impossibly fast journeys are GPS
    errors: their distance is reported as ``jump_km`` and adds no emissions.
    """
    declared_g = coalesce(
        "co2_g", col("predicted_km") * emission_factor("main_mode_std", factors)
    )
    too_fast = col("distance_km") * HOUR_S > MAX_GROUND_SPEED_KMH * seconds_between(
        "start_ts", "end_ts"
    )
    travel_dfs = [
        imputed.select(
            "id",
            expr("IF(distance_km IS NULL, 'unlogged', 'measured') AS kind"),
            expr("coalesce(distance_km, predicted_km) AS km"),
            declared_g.alias("g"),
        ),
        _exclude_overlapping_journeys(
            undeclared, imputed.filter("distance_km IS NULL")
        ).select(
            "id", when(too_fast, "jump").otherwise("undeclared"), "distance_km", lit(0)
        ),
        cohort_ids.selectExpr("id", "'measured'", "0", "0"),
    ]
    agg_exprs = (
        *(
            f"sum(IF(kind = '{kind}', km, 0)) AS {kind}_km"
            for kind in ("measured", "unlogged", "undeclared", "jump")
        ),
        *(
            f"sum(IF(kind = '{kind}', g, 0)) / 1000 AS {kind}_co2_kg"
            for kind in ("measured", "unlogged")
        ),
    )
    co2_kg_per_km = "coalesce(try_divide(measured_co2_kg + unlogged_co2_kg, measured_km + unlogged_km), 0)"
    return (
        reduce(DataFrame.union, travel_dfs)
        .groupBy("id")
        .agg(*map(expr, agg_exprs))
        .withColumn("undeclared_co2_kg", expr(f"undeclared_km * {co2_kg_per_km}"))
        .withColumn(
            "completed_co2_kg",
            expr("measured_co2_kg + unlogged_co2_kg + undeclared_co2_kg"),
        )
    )


def _exclude_overlapping_journeys(journeys: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the journeys that do not overlap any trip. Two intervals overlap if either starts within the other."""
    start = least("start_ts", "end_ts")
    end = greatest("start_ts", "end_ts")
    head_end = least(end, add_seconds(start, _CLAIMED_S))
    tail_start = add_seconds(end, -_CLAIMED_S)
    intervals = stack(lit(2), start, head_end, greatest(start, tail_start), end).alias(
        "start_ts", "end_ts"
    )
    journeys = checkpoint(journeys)
    windows = checkpoint(trips.select("id", intervals).distinct())
    covers_start = join_intervals(
        windows.selectExpr("id", "start_ts AS local_ts"), journeys
    ).select("id", "start_ts")
    starts_in_window = join_intervals(
        journeys.selectExpr("id", "start_ts AS local_ts"), windows, "left_semi"
    )
    return anti_join(
        journeys,
        covers_start.union(starts_in_window.select("id", "local_ts")),
        ["id", "start_ts"],
    )
