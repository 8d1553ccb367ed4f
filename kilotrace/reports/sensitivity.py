"""Sensitivity analyses for alternative emission factors, mode attribution and stricter GPS cleaning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_set,
    explode,
    expr,
    lit,
    sort_array,
    transform,
)

from kilotrace.assumptions import EMISSION_FACTORS, Assumptions
from kilotrace.functions.modes import LEG_CATEGORIES, emission_factor
from kilotrace.operators.joins import lookup_join
from kilotrace.plans.emissions import with_segment_kind
from kilotrace.plans.trips import TRIP_KEY_COLUMNS


def factor_scenarios(
    trip_emissions: DataFrame,
    cohort_ids: DataFrame,
    factor_sets: DataFrame,
    assumptions: Assumptions = Assumptions(),
) -> DataFrame:
    """Compute each person's CO2 under each scenario. Categories missing from a scenario use the baseline factor.

    Each scenario is expanded to all categories, including null, so that people can be matched to scenarios with
    an equi-join on category. A zero-valued row with a null category retains people who have no trips.
    """
    categories = lit([*assumptions.categories, None])
    scenario_factors = (
        factor_sets.select("scenario")
        .distinct()
        .withColumn("category", explode(categories))
        .join(factor_sets, ["scenario", "category"], "left")
    )
    person_category_totals = (
        trip_emissions.selectExpr(
            "id", "main_mode_std AS category", "trip_distance_km", "trip_co2_g"
        )
        .union(cohort_ids.selectExpr("id", "NULL", "0", "0"))
        .groupBy("id", "category")
        .agg(expr("sum(trip_distance_km) AS km"), expr("sum(trip_co2_g) AS g"))
    )
    return (
        lookup_join(person_category_totals, scenario_factors, ["category"])
        .groupBy("scenario", "id")
        .agg(
            expr("sum(g) / 1000 AS baseline_co2_kg"),
            expr("sum(coalesce(km * g_per_km, g)) / 1000 AS scenario_co2_kg"),
        )
    )


def multimodal_emission_range(
    facts: DataFrame,
    timed_trips: DataFrame,
    factors: Mapping[str, float] = EMISSION_FACTORS,
) -> DataFrame:
    """Compute CO2 bounds for each measured multi-modal trip from its lowest and highest category emission factors."""
    trip_categories = (
        timed_trips.select(
            *TRIP_KEY_COLUMNS,
            explode(array("main_mode_std", *LEG_CATEGORIES)).alias("category"),
        )
        .groupBy(*TRIP_KEY_COLUMNS)
        .agg(sort_array(collect_set("category")).alias("categories"))
    )
    return (
        facts.filter("trip_complexity = 'Multi' AND distance_km IS NOT NULL")
        .join(trip_categories, list(TRIP_KEY_COLUMNS))
        .withColumn(
            "factors",
            transform(
                "categories", lambda category: emission_factor(category, factors)
            ),
        )
        .selectExpr(
            *TRIP_KEY_COLUMNS,
            "categories",
            "distance_km",
            "co2_g",
            "distance_km * array_min(factors) AS low_co2_g",
            "distance_km * array_max(factors) AS high_co2_g",
        )
    )


def filtered_trip_emissions(segments: DataFrame, max_gap_s: int = 300) -> DataFrame:
    """Return each trip's distance and CO2 excluding GPS jumps and signal gaps, along with the excluded amounts."""
    agg_exprs = (
        *(
            f"sum(IF(kind = '{kind}', distance_km, 0)) AS {kind}_km"
            for kind in ("kept", "jump", "gap")
        ),
        "sum(IF(kind = 'kept', co2_g, 0)) AS kept_co2_g",
        "sum(IF(kind <> 'kept', co2_g, 0)) AS removed_co2_g",
        "count_if(kind <> 'kept') AS removed_segments",
    )
    return (
        with_segment_kind(segments, max_gap_s)
        .groupBy(*TRIP_KEY_COLUMNS)
        .agg(*map(expr, agg_exprs))
    )
