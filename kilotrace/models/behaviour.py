"""Regression models for emissions and mode choice, and k-means segmentation of travellers."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, count, greatest

from kilotrace.operators.joins import lookup_join
from kilotrace.operators.regression import fit_logistic, fit_ridge
from kilotrace.sources.scratch import checkpoint

# Maps each distance share column to its mode category. All other categories count towards other_share.
SHARE_CATEGORIES = {
    "car_share": "Car",
    "coach_share": "Coach",
    "train_share": "Train",
    "active_share": "Zero emission",
}
SHARES = (*SHARE_CATEGORIES, "other_share")

_ACCESS_TERMS = {
    "licence": "driving_licence <=> 'Yes'",
    "transit_pass": "navigo_sub <=> 'Yes'",
}
_PERSON_TERMS = {
    **{name: name for name in ("age", "nb_car", "nbpers_house")},
    "male": "sex <=> 'M'",
    **_ACCESS_TERMS,
}

log = logging.getLogger(__name__)


def emission_drivers(profiles: DataFrame) -> DataFrame:
    """Fit a ridge regression of ln(1 + weekly kg CO2) on profiles with a plausible age and non-null household size."""
    valid_profiles = profiles.filter(
        "age BETWEEN 0 AND 119 AND nbpers_house IS NOT NULL"
    )
    training_df = valid_profiles.selectExpr(
        *_cast_to_double(_PERSON_TERMS), "log1p(co2_kg_per_week) AS outcome"
    )
    return _coefficient_table(
        profiles.sparkSession, *fit_ridge(training_df, list(_PERSON_TERMS))
    )


def car_choice_model(facts: DataFrame, cohort: DataFrame) -> DataFrame:
    """Fit a logistic regression of car use on trip distance and the person's access to cars and transit.

    Each measured trip with a mode category counts once per survey response from that person. Identical
    responses are aggregated before the join, and their count is used as a sample weight.
    """
    features = {"nb_car": "nb_car", **_ACCESS_TERMS}
    responses = (
        cohort.selectExpr("id", *_cast_to_double(features))
        .groupBy("id", *features)
        .agg(count("*").alias("copies"))
    )
    choices = facts.filter(
        "distance_km IS NOT NULL AND main_mode_std IS NOT NULL"
    ).selectExpr(
        "id",
        "log1p(distance_km) AS log_distance",
        "int(main_mode_std = 'Car') AS outcome",
    )
    training_df = checkpoint(lookup_join(choices, responses, ["id"]).drop("id"))
    return _coefficient_table(
        facts.sparkSession, *fit_logistic(training_df, ["log_distance", *features])
    )


def _cast_to_double(terms: Mapping[str, str]) -> list[str]:
    return [f"double({expr}) AS {name}" for name, expr in terms.items()]


def _coefficient_table(
    spark: SparkSession, row_count: int, coefficients: Mapping[str, float]
) -> DataFrame:
    rows = [(term, value, row_count) for term, value in coefficients.items()]
    return spark.createDataFrame(
        rows, "term string, coefficient double, row_count bigint"
    )


def mode_shares(trip_emissions: DataFrame) -> DataFrame:
    """Compute the fraction of each person's measured distance in each of the five ``SHARES``."""
    cases = " ".join(
        f"WHEN '{category}' THEN '{share}'"
        for share, category in SHARE_CATEGORIES.items()
    )
    shares = [
        f"sum(IF(share = '{name}', trip_distance_km, 0)) / sum(trip_distance_km) AS {name}"
        for name in SHARES
    ]
    categorized = trip_emissions.withColumn(
        "share", F.expr(f"CASE main_mode_std {cases} ELSE 'other_share' END")
    )
    return categorized.groupBy("id").agg(*map(F.expr, shares))


def traveller_segments(
    trip_emissions: DataFrame, tolerance: float = 0.002, max_iterations: int = 100
) -> DataFrame:
    """Cluster people with k-means, returning each person's mode shares and ``segment``.

    Clusters are initialized from each person's largest share, so no seed is needed and the result can only
    improve on that grouping. Segment 1 starts from car users, segment 2 from coach users, and so on. The algorithm
    converges once the fraction of people closer to another centroid than to their own is at most ``tolerance``.
    """
    people = checkpoint(mode_shares(trip_emissions))
    segment = array_position(array(*SHARES), greatest(*SHARES)).cast("int")
    centroids = _compute_centroids(people, segment, segment)
    for iteration in range(1, max_iterations + 1) if centroids else ():
        nearest = _nearest_segment(centroids)
        centroids = _compute_centroids(people, nearest, segment)
        if sum(row["moved"] for row in centroids) <= tolerance * sum(
            row["people"] for row in centroids
        ):
            break
        segment = nearest
        if iteration == max_iterations:
            log.warning(
                "The traveller segments had not settled after %d iterations", iteration
            )
    return people.withColumn("segment", segment)


def describe_segments(segmented: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the size and mean mode shares of each segment."""
    means = [F.expr(f"avg({name}) AS {name}") for name in SHARES]
    return segmented.groupBy("segment").agg(
        count("*").alias("people"), *means, *extra_aggs
    )


def _compute_centroids(
    people: DataFrame, segment: Column, previous_segment: Column
) -> list:
    assignments = people.withColumns({"segment": segment, "before": previous_segment})
    return describe_segments(
        assignments, F.expr("count_if(segment <> before) AS moved")
    ).collect()


def _nearest_segment(centroids: list) -> Column:
    candidates = []
    for centroid in centroids:
        squared_distance = " + ".join(
            f"pow({name} - {centroid[name]!r}D, 2)" for name in SHARES
        )
        candidates.append(
            f"named_struct('distance', {squared_distance}, 'segment', {centroid['segment']})"
        )
    return F.expr(f"array_min(array({', '.join(candidates)})).segment")
