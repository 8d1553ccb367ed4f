"""Impute the distance of trips that have no GPS track, using only travel diary data."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, percentile_approx, when

from kilotrace.functions.clock import MINUTE_S, seconds_between
from kilotrace.functions.geo import haversine_km
from kilotrace.models.training import feature_columns, is_holdout, build_training_set
from kilotrace.operators.joins import lookup_join
from kilotrace.plans.trips import TRIP_KEY_COLUMNS
from kilotrace.sources.scratch import checkpoint

FEATURES = {
    "minutes": "minutes",
    "pace": "pace",
    "paced_km": "paced_km",
    "centres_km": "nanvl(centres_km, NULL)",
    "same_area": "area_o = area_d",
    "multimodal": "trip_complexity = 'Multi'",
    "hour": "hour(start_ts)",
    "for_work": "purpose_d IN ('BUSINESS', 'WORK')",
    "homeward": "purpose_d = 'HOME'",
    "age": "age",
    "nb_car": "nb_car",
}

# Added before taking logarithms, so that a few metres of jitter do not count as a huge relative error.
_OFFSET_KM = 0.1
# Longer declared durations are treated as date entry errors.
_MAX_MINUTES = 360


def impute_trip_distance(
    facts: DataFrame,
    cohort: DataFrame,
    areas: DataFrame,
    carry: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Return every trip with ``predicted_km`` from a random forest, or null if there is no training data.

    The baseline is the declared duration times the mode's mean speed. The forest learns a multiplicative
    correction, on a log scale to limit the influence of tracks inflated by GPS jumps. People in the holdout
    set are excluded from both fits. ``carry`` lists additional columns of ``facts`` to pass through.
    """
    trips = checkpoint(_build_trip_features(facts, cohort, areas))
    output_cols = [*TRIP_KEY_COLUMNS, "held_out", "distance_km"]
    features_df = checkpoint(
        lookup_join(trips, _compute_mean_pace_by_mode(trips), ["main_mode"], "left")
        .withColumn("paced_km", expr("coalesce(minutes * pace, usual_km, 1)"))
        .select(*output_cols, *carry, *feature_columns(FEATURES))
    )
    log_ratio = expr(
        f"double(float(ln((float(distance_km) + {_OFFSET_KM}) / (paced_km + {_OFFSET_KM}))))"
    )
    training_df = build_training_set(
        features_df.filter("distance_km IS NOT NULL").withColumn("label", log_ratio)
    )
    if training_df is None:
        return features_df.selectExpr(
            *output_cols, "double(NULL) AS predicted_km", *carry
        )
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestRegressor(
            numTrees=16,
            maxDepth=8,
            maxBins=96,
            minInstancesPerNode=3,
            featureSubsetStrategy="0.6",
            seed=seed,
        ),
    ]
    predictions = Pipeline(stages=stages).fit(training_df).transform(features_df)
    corrected_km = (
        f"greatest((paced_km + {_OFFSET_KM}) * exp(prediction) - {_OFFSET_KM}, 0)"
    )
    return predictions.selectExpr(
        *output_cols, f"{corrected_km} AS predicted_km", *carry
    )


def _build_trip_features(
    facts: DataFrame, cohort: DataFrame, areas: DataFrame
) -> DataFrame:
    demographics = cohort.groupBy("id").agg(
        F.min("age").alias("age"), F.max("nb_car").alias("nb_car")
    )
    trips = lookup_join(facts, demographics, ["id"], "left")
    for end in "od":
        centres = areas.selectExpr(
            f"area_code AS area_{end}",
            f"centre_lat AS lat_{end}",
            f"centre_lon AS lon_{end}",
        )
        trips = lookup_join(trips, centres, [f"area_{end}"], "left")
    minutes = seconds_between("start_ts", "end_ts") / MINUTE_S
    return trips.withColumns(
        {
            "held_out": is_holdout(),
            "minutes": when((minutes > 0) & (minutes <= _MAX_MINUTES), minutes),
            "centres_km": haversine_km("lat_o", "lon_o", "lat_d", "lon_d"),
        }
    )


def _compute_mean_pace_by_mode(trips: DataFrame) -> DataFrame:
    """Compute the geometric mean speed (km per declared minute) and distance of training trips per mode code."""
    means = (
        "exp(avg(ln(distance_km / minutes))) AS pace",
        "exp(avg(ln(distance_km))) AS usual_km",
    )
    return trips.filter("NOT held_out").groupBy("main_mode").agg(*map(expr, means))


def held_out_error(imputed: DataFrame) -> dict:
    """Return the holdout median absolute error of the model and of a baseline that predicts the training median.

    Medians are approximate, with a relative rank error of 1/10,000.
    """
    measured = imputed.filter("distance_km IS NOT NULL")
    baseline_km = (
        measured.filter("NOT held_out")
        .agg(percentile_approx("distance_km", 0.5))
        .scalar()
    )
    errors = (
        measured.filter("held_out")
        .withColumn("constant_km", baseline_km)
        .selectExpr(
            "count(*) AS held_out_trips",
            "percentile_approx(abs(predicted_km - distance_km), 0.5) AS model_error_km",
            "percentile_approx(abs(constant_km - distance_km), 0.5) AS constant_error_km",
        )
    )
    return errors.first().asDict()
