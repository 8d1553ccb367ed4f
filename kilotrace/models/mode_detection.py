"""Classify a trip's mode category from its GPS movement features."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, least, lit

from kilotrace.functions.clock import HOUR_S, seconds_between
from kilotrace.functions.columns import sum_columns
from kilotrace.functions.geo import haversine_km
from kilotrace.models.training import feature_columns, is_holdout, build_training_set
from kilotrace.operators.paths import (
    slices_to_stretches,
    path_aggregates,
    summarize_slices,
)
from kilotrace.plans.matching import inner_join_trips
from kilotrace.plans.trips import TRIP_KEY_COLUMNS

MIN_TRACK_POINTS = 5

# Histogram bin edges for reported speeds, in km/h. Speeds are capped at the last edge.
_SPEED_BAND_EDGES = (0, 1, 7, 12, 17, 22, 28, 35, 45, 60, 80, 110, 200, 2000)
_SPEED_BAND_PREDICATES = {
    f"band_{low}": f"speed >= {low} AND speed < {high}"
    for low, high in pairwise(_SPEED_BAND_EDGES)
}
_AGGREGATIONS = {
    **{
        name: f"count_if(is_new AND {predicate})"
        for name, predicate in _SPEED_BAND_PREDICATES.items()
    },
    "speed_sum": "sum(IF(is_new, speed, 0))",
    # Exclude walking speeds so that walking to and from a vehicle does not lower its mean speed.
    "riding_points": "count_if(is_new AND speed >= 7)",
    "riding_sum": "sum(IF(is_new AND speed >= 7, speed, 0))",
    "riding_squares": "sum(IF(is_new AND speed >= 7, speed * speed, 0))",
}
FEATURES = {
    **{f"{name}_share": f"{name} / point_count" for name in _SPEED_BAND_PREDICATES},
    "mean_speed": "speed_sum / point_count",
    "top_speed": "top_speed",
    "riding_speed": "try_divide(riding_sum, riding_points)",
    "riding_unevenness": "try_divide(riding_squares * riding_points, riding_sum * riding_sum)",
    "riding_share": "riding_points / point_count",
    "duration_s": "duration_s",
    "direct_km": "direct_km",
    "direct_speed": f"try_divide(direct_km * {HOUR_S}, duration_s)",
    "path_speed": f"try_divide(distance_km * {HOUR_S}, duration_s)",
    "straightness": "try_divide(direct_km, distance_km)",
    "longest_gap_s": "max_gap_s",
    "gap_ratio": "try_divide(max_gap_s * point_count, duration_s)",
}


def movement_features(fixes_with_speed: DataFrame, timed_trips: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each track with enough points, using only timestamps, positions and speeds."""
    fixes = fixes_with_speed.withColumn(
        "speed", least("speed", lit(_SPEED_BAND_EDGES[-1]))
    )
    agg_exprs = [
        F.expr(f"{expr} AS {name}")
        for name, expr in {**_AGGREGATIONS, "top_speed": "max(speed)"}.items()
    ]
    summaries = summarize_slices(
        inner_join_trips(fixes, timed_trips, labels=()),
        TRIP_KEY_COLUMNS,
        extra=agg_exprs,
        tiebreak=["speed"],
    )
    return (
        slices_to_stretches(summaries, TRIP_KEY_COLUMNS)
        .groupBy(*TRIP_KEY_COLUMNS)
        .agg(
            *path_aggregates(),
            *sum_columns(*_AGGREGATIONS),
            F.max("top_speed").alias("top_speed"),
        )
        .filter(f"point_count >= {MIN_TRACK_POINTS}")
        .withColumn("duration_s", seconds_between("first_ts", "last_ts"))
        .withColumn(
            "direct_km", haversine_km("first_lat", "first_lon", "last_lat", "last_lon")
        )
        .select(*TRIP_KEY_COLUMNS, *feature_columns(FEATURES))
    )


def with_declared_category(features: DataFrame, diary: DataFrame) -> DataFrame:
    """Add each track's nullable ``declared_category`` label and its ``held_out`` flag."""
    labels = diary.select(
        *TRIP_KEY_COLUMNS,
        is_holdout().alias("held_out"),
        F.expr("main_mode_std AS declared_category"),
    )
    return features.join(labels, list(TRIP_KEY_COLUMNS))


def train_mode_model(
    labelled: DataFrame, categories: Sequence[str], seed: int = 0
) -> PipelineModel | None:
    """Train a random forest on labelled tracks outside the holdout set, or return ``None`` if there are none."""
    categories = sorted(categories)
    label = (array_position(lit(categories), col("declared_category")) - 1).cast(
        "double"
    )
    label_metadata = {"ml_attr": {"type": "nominal", "vals": categories}}
    indexed = labelled.filter("declared_category IS NOT NULL").select(
        "*", label.alias("label", metadata=label_metadata)
    )
    train_df = build_training_set(indexed)
    if train_df is None:
        return None
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        RandomForestClassifier(
            numTrees=20, maxDepth=8, minInstancesPerNode=2, seed=seed
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=categories
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict_modes(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Replace the feature columns with ``predicted_category``. Use ``PipelineModel.load`` to load a saved model."""
    passthrough_cols = [name for name in features.columns if name not in FEATURES]
    if model is None:
        return features.selectExpr(
            *passthrough_cols, "string(NULL) AS predicted_category"
        )
    return model.transform(features).select(*passthrough_cols, "predicted_category")


def held_out_accuracy(predictions: DataFrame) -> dict:
    """Return the accuracy and confusion matrix on the holdout set."""
    confusion = (
        predictions.filter("held_out AND declared_category IS NOT NULL")
        .groupBy("declared_category", "predicted_category")
        .agg(count("*").alias("trips"))
        .collect()
    )
    total = sum(row.trips for row in confusion)
    correct = sum(
        row.trips
        for row in confusion
        if row.declared_category == row.predicted_category
    )
    return {
        "held_out_trips": total,
        "accuracy": correct / total if total else None,
        "confusion": [row.asDict() for row in sorted(confusion)],
    }
