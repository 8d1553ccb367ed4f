import math
from collections import Counter, defaultdict
from functools import partial
from statistics import median

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from kilotrace import Study
from kilotrace.models import (
    behaviour,
    completion,
    distance_imputation,
    mode_detection,
    queries,
    sampling,
)
from kilotrace.models.training import is_holdout
from kilotrace.sources.scratch import checkpoint
from tests.support import (
    assert_same_rows,
    at,
    make_fix,
    make_person,
    collect_rows,
    get_duckdb_rows,
    make_trip,
    write_tables,
)


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> Study:
    return Study.from_tables(spark, sample_dir)


@pytest.fixture(scope="module")
def facts(sample):
    return checkpoint(sample.facts)


def test_sample_is_stratified_unbiased_and_deterministic(facts):
    strata = defaultdict(list)
    samples_by_stratum = defaultdict(list)
    for row in collect_rows(facts.filter("distance_km IS NOT NULL")):
        strata[row["main_mode_std"]].append(row["distance_km"])

    rows = collect_rows(sampling.stratified_trip_sample(facts))

    for row in rows:
        samples_by_stratum[row["main_mode_std"]].append(row)
    for category, distances in strata.items():
        assert len(samples_by_stratum[category]) == min(100, len(distances))
        assert sum(
            row["sample_weight"] for row in samples_by_stratum[category]
        ) == pytest.approx(len(distances))
        if len(distances) > 100:
            assert (
                30
                <= sum(
                    row["distance_km"] < median(distances)
                    for row in samples_by_stratum[category]
                )
                <= 70
            )
    assert_same_rows(sampling.stratified_trip_sample(facts.repartition(3)), rows)


@pytest.mark.parametrize("part_rows", [7, 5000])
def test_bootstrap_matches_numpy_resampling(spark, part_rows):
    rng = np.random.default_rng(1)
    groups = {
        0: np.append(np.zeros(30), rng.lognormal(2, 1.5, 50)),
        1: rng.lognormal(2, 1, 10),
        2: np.ones(9),
    }
    rows = [
        (num_cars, co2_kg)
        for num_cars, values in groups.items()
        for co2_kg in values.tolist()
    ]
    profiles_df = spark.createDataFrame(rows, "nb_car int, co2_kg_per_week double")
    # With this many replicates, the Monte Carlo error of a quantile is about 0.001, small enough to detect bias.
    bootstrap = partial(
        sampling.bootstrap_mean_emissions, replicates=20_000, part_rows=part_rows
    )

    *estimates, small_group_row = collect_rows(bootstrap(profiles_df).orderBy("nb_car"))

    for row in estimates:
        values = groups[row["nb_car"]]
        bounds = np.quantile(
            rng.choice(values, (100_000, len(values))).mean(axis=1),
            [0.02, 0.03, 0.97, 0.98],
        )
        assert row["std_error"] == pytest.approx(
            values.std() / math.sqrt(len(values)), rel=0.03
        )
        assert (
            bounds[0]
            <= row["ci_low"]
            <= bounds[1]
            < bounds[2]
            <= row["ci_high"]
            <= bounds[3]
        )
    assert list(small_group_row.values()) == [2, 9, 1.0, None, None, None]
    assert_same_rows(
        bootstrap(profiles_df.repartition(3)), [*estimates, small_group_row]
    )


def test_raking_matches_row_by_row_scaling(spark, awkward_dir):
    def load_raking_rows(table):
        return [
            {
                **{name: row[name] for name in ("id", "sex", "weight_indiv")},
                "age_group": get_age_group(row["age"]),
                "has_car": row["nb_car"] > 0,
                "raked_weight": row["weight_indiv"],
            }
            for row in get_duckdb_rows(table, awkward_dir)
            if row["id"] is not None and (row["weight_indiv"] or 0) > 0
        ]

    def get_age_group(age):
        return (
            "unknown"
            if age is None
            else "under_30" if age < 30 else "30_to_59" if age < 60 else "60_plus"
        )

    def compute_marginal_totals(rows, margin):
        return sum(
            (Counter({row[margin]: row["raked_weight"]}) for row in rows), Counter()
        )

    individuals = load_raking_rows("typed_individuals")
    cohort = load_raking_rows("clean_individuals")
    for margin in ["sex", "age_group", "has_car"] * 20:
        target = compute_marginal_totals(individuals, margin)
        current = compute_marginal_totals(cohort, margin)
        for row in cohort:
            row["raked_weight"] *= target[row[margin]] / current[row[margin]]

    assert_same_rows(queries.raked_cohort_weights(spark, awkward_dir), cohort)


def access(row: dict) -> list[bool]:
    return [row["driving_licence"] == "Yes", row["navigo_sub"] == "Yes"]


def test_emission_model_matches_closed_form_ridge_solution(spark, awkward_dir):
    rows = [
        row
        for row in get_duckdb_rows("emission_profiles", awkward_dir)
        if row["age"] in range(120)
    ]
    features = np.array(
        [
            [
                1,
                row["age"],
                row["nb_car"],
                row["nbpers_house"],
                row["sex"] == "M",
                *access(row),
            ]
            for row in rows
        ]
    )
    outcome = np.log1p([row["co2_kg_per_week"] for row in rows])
    expected = np.linalg.solve(
        features.T @ features + np.diag([0] + [1] * 6), features.T @ outcome
    )
    terms = [
        "intercept",
        "age",
        "nb_car",
        "nbpers_house",
        "male",
        "licence",
        "transit_pass",
    ]

    actual = queries.emission_drivers(spark, awkward_dir).collect()

    assert actual == [
        (term, pytest.approx(value, abs=1e-9), len(rows))
        for term, value in zip(terms, expected)
    ]


def test_car_choice_model_converges_to_zero_gradient(spark, awkward_dir):
    individuals = get_duckdb_rows("clean_individuals", awkward_dir)
    trips = [
        row
        for row in get_duckdb_rows("trip_facts", awkward_dir)
        if row["distance_km"] and row["main_mode_std"]
    ]
    pairs = [
        (trip, person)
        for trip in trips
        for person in individuals
        if person["id"] == trip["id"]
    ]
    features = np.array(
        [
            [1, math.log1p(trip["distance_km"]), person["nb_car"], *access(person)]
            for trip, person in pairs
        ]
    )
    is_car_trip = np.array([trip["main_mode_std"] == "Car" for trip, _ in pairs])

    terms, coefficients, counts = zip(
        *queries.car_choice_model(spark, awkward_dir).collect()
    )

    gradient = features.T @ (
        1 / (1 + np.exp(-features @ coefficients)) - is_car_trip
    ) + [0, *coefficients[1:]]
    assert terms == ("intercept", "log_distance", "nb_car", "licence", "transit_pass")
    assert set(counts) == {len(pairs)}
    assert gradient == pytest.approx(0, abs=1e-8)


def test_traveller_segments_converge_and_are_no_worse_than_dominant_mode_baseline(
    sample,
):
    def compute_squared_distances(labels):
        centroids = {
            label: shares[labels == label].mean(axis=0) for label in set(labels)
        }
        assigned_sq_dist = ((shares - [centroids[label] for label in labels]) ** 2).sum(
            axis=1
        )
        return assigned_sq_dist, np.min(
            [((shares - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
            axis=0,
        )

    rows = collect_rows(behaviour.traveller_segments(sample.trip_emissions))

    shares = np.array([[row[name] for name in behaviour.SHARES] for row in rows])
    assigned_sq_dist, nearest_sq_dist = compute_squared_distances(
        np.array([row["segment"] for row in rows])
    )
    assert shares.sum(axis=1) == pytest.approx(1)
    assert assigned_sq_dist == pytest.approx(nearest_sq_dist)
    assert (
        assigned_sq_dist.sum()
        <= compute_squared_distances(shares.argmax(axis=1))[0].sum()
    )


def test_mode_model_beats_baseline_without_holdout_leakage(
    spark, sample, sample_dir, tmp_path
):
    predictions_df = queries.mode_from_gps(spark, sample_dir, str(tmp_path))

    holdout_rows = collect_rows(
        predictions_df.filter("held_out AND declared_category IS NOT NULL")
    )
    baseline_accuracy = max(
        Counter(row["declared_category"] for row in holdout_rows).values()
    ) / len(holdout_rows)
    assert (
        1 - mode_detection.held_out_accuracy(predictions_df)["accuracy"]
        <= (1 - baseline_accuracy) * 2 / 3
    )
    assert predictions_df.count() == sum(
        row["point_count"] >= 5 for row in get_duckdb_rows("trip_tracks", sample_dir)
    )

    features_df = checkpoint(
        mode_detection.movement_features(sample.fixes_with_speed, sample.timed_trips)
    )
    altered_labels = when(is_holdout(), "Minibus").otherwise(col("main_mode_std"))
    relabelled_df = sample.diary.withColumn("main_mode_std", altered_labels)
    labelled_df = mode_detection.with_declared_category(
        features_df, relabelled_df
    ).repartition(3)
    retrained_model = mode_detection.train_mode_model(
        labelled_df, sample.assumptions.categories
    )
    for model in (retrained_model, PipelineModel.load(str(tmp_path / "mode_model"))):
        actual_df = mode_detection.predict_modes(features_df, model)
        assert_same_rows(
            actual_df, predictions_df.drop("held_out", "declared_category")
        )


def test_distance_model_beats_baseline_without_holdout_leakage(sample, facts):
    def impute(trips_df):
        return distance_imputation.impute_trip_distance(
            trips_df, sample.cohort, sample.table("areas")
        )

    imputed_df = impute(facts)

    errors = distance_imputation.held_out_error(imputed_df)
    assert errors["model_error_km"] <= errors["constant_error_km"] / 2
    assert imputed_df.filter("predicted_km BETWEEN 0 AND 1e6").count() == facts.count()
    masked_imputed_df = impute(
        facts.withColumn(
            "distance_km", when(~is_holdout(), col("distance_km"))
        ).repartition(3)
    )
    assert_same_rows(
        masked_imputed_df.drop("distance_km"), imputed_df.drop("distance_km")
    )


@pytest.mark.parametrize("id", ["trains_1", "held_out_5"])
def test_models_handle_single_trip_or_empty_training_set(spark, tmp_path, id):
    data_dir = write_tables(
        tmp_path,
        individuals=[make_person(id)],
        trips=[make_trip(id, "t", 0, 600, "TRAIN")],
        gps_points=[make_fix(id, 60 * step, 0.0, step / 100) for step in range(6)],
    )

    (mode_row,) = queries.mode_from_gps(spark, data_dir).collect()
    (distance_row,) = queries.imputed_trip_distance(spark, data_dir).collect()

    if mode_row.held_out:
        assert (mode_row.predicted_category, distance_row.predicted_km) == (None, None)
    else:
        assert (mode_row.predicted_category, distance_row.predicted_km) == (
            "Train",
            pytest.approx(distance_row.distance_km),
        )


def compute_person_metrics(
    spark, trips: list[tuple], undeclared_trips: list[tuple]
) -> dict:
    """Return distance and emission metrics by person ID. Input tuples start with (ID, start hour, end hour)."""
    base_schema = (
        "id string, start_ts timestamp_ntz, end_ts timestamp_ntz, distance_km double"
    )
    imputed_schema = (
        f"{base_schema}, predicted_km double, main_mode_std string, co2_g double"
    )
    imputed_df, undeclared_df = (
        spark.createDataFrame(
            [
                (person_id, at(3600 * start), at(3600 * end), *rest)
                for person_id, start, end, *rest in rows
            ],
            schema,
        )
        for rows, schema in [(trips, imputed_schema), (undeclared_trips, base_schema)]
    )
    ids_df = spark.createDataFrame([("p",), ("idle",)], "id string")
    return {
        person_id: metrics
        for person_id, *metrics in completion.completed_emissions(
            ids_df, imputed_df, undeclared_df
        ).collect()
    }


def test_missing_travel_uses_mode_or_person_average_emission_factor(spark):
    trips = [
        ("p", 1, 2, 10.0, 7.0, "Car", 1940.0),
        ("p", 3, 4, None, 10.0, "Train", None),
    ]

    actual = compute_person_metrics(
        spark, trips, [("p", 5, 6, 4.0), ("idle", 3, 4, 3.0)]
    )

    assert actual == {
        "p": pytest.approx([10, 10, 4, 0, 1.94, 0.61, 0.51, 3.06]),
        "idle": [0, 0, 3, 0, 0, 0, 0, 0],
    }


def test_completed_emissions_avoid_double_counting_and_exclude_gps_jumps(spark):
    swapped_times_trip = ("p", 9, 8, None, 10.0, "Car", None)
    wrong_year_trip = ("p", 50, 51 - 8760, None, 10.0, "Car", None)
    undeclared_trips = [("p", 7.9, 8.4, 5.0), ("p", 8.6, 9.1, 5.0), ("p", 50, 51, 9.0)]
    undeclared_trips += [("p", 20, 21, 2.0), ("p", 30, 31, 900.0)]

    actual = compute_person_metrics(
        spark, [swapped_times_trip, wrong_year_trip], undeclared_trips
    )

    assert actual["p"] == pytest.approx([0, 20, 2, 900, 0, 3.88, 0.388, 4.268])
