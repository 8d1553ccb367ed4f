"""Entry points that run the estimators and models on the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from kilotrace.models import (
    behaviour,
    completion,
    distance_imputation,
    mode_detection,
    raking,
    sampling,
)
from kilotrace.plans.study import Study
from kilotrace.reporting import preview, publish_report
from kilotrace.sources.scratch import checkpoint, output_folder
from kilotrace.trajectories.unmatched import undeclared_trips


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 100 measured trips per mode category for manual review."""
    return sampling.stratified_trip_sample(Study.from_tables(spark, data_dir).facts)


def bootstrap_mean_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap confidence intervals for mean weekly CO2 by car ownership."""
    return sampling.bootstrap_mean_emissions(
        Study.from_tables(spark, data_dir).profiles
    )


def raked_cohort_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight the GPS cohort to match all respondents by sex, age and car ownership."""
    return raking.raked_cohort_weights(
        Study.from_tables(spark, data_dir).table("individuals")
    )


def emission_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how age, household, cars, licence and transit pass each relate to weekly CO2."""
    return behaviour.emission_drivers(Study.from_tables(spark, data_dir).profiles)


def car_choice_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model car choice as a function of trip length, car ownership, licence and transit pass."""
    study = Study.from_tables(spark, data_dir)
    return behaviour.car_choice_model(study.facts, study.cohort)


def traveller_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Segment participants by their share of distance travelled in each mode."""
    segmented = behaviour.traveller_segments(
        Study.from_tables(spark, data_dir).trip_emissions
    )
    summary = preview(
        behaviour.describe_segments(segmented),
        len(behaviour.SHARES),
        order_by=["segment"],
    )
    publish_report(
        spark,
        output_folder(spark, output_dir),
        "Traveller segments",
        {"segments": summary},
    )
    return segmented


def mode_from_gps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each track's mode category from its movement features and save the model as ``mode_model``."""
    study = Study.from_tables(spark, data_dir)
    features = mode_detection.movement_features(
        study.fixes_with_speed, study.timed_trips
    )
    labelled = checkpoint(mode_detection.with_declared_category(features, study.diary))
    model = mode_detection.train_mode_model(labelled, study.assumptions.categories)
    output_dir = output_folder(spark, output_dir)
    if model is not None:
        model.write().overwrite().save(f"{output_dir}/mode_model")
    predictions = checkpoint(mode_detection.predict_modes(labelled, model))
    publish_report(
        spark,
        output_dir,
        "Mode detection",
        mode_detection.held_out_accuracy(predictions),
    )
    return predictions


def imputed_trip_distance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate a distance for every trip so that trips without a track need not count as zero."""
    study = Study.from_tables(spark, data_dir)
    imputed = checkpoint(
        distance_imputation.impute_trip_distance(
            study.facts, study.cohort, study.table("areas")
        )
    )
    error_metrics = distance_imputation.held_out_error(imputed)
    publish_report(
        spark, output_folder(spark, output_dir), "Distance imputation", error_metrics
    )
    return imputed


def completed_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's measured CO2 plus estimates for untracked trips and undeclared travel."""
    study = Study.from_tables(spark, data_dir)
    imputed = distance_imputation.impute_trip_distance(
        study.facts,
        study.cohort,
        study.table("areas"),
        carry=["main_mode_std", "co2_g", "start_ts", "end_ts"],
    )
    undeclared = undeclared_trips(
        study.fixes_with_speed, study.timed_trips, study.cohort_ids
    )
    return completion.completed_emissions(study.cohort_ids, imputed, undeclared)
