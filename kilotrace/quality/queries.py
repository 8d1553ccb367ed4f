"""Entry points for running data quality checks on the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from kilotrace.plans.points import balanced_points, rejected_rows
from kilotrace.plans.study import Study
from kilotrace.quality import diary_checks, funnels, keys, profiling
from kilotrace.sources.datasets import write_stage
from kilotrace.sources.scratch import output_folder
from kilotrace.trajectories.unmatched import undeclared_trips


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, padding, distinct values and length for each string column in the three raw tables."""
    study = Study.from_tables(spark, data_dir)
    return profiling.profile_text_columns(
        {name: study.table(name) for name in ("individuals", "trips", "gps_points")}
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage to show where data is dropped or duplicated."""
    return funnels.stage_row_counts(Study.from_tables(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the participants kept and removed by the GPS cohort filter."""
    return funnels.cohort_retention(
        Study.from_tables(spark, data_dir).table("individuals")
    )


def trip_cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the diary rows remaining and removed after each cleaning step."""
    study = Study.from_tables(spark, data_dir)
    return funnels.trip_cleaning_funnel(study.table("trips"), study.cohort_ids)


def match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of GPS rows assigned to a trip."""
    return funnels.match_coverage(Study.from_tables(spark, data_dir).matched_points)


def gps_reject_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows per logger file and validation outcome, and write rejected rows to a quarantine table."""
    raw_points = Study.from_tables(spark, data_dir).table("gps_points")
    write_stage(
        rejected_rows(raw_points),
        f"{output_folder(spark, output_dir)}/rejected_points.parquet",
    )
    return funnels.gps_outcomes(raw_points)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ids across the survey, diary and GPS data, and report where each id drops out."""
    study = Study.from_tables(spark, data_dir)
    return keys.source_reconciliation(
        study.table("individuals"),
        study.table("trips"),
        study.timed_trips,
        study.points,
    )


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person ids and trip keys that violate uniqueness, as exact duplicates or as conflicting rows."""
    study = Study.from_tables(spark, data_dir)
    duplicate_ids = keys.find_duplicate_keys(
        study.table("individuals"), "id", "individuals"
    )
    return duplicate_ids.union(
        keys.find_duplicate_keys(study.table("trips"), "tripkey", "trips")
    )


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each person's trips that overlap or share a boundary timestamp, and so double-count GPS points."""
    study = Study.from_tables(spark, data_dir)
    return diary_checks.overlapping_trips(study.diary, study.points)


def trip_gps_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GPS coverage per trip, since recording gaps cause distance to be underestimated."""
    study = Study.from_tables(spark, data_dir)
    return diary_checks.trip_gps_coverage(
        study.diary, balanced_points(study.table("gps_points"), ["id", "local_ts"])
    )


def implausible_mode_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose measured speed is implausible for their declared mode, as candidates for recoding."""
    return diary_checks.implausible_mode_trips(Study.from_tables(spark, data_dir).facts)


def stay_at_home_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify declared no-trip days as confirmed, contradicted or unobserved based on the GPS data."""
    study = Study.from_tables(spark, data_dir)
    undeclared = undeclared_trips(
        study.fixes_with_speed, study.timed_trips, study.cohort_ids
    )
    return diary_checks.stay_at_home_check(
        study.table("trips"), study.cohort_ids, undeclared, study.points
    )
