"""Queries that compute the emission model's intermediate results from the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from kilotrace.plans.emissions import build_emission_profiles, pooled_stretches
from kilotrace.plans.matching import left_join_trips
from kilotrace.plans.points import balanced_points
from kilotrace.plans.study import Study


def valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed GPS points that pass every validation rule, with the participant id parsed from the file name."""
    return Study.from_tables(spark, data_dir).points


def timed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return classified trips with parseable start and end times, both cast to timestamps."""
    return Study.from_tables(spark, data_dir).timed_trips


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance and CO2 of each moving segment between consecutive GPS points of a trip."""
    return Study.from_tables(spark, data_dir).segments


def trip_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measured distance and CO2 of each trip with non-zero distance."""
    return Study.from_tables(spark, data_dir).trip_emissions


def trip_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoints, length, detour ratio and longest gap of each trip's GPS track."""
    return Study.from_tables(spark, data_dir).tracks.drop("co2_g")


def emission_profiles_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly profiles with all unmatched points pooled into one path, to reconcile with legacy figures."""
    study = Study.from_tables(spark, data_dir)
    fixes = left_join_trips(
        balanced_points(study.table("gps_points"), keys=()), study.timed_trips
    )
    return build_emission_profiles(pooled_stretches(fixes), study.cohort)
