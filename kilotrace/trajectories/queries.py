"""Entry points that run the trajectory analyses on the raw tables in ``data_dir``."""

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from kilotrace.plans.study import Study
from kilotrace.sources.datasets import read_stage, write_stage
from kilotrace.sources.scratch import output_folder
from kilotrace.trajectories import legs, shapes, sharing, speeds, stays, unmatched


def resampled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample tracks with different sampling rates to a common one-minute grid."""
    study = Study.from_tables(spark, data_dir)
    return shapes.resample_tracks(study.fixes, study.timed_trips)


def smoothed_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth tracks with a rolling median to remove spikes and jitter."""
    return shapes.smooth_tracks(Study.from_tables(spark, data_dir).track_points)


def simplified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks for mapping and archiving, with a tolerance of 25 metres."""
    return shapes.simplify_tracks(Study.from_tables(spark, data_dir).track_points)


def shareable_tracks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write and return de-identified tracks, without ids, exact times or points near the person's trip endpoints.

    To keep track codes stable across releases, pass a ``secret`` or set ``KILOTRACE_RELEASE_SECRET``.
    Otherwise a random secret is used and discarded.
    """
    study = Study.from_tables(spark, data_dir)
    path = f"{output_folder(spark, output_dir)}/shareable_tracks.parquet"
    secret = (
        secret or os.environ.get("KILOTRACE_RELEASE_SECRET") or secrets.token_hex(32)
    )
    tracks = sharing.shareable_tracks(study.track_points, study.diary, secret)
    # Sort by track code so that row and file order do not reveal which tracks belong to the same person.
    write_stage(tracks.orderBy("track_code", "point_no"), path)
    return read_stage(spark, path)


def stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stay points of at least 20 minutes using only GPS data."""
    return stays.stay_points(Study.from_tables(spark, data_dir).fixes)


def nearest_trip_for_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest trip for each unmatched timestamp, to allow for imprecise diary times."""
    study = Study.from_tables(spark, data_dir)
    return unmatched.nearest_trips(study.points, study.timed_trips)


def undeclared_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trips in the GPS data that are missing from the diary, and therefore from the emission totals."""
    study = Study.from_tables(spark, data_dir)
    return unmatched.undeclared_trips(
        study.fixes_with_speed, study.timed_trips, study.cohort_ids
    )


def trip_leg_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment multi-modal tracks into legs by speed and apply each leg's emission factor."""
    study = Study.from_tables(spark, data_dir)
    return legs.trip_leg_emissions(study.segments, study.timed_trips)


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per mode category and hour of day."""
    return speeds.speed_quantiles(Study.from_tables(spark, data_dir).matched_points)
