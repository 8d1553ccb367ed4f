"""Entry points that run a streaming job on the files available in ``data_dir`` and return its output table.

Output is written to ``output_dir``, by default a new directory in the cluster's scratch space. Reuse the same
directory to process only the files that have arrived since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from kilotrace.plans.study import Study
from kilotrace.sources.scratch import output_folder
from kilotrace.sources.tables import ParquetSource
from kilotrace.streaming.feeds import Feed, StreamJob
from kilotrace.streaming.history import TripHistory
from kilotrace.streaming.monitoring import CellSpeeds, FeedHealth, LoggerSessions
from kilotrace.streaming.points import PersonEmissions, PointIngest, TripMatching


def _run_available_now(job: StreamJob, data_dir: str) -> DataFrame:
    return job.run(Feed(ParquetSource(job.spark, data_dir).location(job.table)))


def stream_gps_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and deduplicate valid GPS points, and quarantine invalid rows."""
    return _run_available_now(
        PointIngest(spark, output_folder(spark, output_dir)), data_dir
    )


def stream_trip_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match incoming points to the declared trips whose time intervals contain them."""
    trips = Study.from_tables(spark, data_dir).timed_trips
    return _run_available_now(
        TripMatching(spark, output_folder(spark, output_dir), trips), data_dir
    )


def stream_person_emissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each participant's distance and CO2. Results stay exact with late and out-of-order points."""
    trips = Study.from_tables(spark, data_dir).timed_trips
    return _run_available_now(
        PersonEmissions(spark, output_folder(spark, output_dir), trips), data_dir
    )


def stream_cell_speeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate traffic speeds per grid cell and 15-minute window."""
    return _run_available_now(
        CellSpeeds(spark, output_folder(spark, output_dir)), data_dir
    )


def stream_logger_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each logger's points to show when devices are recording."""
    return _run_available_now(
        LoggerSessions(spark, output_folder(spark, output_dir)), data_dir
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute hourly GPS feed metrics: row volume, reporting loggers, rejected rows and lateness."""
    return _run_available_now(
        FeedHealth(spark, output_folder(spark, output_dir)), data_dir
    )


def stream_trip_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build an audit trail of diary corrections with each version's validity period."""
    return _run_available_now(
        TripHistory(spark, output_folder(spark, output_dir)), data_dir
    )
