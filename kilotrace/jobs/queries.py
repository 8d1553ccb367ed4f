"""Jobs that process the raw tables in ``data_dir``, write their output and return it as read back from storage.

Output goes to ``output_dir``, by default a new folder in the cluster's working directory. Pass the same
folder again to restart or update a job.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from kilotrace.jobs import stages
from kilotrace.jobs.daily_table import DailyTable
from kilotrace.jobs.diary_store import DiaryStore
from kilotrace.jobs.follow_up import run_analyses
from kilotrace.jobs.point_store import PointStore, ingest_uploads
from kilotrace.jobs.profile_store import ProfileStore
from kilotrace.jobs.retention import RetainedPoints
from kilotrace.jobs.stages import EXPORT_DATASET, Workspace
from kilotrace.jobs.weekly import WeeklyRun
from kilotrace.plans import uploads
from kilotrace.plans.study import Study
from kilotrace.quality.profiling import profile_table
from kilotrace.reporting import preview
from kilotrace.sources.scratch import output_folder


def _open_study_workspace(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Study, Workspace]:
    study = Study.from_tables(spark, data_dir)
    return study, Workspace(study.source, output_folder(spark, output_dir))


def weekly_emissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all five stages on the raw tables and return the exported weekly CO2 per participant."""
    _, workspace = _open_study_workspace(spark, data_dir, output_dir)
    WeeklyRun(workspace).run()
    return workspace.load(EXPORT_DATASET)


def clean_individuals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the type-cast survey records of participants who carried a GPS logger to ``individuals_clean``."""
    _, workspace = _open_study_workspace(spark, data_dir, output_dir)
    workspace.publish("Participants", stages.clean_people(workspace))
    return workspace.load("individuals_clean")


def clean_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the GPS cohort and write its complete trips to ``trips_clean``."""
    _, workspace = _open_study_workspace(spark, data_dir, output_dir)
    workspace.publish("Stage clean", stages.clean(workspace))
    return workspace.load("trips_clean")


def standardized_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add each mode's emission category to the cleaned trips and write them to ``trips_std``."""
    study, workspace = _open_study_workspace(spark, data_dir, output_dir)
    workspace.save("trips_clean", study.clean_trips)
    workspace.publish("Stage standardize", stages.standardize(workspace))
    return workspace.load("trips_std")


def classified_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label trips as single-mode or multi-modal and write them to ``trips_complexity``."""
    study, workspace = _open_study_workspace(spark, data_dir, output_dir)
    workspace.save("trips_std", study.standardized_trips)
    workspace.publish("Stage classify", stages.classify(workspace))
    return workspace.load("trips_complexity")


def matched_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each valid point to any trips that span its timestamp and write the result to ``gps_with_trip``."""
    study, workspace = _open_study_workspace(spark, data_dir, output_dir)
    workspace.save("trips_complexity", study.classified_trips)
    workspace.publish("Stage match", stages.match(workspace))
    return workspace.load("gps_with_trip")


def emission_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute weekly distance and CO2 per participant from saved matched points, and write reports and exports."""
    study, workspace = _open_study_workspace(spark, data_dir, output_dir)
    workspace.save("individuals_clean", study.cohort)
    workspace.save_matched(study.matched_points)
    workspace.publish("Stage measure", stages.measure(workspace))
    return workspace.load(EXPORT_DATASET)


def inspect_matched_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the schema, size and null counts of ``gps_with_trip``, writing it first if it is missing."""
    study, workspace = _open_study_workspace(spark, data_dir, output_dir)
    if not workspace.is_complete("gps_with_trip"):
        workspace.save_matched(study.matched_points)
    matched_df = workspace.load("gps_with_trip")
    workspace.publish("gps_with_trip", {"sample": preview(matched_df, 10)})
    return profile_table(matched_df)


def trip_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the ``trip_facts`` table: one row per trip, with diary values and measured distance and CO2."""
    study, workspace = _open_study_workspace(spark, data_dir, output_dir)
    workspace.save("trip_facts", study.facts)
    return workspace.load("trip_facts")


def analyses_from_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bring the weekly run up to date, then run the five follow-up analyses on its stage outputs."""
    _, workspace = _open_study_workspace(spark, data_dir, output_dir)
    WeeklyRun(workspace).run()
    return run_analyses(workspace)


def person_daily_emissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = date.min,
    end: date = date.max,
) -> DataFrame:
    """Compute daily distance and CO2 per person with a seven-day total. Reruns overwrite only the given dates."""
    study, workspace = _open_study_workspace(spark, data_dir, output_dir)
    table = DailyTable(spark, f"{workspace.output_dir}/person_days")
    table.rebuild(study, start, end)
    return table.read()


def uploaded_points(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse points from whole logger files using each file's header, quarantining malformed files and lines."""
    study, workspace = _open_study_workspace(spark, data_dir, output_dir)
    return ingest_uploads(
        study.table("gps_uploads"), workspace.path("rejected_uploads")
    ).drop("received_at")


def merge_late_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving logger files into the point store and return the deduplicated points."""
    study, workspace = _open_study_workspace(spark, data_dir, output_dir)
    store = PointStore(spark, f"{workspace.output_dir}/point_store")
    store.initialize(study.points)
    store.merge(uploads.uploaded_points(study.table("gps_uploads")))
    return store.read()


def corrected_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the interviewers' inserts, updates and deletes to the stored raw diary."""
    study, workspace = _open_study_workspace(spark, data_dir, output_dir)
    store = DiaryStore(spark, f"{workspace.output_dir}/diary")
    store.initialize(study.table("trips"))
    workspace.publish("Corrected trips", store.merge(study.table("trip_corrections")))
    return store.read()


def refresh_emission_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh saved metrics with late-arriving files and corrections, recomputing only affected participants."""
    study, workspace = _open_study_workspace(spark, data_dir, output_dir)
    store = ProfileStore(spark, f"{workspace.output_dir}/profiles")
    store.initialize(study)
    store.refresh(study)
    return store.read()


def expire_gps_points(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Replace saved points before ``cutoff`` with per-trip totals and return row counts and CO2 per person."""
    study, workspace = _open_study_workspace(spark, data_dir, output_dir)
    store = RetainedPoints(spark, f"{workspace.output_dir}/retained_points")
    store.initialize(study.matched_points)
    workspace.publish(
        "Retention",
        {"cutoff": str(cutoff), "folders_left_to_remove": store.expire(cutoff)},
    )
    return store.balance_sheet()
