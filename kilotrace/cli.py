"""Command-line interface. Run ``python -m kilotrace``, or pass this package's ``__main__.py`` to ``spark-submit``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

from kilotrace import catalog
from kilotrace.assumptions import Assumptions
from kilotrace.errors import InputError, VerificationError
from kilotrace.jobs.follow_up import ANALYSES, run_analyses
from kilotrace.jobs.retention import RetainedPoints
from kilotrace.jobs.stages import EXPORT_DATASET, Workspace
from kilotrace.jobs.weekly import STAGES, WeeklyRun
from kilotrace.plans.study import Study
from kilotrace.quality.profiling import profile_table
from kilotrace.session import build_session
from kilotrace.sources.csv_files import CsvSource
from kilotrace.sources.datasets import read_stage, write_stage
from kilotrace.sources.files import Folder
from kilotrace.sources.tables import ParquetSource
from kilotrace.streaming.feeds import Feed
from kilotrace.streaming.history import TripHistory
from kilotrace.streaming.monitoring import CellSpeeds, FeedHealth, LoggerSessions
from kilotrace.streaming.points import PersonEmissions, PointIngest, TripMatching

_CSV_TABLES = ("individuals", "trips", "gps_points")
_FEED_JOBS = {
    "gps_ingest": PointIngest,
    "cell_speeds": CellSpeeds,
    "logger_sessions": LoggerSessions,
    "feed_health": FeedHealth,
    "trip_history": TripHistory,
}
# Streaming jobs that need the trip diary in addition to their input stream.
_DIARY_JOBS = {"trip_matching": TripMatching, "person_emissions": PersonEmissions}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("kilotrace").setLevel(logging.INFO)
    try:
        options.command(options)
    except (InputError, VerificationError) as error:
        print(f"kilotrace: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="kilotrace", description="Transport emissions from diaries and GPS traces."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    weekly = add_command("weekly", _run_weekly)
    _add_csv_options(weekly)
    weekly.add_argument(
        "--tables", help="a folder of raw Parquet tables, instead of CSV files"
    )
    weekly.add_argument(
        "--output", required=True, help="the folder for stage outputs and exports"
    )
    weekly.add_argument("--stage", choices=list(STAGES), help="redo just this stage")
    weekly.add_argument(
        "--assumptions",
        help="a JSON file with mode_categories, emission_factors or diary_days",
    )
    weekly.add_argument(
        "--pool-unmatched",
        action="store_true",
        help="also measure between points outside trips",
    )
    weekly.add_argument(
        "--export-files", type=int, default=1, help="files per export (default: 1)"
    )

    analyse = add_command("analyse", _run_follow_up_analyses)
    analyse.add_argument(
        "--output", required=True, help="the output folder of a finished weekly run"
    )
    analyse.add_argument(
        "--tables", required=True, help="a folder with the table areas"
    )
    analyse.add_argument(
        "--only", choices=list(ANALYSES), help="make just this analysis"
    )

    expire = add_command("expire", _expire_points)
    expire.add_argument(
        "store",
        help="the folder retained_points that the query expire_gps_points has saved",
    )
    expire.add_argument(
        "--cutoff",
        required=True,
        type=datetime.fromisoformat,
        help="the first local time to keep",
    )

    load = add_command("load", _load_raw_tables)
    _add_csv_options(load)
    load.add_argument(
        "--tables", required=True, help="the folder in which to save the raw tables"
    )

    query = add_command("query", _query)
    query.add_argument(
        "name",
        choices=list(catalog.queries()),
        metavar="NAME",
        help="see the command list",
    )
    query.add_argument("--tables", required=True, help="a folder of raw Parquet tables")
    query.add_argument(
        "--output", help="where a saving or streaming job keeps its tables between runs"
    )
    query.add_argument(
        "--save", help="write the whole result to this new Parquet dataset"
    )

    stream = add_command("stream", _run_streaming_job)
    stream.add_argument("job", choices=[*_FEED_JOBS, *_DIARY_JOBS])
    stream.add_argument(
        "--tables",
        required=True,
        help="a folder of raw Parquet tables, to which files are added",
    )
    stream.add_argument(
        "--output",
        required=True,
        help="the folder for the job's tables and checkpoints",
    )
    stream.add_argument(
        "--every",
        help='look for new files this often, such as "1 minute" (default: once)',
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in steps of this many files",
    )

    add_command("inspect", _inspect_dataset).add_argument(
        "path", help="a Parquet dataset, such as gps_with_trip.parquet"
    )
    add_command("list", _list_queries)
    return parser


def _add_csv_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--individuals", help="the CSV file of participants")
    parser.add_argument("--trips", help="the CSV file of the trip diary")
    parser.add_argument(
        "--gps",
        dest="gps_points",
        metavar="GPS",
        help="the folder of per-person GPS files",
    )
    parser.add_argument(
        "--mixed-gps-headers",
        action="store_true",
        help="the GPS files differ in their columns",
    )
    parser.add_argument(
        "--split-files",
        action="store_true",
        help="parse in many tasks; no field has a line break",
    )


def _build_csv_source(options: argparse.Namespace) -> CsvSource:
    paths = {table: getattr(options, table) for table in _CSV_TABLES}
    reader_options = {"multiLine": "false"} if options.split_files else {}
    return CsvSource(
        build_session(),
        **paths,
        options=reader_options,
        mixed_gps_headers=options.mixed_gps_headers,
    )


def _read_assumptions(path: str | None) -> Assumptions:
    try:
        return (
            Assumptions(**json.loads(Path(path).read_text(encoding="utf-8")))
            if path
            else Assumptions()
        )
    except (OSError, TypeError, ValueError) as error:
        raise InputError(f"Cannot use the assumptions in {path}: {error}") from error


def _write_dataset(df: DataFrame, path: str) -> None:
    if Folder(df.sparkSession, path).exists():
        raise InputError(f"{path} exists already; choose another path")
    print(f"{write_stage(df, path):>14,} rows  {path}")


def _show(df: DataFrame, num_rows: int = 20) -> None:
    df.show(num_rows, truncate=False)


def _run_weekly(options: argparse.Namespace) -> None:
    """Run the five stages from raw files to weekly CO2 per participant, or resume a stopped run."""
    assumptions = _read_assumptions(options.assumptions)
    source = (
        ParquetSource(build_session(), options.tables)
        if options.tables
        else _build_csv_source(options)
    )
    workspace = Workspace(
        source,
        options.output,
        assumptions,
        options.pool_unmatched,
        options.export_files,
    )
    for stage, report in WeeklyRun(workspace).run(options.stage).items():
        for dataset, row_count in report["rows"].items():
            print(f"{stage:<12}{row_count:>14,} rows  {workspace.path(dataset)}")
            if dataset == EXPORT_DATASET:
                print(
                    f"{stage:<12}{row_count:>14,} rows  {workspace.path(dataset, 'csv')}"
                )


def _run_follow_up_analyses(options: argparse.Namespace) -> None:
    """Run follow-up analyses on the stage outputs of a weekly run, without reading its raw inputs."""
    summary_df = run_analyses(
        Workspace(ParquetSource(build_session(), options.tables), options.output),
        options.only,
    )
    _show(summary_df.groupBy("analysis").agg({"*": "count", "co2_kg": "sum"}))


def _expire_points(options: argparse.Namespace) -> None:
    """Expire stored points older than a cutoff. If obsolete directories still need deleting, list them and fail."""
    store = RetainedPoints(build_session(), options.store)
    if not store.exists:
        raise InputError(f"There is no store of points at {options.store}")
    if obsolete_dirs := store.expire(options.cutoff):
        print("\n".join(obsolete_dirs))
        raise VerificationError(
            "The listed folders are no longer used, but hold positions until you remove them"
        )


def _load_raw_tables(options: argparse.Namespace) -> None:
    """Save CSV inputs, unchanged, as the raw Parquet tables that the queries read."""
    csv_source = _build_csv_source(options)
    parquet_source = ParquetSource(csv_source.spark, options.tables)
    for table in _CSV_TABLES:
        if getattr(options, table):
            _write_dataset(csv_source.read(table), parquet_source.location(table))


def _query(options: argparse.Namespace) -> None:
    """Run a named query and show its first rows."""
    query = catalog.queries()[options.name]
    if options.output and "output_dir" not in inspect.signature(query).parameters:
        raise InputError(
            f"{options.name} keeps no tables of its own; use --save to write its result"
        )
    spark = build_session()
    result_df = (
        query(spark, options.tables, options.output)
        if options.output
        else query(spark, options.tables)
    )
    if options.save:
        _write_dataset(result_df, options.save)
        result_df = read_stage(spark, options.save)
    _show(result_df)


def _run_streaming_job(options: argparse.Namespace) -> None:
    """Run a streaming job, or resume it from its output folder."""
    spark = build_session()
    source = ParquetSource(spark, options.tables)
    if options.job in _DIARY_JOBS:
        job = _DIARY_JOBS[options.job](spark, options.output, Study(source).timed_trips)
    else:
        job = _FEED_JOBS[options.job](spark, options.output)
    _show(
        job.run(
            Feed(source.location(job.table), options.every, options.files_per_batch)
        )
    )


def _inspect_dataset(options: argparse.Namespace) -> None:
    """Show the schema, size and ten rows of a saved dataset."""
    df = read_stage(build_session(), options.path)
    _show(profile_table(df), len(df.columns))
    _show(df, 10)


def _list_queries(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in catalog.queries().items():
        print(f"{name:<32}{inspect.getdoc(query).splitlines()[0]}")
