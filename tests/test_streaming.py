"""Tests for streaming jobs: each receives three batches, is interrupted during the second, and is restarted."""

import os
import time
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException

from kilotrace import Study
from kilotrace.cli import main
from kilotrace.sources.files import Folder, Journal
from kilotrace.sources.scratch import scratch_root
from kilotrace.streaming.feeds import Feed
from kilotrace.streaming.history import TripHistory
from kilotrace.streaming.monitoring import CellSpeeds, FeedHealth, LoggerSessions
from kilotrace.streaming.points import PersonEmissions, PointIngest, TripMatching
from tests.awkward_study import DAY, generate_edge_case_tables
from tests.support import assert_same_rows, make_fix, get_duckdb_rows, write_table


class IncrementalFileSource:
    """File source that writes a raw table to its input directory in three batches."""

    def __init__(self, base_dir, table="gps_points"):
        rows = generate_edge_case_tables()[table]
        self._thirds = enumerate(batched(rows, len(rows) // 3 + 1))
        self._folder = base_dir / "feed"
        self._table = table

    def deliver(self):
        batch_id, rows = next(self._thirds)
        write_table(self._folder / f"{batch_id}.parquet", self._table, rows)
        return Feed(self._folder, files_per_batch=1)


def run_with_mid_batch_restart(job_factory, source: IncrementalFileSource):
    """Run three batches, failing the second after its first table commit so Spark replays a partially applied batch."""
    original_append = Journal.append

    def append_then_fail(journal, entry):
        original_append(journal, entry)
        raise RuntimeError("stopped for the test")

    job_factory().run(source.deliver())
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(Journal, "append", append_then_fail)
        job_factory().run(source.deliver())
    return job_factory().run(source.deliver())


def test_ingest_writes_each_point_exactly_once(spark, awkward_dir, tmp_path):
    actual = run_with_mid_batch_restart(
        lambda: PointIngest(spark, tmp_path), IncrementalFileSource(tmp_path)
    )

    assert_same_rows(actual, get_duckdb_rows("stream_gps_ingest", awkward_dir))
    rejected_count = sum(
        row["outcome"] != "ok" for row in get_duckdb_rows("checked_points", awkward_dir)
    )
    assert spark.read.parquet(str(tmp_path / "rejected")).count() == rejected_count


def test_matching_adds_no_duplicates_on_batch_replay(spark, awkward_dir, tmp_path):
    trips = Study.from_tables(spark, awkward_dir).timed_trips
    source = IncrementalFileSource(tmp_path)
    for _ in range(2):
        TripMatching(spark, tmp_path, trips).run(source.deliver())
    # Delete the second batch's commit record to simulate a failure just after it wrote its output.
    for name in ("1", ".1.crc"):
        (tmp_path / "_checkpoints" / "match" / "commits" / name).unlink()

    actual = TripMatching(spark, tmp_path, trips).run(source.deliver())

    assert_same_rows(actual, get_duckdb_rows("matched_points", awkward_dir))


def test_segments_split_by_late_points_are_replaced(spark, awkward_dir, tmp_path):
    trips = Study.from_tables(spark, awkward_dir).timed_trips
    actual = run_with_mid_batch_restart(
        lambda: PersonEmissions(spark, tmp_path, trips), IncrementalFileSource(tmp_path)
    )
    assert_same_rows(actual, get_duckdb_rows("stream_person_emissions", awkward_dir))


def test_late_points_merge_sessions(spark, awkward_dir, tmp_path):
    actual = run_with_mid_batch_restart(
        lambda: LoggerSessions(spark, tmp_path), IncrementalFileSource(tmp_path)
    )
    assert_same_rows(actual, get_duckdb_rows("stream_logger_sessions", awkward_dir))


def test_feed_health_counts_files_once_across_batches(spark, awkward_dir, tmp_path):
    actual = run_with_mid_batch_restart(
        lambda: FeedHealth(spark, tmp_path), IncrementalFileSource(tmp_path)
    )
    assert_same_rows(actual, get_duckdb_rows("stream_feed_health", awkward_dir))


def test_late_changes_renumber_trip_history(spark, awkward_dir, tmp_path):
    actual = run_with_mid_batch_restart(
        lambda: TripHistory(spark, tmp_path),
        IncrementalFileSource(tmp_path, "trip_corrections"),
    )
    assert_same_rows(actual, get_duckdb_rows("stream_trip_history", awkward_dir))


def test_cell_speeds_aggregates_or_quarantines_every_point(
    spark, awkward_dir, tmp_path
):
    actual = run_with_mid_batch_restart(
        lambda: CellSpeeds(spark, tmp_path), IncrementalFileSource(tmp_path)
    )

    expected = get_duckdb_rows("stream_cell_speeds", awkward_dir)
    assert_same_rows(actual, expected)
    quarantined_count = spark.read.parquet(str(tmp_path / "untimely")).count()
    assert quarantined_count + sum(row["point_count"] for row in expected) == len(
        get_duckdb_rows("valid_points", awkward_dir)
    )


def test_stream_runs_from_cli(spark, awkward_dir, tmp_path, capsys):
    command = ["stream", "trip_matching", "--output", str(tmp_path), "--tables"]

    assert main([*command, awkward_dir, "--files-per-batch", "1"]) == 0
    assert main([*command, str(tmp_path / "absent")]) == 1

    assert "main_mode_std" in capsys.readouterr().out


def test_running_query_picks_up_new_files(spark, tmp_path):
    write_table(
        tmp_path / "feed" / "0.parquet",
        "gps_points",
        [make_fix("p", second, 1.0, 1.0) for second in (0, 1200)],
    )
    job = LoggerSessions(spark, tmp_path)
    (query,) = job.start(Feed(tmp_path / "feed", every="1 second"))
    try:
        query.processAllAvailable()
        assert job.result().count() == 2
        write_table(
            tmp_path / "late.parquet", "gps_points", [make_fix("p", 600, 1.0, 1.0)]
        )
        (tmp_path / "feed" / "1.parquet").hardlink_to(tmp_path / "late.parquet")
        query.processAllAvailable()
    finally:
        query.stop()

    assert job.result().select("point_count").collect() == [(3,)]


def test_out_of_order_file_with_epoch_mtime_loses_no_rows(spark, tmp_path):
    def write_file_and_run(day, mtime_s):
        write_table(
            tmp_path / "feed" / f"{day}.parquet",
            "gps_points",
            [make_fix("p", day * DAY, 1.0, 1.0)],
        )
        os.utime(tmp_path / "feed" / f"{day}.parquet", (mtime_s, mtime_s))
        return CellSpeeds(spark, tmp_path).run(Feed(tmp_path / "feed"))

    scratch_dir = Folder(spark, scratch_root(spark))
    initial_entries = set(scratch_dir.names("*"))
    write_file_and_run(9, time.time())

    assert write_file_and_run(1, 0).select("point_count").collect() == [(1,), (1,)]
    assert set(scratch_dir.names("*")) <= initial_entries
