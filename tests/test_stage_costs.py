"""Tests that pipeline stages and downstream analyses do not recompute each other's results."""

from dataclasses import replace
from pathlib import Path

import pytest

from kilotrace import Assumptions, Study
from kilotrace.errors import VerificationError
from kilotrace.jobs import stages
from kilotrace.jobs.follow_up import SavedStudy, run_analyses
from kilotrace.jobs.stages import Workspace
from kilotrace.jobs.weekly import WeeklyRun
from kilotrace.operators import crowds
from kilotrace.reports.people import emissions_by_car_ownership, emissions_by_sex
from kilotrace.sources.datasets import write_csv, write_stage
from kilotrace.sources.files import Journal
from tests.awkward_study import EDGE_CASE_TEXTS
from tests.support import (
    KM_PER_DEGREE,
    assert_same_rows,
    make_fix,
    make_person,
    rows_moved,
    collect_rows,
    get_duckdb_rows,
    make_trip,
)

NUM_POINTS = 3000
TRIP_KM = (NUM_POINTS - 1) / 1000


@pytest.fixture
def workspace(make_study, tmp_path) -> Workspace:
    """One taxi ride at a metre a second, made up for the test."""
    study = make_study(
        individuals=[make_person("p")],
        trips=[make_trip("p", "t", 0, NUM_POINTS)],
        gps_points=[
            make_fix("p", second, second / 1000 / KM_PER_DEGREE, 0.0)
            for second in range(NUM_POINTS)
        ],
    )
    return Workspace(
        study.source, str(tmp_path / "out"), Assumptions(emission_factors={"Car": 1000})
    )


def test_trip_level_analyses_do_not_scan_points(spark, workspace, tmp_path):
    WeeklyRun(workspace).run()

    with rows_moved(spark, tmp_path / "log") as row_metrics:
        for name in ("emissions_by_mode", "od_matrix", "home_based_tours"):
            assert [row.co2_kg for row in run_analyses(workspace, name).collect()] == [
                pytest.approx(TRIP_KM)
            ]

    assert row_metrics["read"] < NUM_POINTS / 10


def test_trip_emissions_are_recomputed_if_output_is_incomplete_or_stale(
    spark, workspace
):
    WeeklyRun(workspace).run()
    expected = collect_rows(SavedStudy(workspace).trip_emissions)
    empty_df = Study(workspace.source).trip_emissions.limit(0)

    workspace.save("trip_emissions", empty_df)
    Path(workspace.path("trip_emissions"), "_SUCCESS").unlink()
    assert_same_rows(SavedStudy(workspace).trip_emissions, expected)

    workspace.save("trip_emissions", empty_df)
    journal = Journal(spark, f"{workspace.output_dir}/_stages")
    journal.append(
        {
            **journal.latest,
            "measure": {**journal.latest["measure"], "run_id": "later", "report": {}},
        }
    )
    assert_same_rows(SavedStudy(workspace).trip_emissions, expected)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_measure_stage_handles_nulls_duplicates_and_empty_input(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    workspace = Workspace(Study.from_tables(spark, data_dir).source, str(tmp_path))
    expected = get_duckdb_rows("trip_emissions", data_dir)

    report = WeeklyRun(workspace).run()["measure"]
    assert_same_rows(SavedStudy(workspace).trip_emissions, expected)
    assert report["segments"] == len(get_duckdb_rows("trip_segments", data_dir))
    assert (report["trips"], report["people"]) == (
        len(expected),
        len({row["id"] for row in expected}),
    )

    WeeklyRun(replace(workspace, pool_unmatched=True)).run()
    assert_same_rows(SavedStudy(workspace).trip_emissions, expected)


def test_matched_points_are_read_back_once_for_verification_and_sampling(
    spark, workspace, tmp_path, monkeypatch
):
    monkeypatch.setattr(crowds, "_SAMPLE_RATE", 0.05)
    workspace.save("trips_complexity", Study(workspace.source).classified_trips)

    with rows_moved(spark, tmp_path / "log") as row_metrics:
        report = stages.match(workspace)

    matched, sample = workspace.load_matched()
    assert report["rows"] == {"gps_with_trip": NUM_POINTS}
    assert row_metrics["read"] < 2.1 * NUM_POINTS
    assert sample.schema == matched.schema and sample.exceptAll(matched).isEmpty()
    assert sample.count() == pytest.approx(0.05 * NUM_POINTS, rel=0.3)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_match_stage_handles_nulls_duplicates_and_empty_input(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    workspace = Workspace(Study.from_tables(spark, data_dir).source, str(tmp_path))
    workspace.save("trips_complexity", Study(workspace.source).classified_trips)
    expected = get_duckdb_rows("matched_points", data_dir)

    assert stages.match(workspace)["rows"] == {"gps_with_trip": len(expected)}
    assert_same_rows(workspace.load_matched()[0], expected)


def test_interrupted_save_leaves_no_stale_sample(workspace, monkeypatch):
    def raise_interrupt(*args):
        raise KeyboardInterrupt

    matched = Study(workspace.source).matched_points
    monkeypatch.setattr(crowds, "_SAMPLE_RATE", 1.0)
    assert (
        workspace.save_matched(matched)
        == workspace.load("gps_sample").count()
        == NUM_POINTS
    )

    monkeypatch.setattr(stages, "draw_sample", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        workspace.save_matched(matched.limit(1))
    assert workspace.load("gps_sample").isEmpty()


def test_write_verification_tolerates_double_counting_but_detects_missing_rows(
    spark, configure, tmp_path
):
    def delete_file_and_count(saved_df) -> int:
        next((tmp_path / "lost").glob("part-*")).unlink()
        return saved_df.count()

    configure({"spark.sql.files.ignoreMissingFiles": "true"})
    df = spark.range(0, 4, numPartitions=2)

    assert (
        write_stage(
            df,
            str(tmp_path / "twice"),
            first_read=lambda saved_df: 2 * saved_df.count(),
        )
        == 4
    )
    with pytest.raises(VerificationError, match="holds 2 rows, but 4 were written"):
        write_stage(df, str(tmp_path / "lost"), first_read=delete_file_and_count)


@pytest.mark.parametrize(
    ("breakdown", "column", "answers", "scans"),
    [
        (emissions_by_car_ownership, "nb_car int", [2, None, 0, 2, -1], 1),
        (emissions_by_car_ownership, "nb_car int", range(25), 2),
        (
            emissions_by_sex,
            "sex string",
            [None, "", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS],
            1,
        ),
        (emissions_by_sex, "sex string", [], 1),
    ],
)
def test_small_breakdown_is_computed_once(
    spark, workspace, tmp_path, breakdown, column, answers, scans
):
    # The survey answers are synthetic test data.
    rows = [(answer, index / 3) for index, answer in enumerate(answers)]
    workspace.save(
        "profiles",
        spark.createDataFrame(rows, f"{column}, co2_kg_per_week double").coalesce(1),
    )
    breakdown_df = breakdown(workspace.load("profiles"))
    write_csv(breakdown_df, str(tmp_path / "expected"))

    with rows_moved(spark, tmp_path / "log") as row_metrics:
        report = stages._save_breakdown(workspace, "groups", breakdown_df)

    (actual_csv,) = Path(workspace.path("emissions_groups", "csv")).glob("*.csv")
    (expected_csv,) = (tmp_path / "expected").glob("*.csv")
    assert actual_csv.read_bytes() == expected_csv.read_bytes()
    assert_same_rows(report["groups"], collect_rows(breakdown_df)[:20])
    assert row_metrics["read"] == scans * len(rows)
