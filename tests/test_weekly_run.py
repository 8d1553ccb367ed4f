"""End-to-end tests of the five stages from CSV input to exports, using a study small enough to verify by hand."""

import csv
import json
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from kilotrace import Assumptions
from kilotrace.cli import main
from kilotrace.errors import InputError
from kilotrace.jobs import stages
from kilotrace.jobs.follow_up import SavedStudy, run_analyses
from kilotrace.jobs.stages import EXPORT_DATASET, Workspace
from kilotrace.jobs.weekly import STAGES, WeeklyRun
from kilotrace.plans.points import valid_points
from kilotrace.sources.csv_files import CsvSource, read_survey_csv
from kilotrace.sources.datasets import export_csv, write_stage
from tests.awkward_study import EDGE_CASE_TEXTS
from tests.support import KM_PER_DEGREE, rows_moved, collect_rows

# All valid points lie on the equator, spaced at multiples of 0.01 degrees.
STEP_KM = KM_PER_DEGREE / 100

# The individuals, trips and malformed records are synthetic test data.
INPUT_FILES = {
    "individuals.csv": """\
ID,GPS_RECORD,AGE,SEX,NB_CAR,NBPERS_HOUSE,WEIGHT_INDIV,DRIVING_LICENCE,NAVIGO_SUB,Q1.note
1_1,True,34,F,1,2,1.5,Yes,No,"one, ""two""
three"
1_2,True,51.0,M,,1,0.5,,,
1_3,True,x,F,0,3,1.0,No,Yes,
1_4,False,40,M,2,4,1.0,Yes,No,
,True,22,M,0,1,1.0,No,No,
""",
    "trips.csv": """\
ID,KEY,ID_Trip_Days,Date_O,Time_O,Date_D,Time_D,Duration,Weight_Day,Main_Mode,Mode_1,Mode_2,Mode_3,Mode_4,Mode_5
1_1,A,1,2023-03-20, 08:00:00 ,2023-03-20,08:10:00,10,1.0,TAXI,TAXI,,,,
1_1,B,2,2023-03-20,08:10:00,2023-03-20,08:30:00,20.7,1.0,SUBWAY,WALKING,SUBWAY,,,
1_2,C,1,2023-03-20,23:50:00,2023-03-21,00:10:00,,1.0,BUS,BUS,TRAMWAY,,,
1_2,D,1,2023-03-21,09:00:00,2023-03-21,09:10:00,10,1.0,BIKE,BIKE,,,,
1_2,E,2,2023-03-21,25:00:00,2023-03-21,26:00:00,60,1.0,OTHER,OTHER,,,,
1_3,F,NoTrip,,,,,,,,,,,,
1_3,G,NoTraces,,,,,,,,,,,,
1_3,H,,2023-03-20,08:00:00,2023-03-20,09:00:00,60,1.0,BUS,BUS,,,,
1_3,I,1,2023-03-20,10:00:00,2023-03-20,11:00:00,60,1.0,,,,,,
1_3,J,2,2023-03-20,12:00:00,2023-03-20,,60,1.0,BUS,BUS,,,,
1_4,K,1,2023-03-20,08:00:00,2023-03-20,09:00:00,60,1.0,TRAIN,TRAIN,,,,
""",
    "gps/1_1.csv": """\
LOCAL DATETIME,LATITUDE,LONGITUDE,SPEED,VALID
2023-03-20 07:00:00,0,-0.05,0,Y
2023-03-20 08:00:00,0,0.00,5,Y
2023-03-20 08:05:00,0,0.01,5,N
2023-03-20 08:06:00,0,0.01,0,Y
2023-03-20 08:10:00,0,0.02,5,Y
2023-03-20 08:30:00,0,0.05,5,Y
2023-03-20 12:00:00,0,0.10,0,Y
2023-03-20 08:01:00,91,0,5,Y
2023-03-20 08:02:00,0,181,5,Y
2023-03-20 08:03:00,0,0.50,-1,Y
2023-03-20 08:04:00,0,0.50,,Y
bad,0,0.50,5,Y
""",
    "gps/1_2.csv": """\
LOCAL DATETIME,LATITUDE,LONGITUDE,SPEED,VALID
2023-03-20 10:00:00,0,1.00,0,Y
2023-03-20 23:55:00,0,1.00,5,Y
2023-03-21 00:05:00,0,1.04,5,Y
2023-03-21 09:05:00,0,1.04,0,Y
""",
    "gps/1_2.csv.bak": "not a logger file\n",
}
REORDERED_COLUMNS_CSV = "SATELLITES,LONGITUDE,LATITUDE,LOCAL DATETIME,SPEED\r\n9,2,1,2023-03-20 10:00:00,3\r\n9,2,5,1,bad,3\r\n"


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    (tmp_path / "gps").mkdir()
    for name, text in INPUT_FILES.items():
        (tmp_path / name).write_text(text)
    source = CsvSource(
        spark,
        *(str(tmp_path / name) for name in ("individuals.csv", "trips.csv", "gps")),
    )
    return Workspace(source, str(tmp_path / "out"))


@pytest.fixture
def stages_run(monkeypatch) -> list[str]:
    """Record the name of each stage as it starts, in execution order."""
    started_stages = []
    for name, stage in STAGES.items():

        def record_and_run(workspace, name=name, stage=stage):
            started_stages.append(name)
            return stage.run(workspace)

        monkeypatch.setitem(STAGES, name, replace(stage, run=record_and_run))
    return started_stages


def get_person_metrics(workspace: Workspace) -> dict:
    """Return each person's distance, CO2, trip count and mean distance, with distances and CO2 divided by STEP_KM."""
    return {
        row["id"]: pytest.approx(
            (
                row["total_distance_km_week"] / STEP_KM,
                row["total_co2_g_week"] / STEP_KM,
                row["total_trips_week"],
                row["avg_trip_distance_km"] / STEP_KM,
            )
        )
        for row in collect_rows(workspace.load(EXPORT_DATASET))
    }


EXPECTED = {"1_1": (5, 571, 2, 2.5), "1_2": (4, 508, 1, 4), "1_3": (0, 0, 0, 0)}


def test_full_run_produces_expected_reports_and_exports(workspace):
    reports = WeeklyRun(workspace).run()

    assert get_person_metrics(workspace) == EXPECTED
    assert [
        count for report in reports.values() for count in report["rows"].values()
    ] == [3, 5, 5, 5, 12, 3]
    assert reports["clean"]["people"]["removed_rows"] == 2
    assert [step["rows_left"] for step in reports["clean"]["funnel"]] == [
        11,
        8,
        7,
        6,
        5,
    ]
    assert [
        reports["match"][name]
        for name in ("raw_points", "valid_points", "assigned_pct")
    ] == [16, 11, 75]
    assert [reports["measure"][name] for name in ("segments", "trips", "people")] == [
        4,
        3,
        2,
    ]
    assert [group["nb_car"] for group in reports["measure"]["by_car_ownership"]] == [
        0,
        1,
    ]

    (export_path,) = Path(workspace.path(EXPORT_DATASET)).glob("*.snappy.parquet")
    assert pq.read_table(export_path)["id"].to_pylist() == ["1_1", "1_2", "1_3"]
    (export_path,) = Path(workspace.path(EXPORT_DATASET, "csv")).glob("*.csv")
    with export_path.open(newline="") as file:
        rows = [(row["id"], row["Q1.note"]) for row in csv.DictReader(file)]
    assert rows == [("1_1", 'one, "two"\nthree'), ("1_2", ""), ("1_3", "")]


def test_restart_reruns_only_incomplete_or_stale_stages(
    workspace, stages_run, monkeypatch
):
    def rerun(run_workspace: Workspace = workspace) -> list[str]:
        stages_run.clear()
        WeeklyRun(run_workspace).run()
        return stages_run

    def interrupt_after_write(workspace):
        workspace.save("gps_with_trip", workspace.load("trips_std"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setitem(
            STAGES, "match", replace(STAGES["match"], run=interrupt_after_write)
        )
        rerun()
    assert rerun() == ["match", "measure"]
    assert get_person_metrics(workspace) == EXPECTED
    assert rerun() == []

    assert rerun(replace(workspace, pool_unmatched=True)) == ["measure"]
    assert get_person_metrics(workspace) == {
        **EXPECTED,
        "1_1": (95, 571, 2, 95 / 3),
        "1_2": (109, 508, 1, 109 / 2),
    }

    with Path(workspace.source.gps_points, "1_2.csv").open("a") as file:
        file.write("2023-03-21 09:06:00,0,1.06,5,Y\n")
    assert rerun(
        replace(workspace, assumptions=Assumptions(emission_factors={"Car": 1}))
    ) == ["match", "measure"]
    assert get_person_metrics(workspace) == {
        **EXPECTED,
        "1_1": (5, 2, 2, 2.5),
        "1_2": (6, 0, 2, 3),
    }


def test_missing_inputs_fail_before_any_stage_runs(workspace, stages_run, tmp_path):
    (tmp_path / "empty").mkdir()
    for folder in ("absent", "empty"):
        with pytest.raises(InputError, match="gps_points is missing"):
            WeeklyRun(
                replace(
                    workspace,
                    source=replace(workspace.source, gps_points=str(tmp_path / folder)),
                )
            ).run()
    with pytest.raises(InputError, match="stage standardize has not finished"):
        WeeklyRun(workspace).run("classify")
    (tmp_path / "trips.csv").write_text(
        INPUT_FILES["trips.csv"].replace("Time_D", "Arrival")
    )
    with pytest.raises(InputError, match="lacks the required columns: time_d"):
        WeeklyRun(workspace).run()
    assert stages_run == []


def test_gps_header_mismatch_fails_unless_mixed_headers_enabled(workspace, tmp_path):
    (tmp_path / "gps" / "a+b (1).csv").write_text(REORDERED_COLUMNS_CSV)

    with pytest.raises(Py4JJavaError, match="header"):
        valid_points(workspace.source.read("gps_points")).collect()

    points_df = valid_points(
        replace(workspace.source, mixed_gps_headers=True).read("gps_points")
    )
    assert points_df.count() == 12
    assert points_df.filter("lat = 1").select(
        "id", "lon", "speed", "valid"
    ).collect() == [("a+b (1)", 2, 3, None)]


def test_csv_export_preserves_text_and_sorts_rows(spark, tmp_path):
    rows = [(f"{index:02d}", text) for index, text in enumerate(EDGE_CASE_TEXTS)]

    export_csv(
        spark.createDataFrame(rows[::-1], "id string, remarks string"),
        str(tmp_path / "export"),
        files=3,
    )

    part_files = sorted((tmp_path / "export").glob("*.csv"))
    assert len(part_files) == 3
    assert [
        row
        for part_file in part_files
        for row in read_survey_csv(spark, str(part_file)).collect()
    ] == rows


@pytest.mark.parametrize("line_ending", ["\n", "\r\n"])
def test_cli_preserves_empty_strings_and_embedded_newlines(workspace, line_ending):
    header = INPUT_FILES["individuals.csv"].splitlines()[0]
    lines = [
        header,
        '1,True,,"",,,,,,"a\r\nb\nc\r"',
        "2,True,,,,,,,,plain",
        '3,True,,,,,,,,""',
        "4,True,,,,,,,,",
        "",
    ]
    Path(workspace.source.individuals).write_bytes(line_ending.join(lines).encode())
    input_args = [
        "--individuals",
        workspace.source.individuals,
        "--trips",
        workspace.source.trips,
    ]

    assert (
        main(
            [
                "weekly",
                *input_args,
                "--output",
                workspace.output_dir,
                "--stage",
                "clean",
            ]
        )
        == 0
    )

    saved_df = (
        workspace.load("individuals_clean").orderBy("id").select("sex", "`Q1.note`")
    )
    assert saved_df.collect() == [
        ("", "a\r\nb\nc\r"),
        (None, "plain"),
        (None, ""),
        (None, None),
    ]


def test_large_diary_is_scanned_once_and_repartitioned(
    spark, configure, workspace, tmp_path
):
    size_settings = (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    )
    configure({f"spark.sql.adaptive.{name}": "1k" for name in size_settings})
    header, *lines = INPUT_FILES["trips.csv"].splitlines()
    (tmp_path / "trips.csv").write_text("\n".join([header, *lines * 1000]))

    with rows_moved(spark, tmp_path / "log") as row_counts:
        report = stages.clean(workspace)

    assert report["funnel"][0]["rows_left"] == 11_000
    # The 5,000 output rows are read back twice: to verify the write and to report transport modes.
    assert row_counts["read"] < 11_000 + 2 * 5000 + 1000
    assert len(workspace.load("trips_clean").inputFiles()) >= 8


def test_follow_up_analyses_use_latest_run_without_raw_input(
    spark, workspace, tmp_path
):
    workspace_without_raw = replace(workspace, source=CsvSource(spark))

    def get_emissions_by_mode() -> dict:
        rows = run_analyses(workspace_without_raw, "emissions_by_mode").collect()
        return {row.group_a: pytest.approx(1000 * row.co2_kg / STEP_KM) for row in rows}

    with pytest.raises(InputError, match="stage clean is missing"):
        get_emissions_by_mode()
    WeeklyRun(workspace).run()
    assert get_emissions_by_mode() == {"Car": 388, "Train": 183, "Coach": 508}
    with rows_moved(spark, tmp_path / "log") as row_counts:
        assert SavedStudy(workspace_without_raw).stretches.groupBy().sum(
            "segment_count"
        ).first() == (4,)
    assert row_counts["read"] == workspace.load("gps_with_trip").count()

    WeeklyRun(
        replace(workspace, assumptions=Assumptions(emission_factors={"Car": 1}))
    ).run()
    assert get_emissions_by_mode() == {"Car": 2, "Train": 0, "Coach": 0}

    WeeklyRun(workspace).run("classify")
    with pytest.raises(InputError, match="stage match is out of date"):
        get_emissions_by_mode()


def test_reports_hidden_gps_files_skipped_by_spark(workspace, tmp_path):
    (tmp_path / "gps" / "late").mkdir()
    for name in ("_7.csv", "late/.8.csv"):
        (tmp_path / "gps" / name).write_text(INPUT_FILES["gps/1_2.csv"])
    assert workspace.source.skipped_files() == ["_7.csv", ".8.csv"]


def test_write_stage_overwrites_only_previous_output(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")

    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(InputError, match="choose another path"):
            write_stage(spark.range(3), str(path))

    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert [
        write_stage(spark.range(num_rows), str(tmp_path / "dataset"))
        for num_rows in (3, 2)
    ] == [3, 2]


def test_cli_exit_codes_and_output(workspace, tmp_path, capsys):
    source = workspace.source
    tables_dir = str(tmp_path / "tables")
    input_args = [
        "--individuals",
        source.individuals,
        "--trips",
        source.trips,
        "--gps",
        source.gps_points,
    ]
    weekly_args = ["weekly", *input_args, "--output", workspace.output_dir]
    (tmp_path / "typo.json").write_text(json.dumps({"days": 5}))

    assert main([*weekly_args, "--stage", "clean"]) == 0
    assert main(["inspect", workspace.path("trips_clean")]) == 0
    assert main(["load", *input_args, "--tables", tables_dir]) == 0
    assert (
        main(
            [
                "query",
                "match_coverage",
                "--tables",
                tables_dir,
                "--save",
                str(tmp_path / "coverage"),
            ]
        )
        == 0
    )
    assert main(["list"]) == 0
    assert main([*weekly_args, "--assumptions", str(tmp_path / "typo.json")]) == 1

    captured = capsys.readouterr()
    assert all(
        text in captured.out
        for text in ("5 rows", "null_count", "|75.0", "top_emitters")
    )
    assert "Cannot use the assumptions" in captured.err
