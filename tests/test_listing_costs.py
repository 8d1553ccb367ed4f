"""GPS file listings are collected on the driver, so a run must keep them to a minimum."""

import pytest

from kilotrace.errors import InputError
from kilotrace.sources.csv_files import CsvSource
from kilotrace.sources.datasets import fingerprint
from tests.support import rows_moved

CSV_HEADER = "LOCAL DATETIME,LATITUDE,LONGITUDE,SPEED,VALID"
NUM_FOLDERS = 50


def test_read_lists_gps_files_once_and_check_runs_no_tasks(spark, tmp_path):
    for n in range(NUM_FOLDERS):
        (tmp_path / "gps" / str(n)).mkdir(parents=True)
        (tmp_path / "gps" / str(n) / f"{n}.csv").write_text(
            f"{CSV_HEADER}\n2025-03-24 08:00:00,1,2,3,Y\n"
        )
    source = CsvSource(spark, gps_points=str(tmp_path / "gps"))

    with rows_moved(spark, tmp_path / "reading") as read_metrics:
        points_df = source.read("gps_points")
    assert read_metrics["tasks"] <= points_df.count() == NUM_FOLDERS

    with rows_moved(spark, tmp_path / "checking") as check_metrics:
        source.check("gps_points")
    assert check_metrics["tasks"] == 0


def test_header_validation_uses_a_file_spark_reads(spark, tmp_path):
    for name, text in {
        "_a.csv": "other",
        "a.tmp": "other",
        "b.csv": "",
        "c.csv": f"﻿{CSV_HEADER}\r\n",
    }.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    source = CsvSource(spark, gps_points=str(tmp_path))
    source.check("gps_points")

    (tmp_path / "c.csv").write_text(CSV_HEADER.replace("SPEED", "PACE"))
    with pytest.raises(InputError, match="lacks the required columns: speed"):
        source.check("gps_points")


def test_fingerprint_uses_few_tasks_and_detects_file_changes(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    parallelism = spark.sparkContext.defaultParallelism
    gps_dir = tmp_path / "gps"
    gps_dir.mkdir()
    assert fingerprint(spark, str(gps_dir)) == "0"
    for n in range(20 * parallelism):
        (gps_dir / f"{n}.csv").write_text(f"{CSV_HEADER}\n")

    with rows_moved(spark, tmp_path / "log") as metrics:
        original_fingerprint = fingerprint(spark, str(gps_dir))
    assert metrics["read"] == 20 * parallelism
    assert metrics["tasks"] <= parallelism + 1

    assert fingerprint(spark, str(gps_dir)) == original_fingerprint
    (gps_dir / "7.csv").write_text(f"{CSV_HEADER}\n2025-03-24 08:00:00,1,2,3,Y\n")
    assert fingerprint(spark, str(gps_dir)) != original_fingerprint
