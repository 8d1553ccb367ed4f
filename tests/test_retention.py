"""Tests for GPS point retention, including incremental expiry and recovery from an interrupted run."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kilotrace import Study
from kilotrace.cli import main
from kilotrace.jobs.queries import expire_gps_points
from kilotrace.jobs.retention import RetainedPoints
from tests.awkward_study import DAY
from tests.support import (
    KM_PER_DEGREE,
    assert_same_rows,
    at,
    make_fix,
    make_person,
    make_trip,
    write_tables,
)
from tests.test_stored_tables import stopping_before_publishing

CUTOFF_S = 8 * DAY
STEP_CO2_G = KM_PER_DEGREE / 100 * 194
EXPIRED_TIMES_S = [0, 60, 60, 120, DAY, 7 * DAY, 7 * DAY + 60]
RETAINED_TIMES_S = [CUTOFF_S - 60, CUTOFF_S, 15 * DAY]
COLUMNS = (
    "id",
    "deleted_rows",
    "kept_rows",
    "archived_trips",
    "archived_co2_g",
    "live_co2_g",
)
EXPECTED = [
    dict(zip(COLUMNS, row))
    for row in [
        ("ann", 7, 3, 2, 3 * STEP_CO2_G, STEP_CO2_G),
        ("guest", 1, 1, 0, 0.0, 0.0),
    ]
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    trip_intervals = {
        "first": (0, 120),
        "second": (7 * DAY, 7 * DAY + 60),
        "across": (CUTOFF_S - 60, CUTOFF_S),
    }
    lon_steps = [0, 1, 1, 2, 2, 2, 3, 3, 4, 4]
    return write_tables(
        tmp_path_factory.mktemp("retention"),
        individuals=[make_person("ann")],
        trips=[
            make_trip("ann", key, *interval) for key, interval in trip_intervals.items()
        ],
        gps_points=[
            *(
                make_fix("ann", second, 0.0, step / 100)
                for second, step in zip(EXPIRED_TIMES_S + RETAINED_TIMES_S, lon_steps)
            ),
            *(
                make_fix("guest", second, 0.0, 0.0)
                for second in (CUTOFF_S - 1, CUTOFF_S)
            ),
        ],
    )


def create_populated_store(spark, data_dir: str, store_dir: Path) -> RetainedPoints:
    store = RetainedPoints(spark, str(store_dir))
    store.initialize(Study.from_tables(spark, data_dir).matched_points)
    return store


def read_point_timestamps(store_dir: Path, ignoring: tuple[str, ...] = ()) -> list:
    tables = [
        pq.read_table(file)
        for file in store_dir.rglob("part-*.parquet")
        if str(file.parent) not in ignoring
    ]
    return sorted(
        ts
        for table in tables
        if "lat" in table.column_names
        for ts in table["local_ts"].to_pylist()
    )


def test_expired_points_are_deleted_from_all_files(spark, data_dir, tmp_path):
    assert_same_rows(
        expire_gps_points(spark, data_dir, str(tmp_path), at(CUTOFF_S)), EXPECTED
    )
    assert read_point_timestamps(tmp_path) == sorted(
        map(at, [*RETAINED_TIMES_S, CUTOFF_S])
    )


def test_incremental_expiry_is_resumable_and_idempotent(spark, data_dir, tmp_path):
    store = create_populated_store(spark, data_dir, tmp_path)
    latest_partition_files = store.read([max(store.partitions)]).inputFiles()
    assert store.expire(at(2 * DAY)) == []
    with stopping_before_publishing():
        store.expire(at(CUTOFF_S))

    resumed_store = create_populated_store(spark, data_dir, tmp_path)
    orphaned_dirs = resumed_store.expire(at(CUTOFF_S))

    assert resumed_store.expire(at(CUTOFF_S)) == orphaned_dirs
    assert_same_rows(resumed_store.balance_sheet(), EXPECTED)
    assert set(latest_partition_files) < set(resumed_store.read().inputFiles())
    assert read_point_timestamps(tmp_path, ignoring=tuple(orphaned_dirs)) == sorted(
        map(at, [*RETAINED_TIMES_S, CUTOFF_S])
    )


def test_expire_command_fails_when_orphaned_files_remain(
    spark, data_dir, tmp_path, capsys
):
    create_populated_store(spark, data_dir, tmp_path)

    assert main(["expire", str(tmp_path), "--cutoff", str(at(2 * DAY))]) == 1

    (orphaned_dir,) = RetainedPoints(spark, str(tmp_path)).unused_folders()
    assert orphaned_dir in capsys.readouterr().out
    assert main(["expire", str(tmp_path / "absent"), "--cutoff", "2025-01-01"]) == 1
