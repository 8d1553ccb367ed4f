"""The cost of a small incremental update must stay roughly constant as the store grows."""

from datetime import date

import pytest

from kilotrace import Study
from kilotrace.jobs.daily_table import DailyTable
from kilotrace.jobs.diary_store import DiaryStore
from kilotrace.jobs.point_store import PointStore
from kilotrace.jobs.profile_store import ProfileStore
from kilotrace.streaming.history import TripHistory
from kilotrace.streaming.monitoring import CellSpeeds, FeedHealth, LoggerSessions
from kilotrace.streaming.points import PersonEmissions, PointIngest
from tests.awkward_study import DAY
from tests.support import at, make_fix, make_person, rows_moved, make_trip


def correct_diary(study: Study, folder: str):
    store = DiaryStore(study.source.spark, folder)
    store.initialize(study.table("trips"))
    return lambda: store.merge(study.table("trip_corrections"))


def refresh_profiles(study: Study, folder: str):
    store = ProfileStore(study.source.spark, folder)
    store.initialize(study)
    return lambda: store.refresh(study)


def merge_upload(study: Study, folder: str):
    store = PointStore(study.source.spark, folder)
    store.initialize(study.points)
    upload_df = study.points.filter("id = '0'").selectExpr(
        "*", "1L AS upload_id", "local_ts AS received_at"
    )
    return lambda: store.merge(upload_df)


def redo_a_day(study: Study, folder: str):
    return lambda: DailyTable(study.source.spark, folder).rebuild(
        study, date(2025, 3, 14), date(2025, 3, 14)
    )


def extend_history(study: Study, folder: str):
    job = TripHistory(study.source.spark, folder)
    changes_df = study.table("trip_corrections")
    initial_df = study.table("trips").selectExpr(
        "*", "xxhash64(id) AS change_id", "'upsert' AS change_kind"
    )
    job.merge(
        initial_df.selectExpr("*", f"TIMESTAMP_NTZ '{at(0)}' AS edited_at").select(
            *changes_df.columns
        ),
        0,
    )
    return lambda: job.merge(changes_df, 1)


def second_batch_of(job_type):
    def prepare(study: Study, folder: str):
        job = job_type(
            study.source.spark,
            folder,
            *[study.timed_trips] * (job_type is PersonEmissions),
        )
        job.merge(study.table("gps_points").filter("file_name <> '0.csv'"), 0)
        return lambda: job.merge(
            study.table("gps_points").filter("file_name IN ('0.csv', '1.csv')"), 1
        )

    return pytest.param(prepare, id=job_type.__name__)


@pytest.mark.parametrize(
    "prepare",
    [
        *(correct_diary, refresh_profiles, merge_upload, redo_a_day, extend_history),
        *map(
            second_batch_of,
            (PointIngest, PersonEmissions, CellSpeeds, LoggerSessions, FeedHealth),
        ),
    ],
)
def test_rows_written_and_shuffled_do_not_scale_with_store_size(
    spark, configure, make_study, tmp_path, prepare
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    costs = []
    for num_people in (200, 2000):
        starts = [(str(n), "t", 0) for n in range(num_people)] + [
            ("0", "early", -10 * DAY)
        ]
        study = make_study(
            individuals=[make_person(str(n)) for n in range(num_people)],
            trips=[make_trip(id, key, start, start + 60) for id, key, start in starts],
            gps_points=[
                make_fix(id, start + s, int(id) / 50, s / 1e4)
                for id, _, start in starts
                for s in (0, 30, 60)
            ],
            trip_corrections=[
                {
                    **make_trip("0", "t", 0, 30),
                    "change_id": 1,
                    "edited_at": at(9),
                    "change_kind": "upsert",
                }
            ],
        )
        update = prepare(study, str(tmp_path / f"store-{num_people}"))
        with rows_moved(spark, tmp_path / f"log-{num_people}") as row_counts:
            update()
        costs.append(row_counts)

    small_store_cost, large_store_cost = costs
    assert 0 < large_store_cost["written"] == small_store_cost["written"]
    assert large_store_cost["shuffled"] <= 1.5 * small_store_cost["shuffled"]
