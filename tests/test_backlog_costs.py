"""Check that a large streaming micro-batch does not trigger a self-join."""

import pytest

from kilotrace.sources.scratch import scratch_scope
from kilotrace.streaming.points import PersonEmissions
from tests.support import KM_PER_DEGREE, make_fix, make_person, rows_moved, make_trip

NUM_POINTS = 2000


def test_merge_does_not_copy_batch_back_from_store(spark, make_study, tmp_path):
    study = make_study(
        individuals=[make_person(id) for id in "ab"],
        trips=[make_trip(id, "t", 0, NUM_POINTS) for id in "ab"],
        gps_points=[
            make_fix(id, second, 0.01 * second / KM_PER_DEGREE, 0.0)
            for id in "ab"
            for second in range(NUM_POINTS)
        ],
    )
    job = PersonEmissions(spark, str(tmp_path / "job"), study.timed_trips)

    for batch_id, (id, max_copies) in enumerate([("a", 1), ("b", 2)]):
        with rows_moved(spark, tmp_path / f"log-{id}") as metrics, scratch_scope():
            job.merge(
                study.table("gps_points").filter(f"file_name = '{id}.csv'"), batch_id
            )
        assert metrics["written"] < (max_copies + 0.1) * NUM_POINTS

    assert [row.total_distance_km_week for row in job.result().collect()] == [
        pytest.approx(0.01 * (NUM_POINTS - 1))
    ] * 2
