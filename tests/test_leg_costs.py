"""Leg detection works on time buckets, so individual segments do not need to be shuffled."""

import pytest

from kilotrace.trajectories.legs import trip_leg_emissions
from tests.support import KM_PER_DEGREE, make_fix, make_person, rows_moved, make_trip

NUM_POINTS = 3000


def test_segments_are_aggregated_before_diary_join(
    spark, configure, make_study, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    study = make_study(
        individuals=[make_person("p")],
        trips=[make_trip("p", "t", 0, NUM_POINTS, "TAXI", "WALKING", "TAXI")],
        gps_points=[
            make_fix("p", second, 0.01 * second / KM_PER_DEGREE, 0.0)
            for second in range(NUM_POINTS)
        ],
    )

    with rows_moved(spark, tmp_path / "log") as metrics:
        legs = trip_leg_emissions(study.segments, study.timed_trips).collect()

    assert sum(leg.distance_km for leg in legs) == pytest.approx(
        0.01 * (NUM_POINTS - 1)
    )
    assert metrics["shuffled"] < 1.1 * NUM_POINTS
