"""A data release must avoid unnecessary shuffles and writes of the track points."""

from kilotrace.trajectories.sharing import shareable_tracks
from tests.support import KM_PER_DEGREE, make_fix, make_person, rows_moved, make_trip

NUM_POINTS = 3000


def test_points_are_shuffled_three_times_without_intermediate_writes(
    spark, configure, make_study, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    study = make_study(
        individuals=[make_person("p")],
        trips=[make_trip("p", "t", 0, NUM_POINTS)],
        gps_points=[
            make_fix("p", second, 0.03 * second / KM_PER_DEGREE, 0.0)
            for second in range(NUM_POINTS)
        ],
    )

    with rows_moved(spark, tmp_path / "log") as metrics:
        released_rows = shareable_tracks(
            study.track_points, study.diary, "made up for the test"
        ).collect()

    assert sorted((row.point_no, row.elapsed_s) for row in released_rows) == [
        (n + 1, n) for n in range(NUM_POINTS - 14)
    ]
    assert metrics["shuffled"] + metrics["written"] < 3.1 * NUM_POINTS
