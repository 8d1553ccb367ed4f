import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from hashlib import sha256
from itertools import pairwise
from statistics import fmean

import pytest

from kilotrace import Study
from kilotrace.trajectories import legs, shapes, sharing, speeds, stays
from tests.support import (
    KM_PER_DEGREE,
    assert_same_rows,
    at,
    crowded_everywhere,
    make_fix,
    haversine,
    make_person,
    collect_rows,
    get_duckdb_rows,
    make_trip,
)


def detect_stays_sequentially(fixes: list[dict]) -> list[dict]:
    def extends_run(run, person_id, ts, lat, lon):
        within_max_gap = (ts - run[-1][1]).total_seconds() <= 6 * 3600
        return (
            run[0][0] == person_id
            and within_max_gap
            and haversine(*run[0][2:], lat, lon) <= 0.2
        )

    runs = []
    for point in sorted(
        {(row["id"], row["local_ts"], row["lat"], row["lon"]) for row in fixes}
    ):
        if not (runs and extends_run(runs[-1], *point)):
            runs.append([])
        runs[-1].append(point)
    columns = ("id", "arrival_ts", "departure_ts", "point_count", "lat", "lon")
    return [
        dict(
            zip(
                columns,
                (
                    ids[0],
                    timestamps[0],
                    timestamps[-1],
                    len(ids),
                    fmean(lats),
                    fmean(lons),
                ),
            )
        )
        for ids, timestamps, lats, lons in (zip(*run) for run in runs)
        if (timestamps[-1] - timestamps[0]).total_seconds() >= 1200
    ]


@pytest.mark.parametrize("block_fixes", [20, stays.BLOCK_FIXES])
def test_stay_points_match_sequential_scan(spark, awkward_dir, block_fixes):
    fixes = Study.from_tables(spark, awkward_dir).fixes
    assert_same_rows(
        stays.stay_points(fixes, block_fixes=block_fixes),
        detect_stays_sequentially(collect_rows(fixes)),
    )


def test_stay_points_handle_slice_boundaries_within_one_second(spark, awkward_dir):
    with crowded_everywhere():
        fixes = Study.from_tables(spark, awkward_dir).fixes
    assert_same_rows(
        stays.stay_points(fixes, block_fixes=15),
        detect_stays_sequentially(collect_rows(fixes)),
    )


def test_stay_points_handle_multi_block_stays_drift_and_gaps(make_study):
    stationary_fixes = [
        make_fix("parked", 1000 * step, 10.0, 10.0) for step in range(1500)
    ]
    drifting_fixes = [
        make_fix("creeping", 450 * step, 0.0, step * 0.03 / KM_PER_DEGREE)
        for step in range(50)
    ]
    sparse_fixes = [
        make_fix("pausing", second, 5.0, 5.0)
        for second in (0, 6 * 3600, 12 * 3600 + 1, 13 * 3600)
    ]
    fixes = make_study(
        gps_points=stationary_fixes + drifting_fixes + sparse_fixes
    ).fixes

    assert_same_rows(
        stays.stay_points(fixes, block_fixes=10),
        detect_stays_sequentially(collect_rows(fixes)),
    )


def test_fast_moving_fixes_are_filtered_before_sequential_scan(make_study):
    fixes = make_study(
        gps_points=make_track_from_speeds("p", (60, 100), (0, 30), (60, 100))
    ).fixes

    candidates = stays._find_candidate_stretches(
        stays._split_into_blocks(fixes, stays.BLOCK_FIXES), 0.2, 6 * 3600, 1200
    )

    assert candidates.count() == 31 + 2


def test_shareable_tracks_exclude_points_near_any_trip_endpoint_of_same_person(
    spark, awkward_dir
):
    tracks = defaultdict(list)
    endpoints = defaultdict(list)
    expected = []
    for row in sorted(
        get_duckdb_rows("track_points", awkward_dir), key=lambda row: row["point_no"]
    ):
        tracks[row["id"], row["tripkey"]].append(
            (row["local_ts"], row["lat"], row["lon"])
        )
    for (person_id, _), track in tracks.items():
        endpoints[person_id] += [track[0][1:], track[-1][1:]]
    modes = {
        (row["id"], row["tripkey"]): row["main_mode_std"]
        for row in get_duckdb_rows("trip_facts", awkward_dir)
    }
    for (person_id, tripkey), track in tracks.items():
        shareable = [
            point
            for point in track
            if all(
                haversine(*point[1:], *endpoint) > 0.2
                for endpoint in endpoints[person_id]
            )
        ]
        pseudonym = sha256(
            b"made up"
            + sha256(f"made up{len(person_id)}:{person_id}{tripkey}".encode())
            .hexdigest()
            .encode()
        ).hexdigest()
        for point_no, (ts, lat, lon) in enumerate(shareable, start=1):
            start_hour = shareable[0][0].replace(minute=0, second=0)
            elapsed_s = (ts - shareable[0][0]).total_seconds()
            expected.append(
                (
                    pseudonym,
                    point_no,
                    start_hour,
                    elapsed_s,
                    lat,
                    lon,
                    modes[person_id, tripkey],
                )
            )
    study = Study.from_tables(spark, awkward_dir)

    assert sorted(
        sharing.shareable_tracks(study.track_points, study.diary, "made up").collect()
    ) == sorted(expected)


@pytest.mark.parametrize("block_points", [1, 7])
def test_smoothing_is_independent_of_block_boundaries(spark, awkward_dir, block_points):
    smoothed = shapes.smooth_tracks(
        Study.from_tables(spark, awkward_dir).track_points, block_points
    )
    assert_same_rows(smoothed, get_duckdb_rows("smoothed_tracks", awkward_dir))


def distance_to_segment(point: complex, start: complex, end: complex) -> float:
    projection_ratio = (
        min(1.0, max(0.0, ((point - start) / (end - start)).real))
        if end != start
        else 0.0
    )
    return abs(point - start - projection_ratio * (end - start))


def douglas_peucker_size(line: list[complex]) -> int:
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line]
    if max(distances) <= 25:
        return min(2, len(line))
    split_index = distances.index(max(distances))
    return (
        douglas_peucker_size(line[: split_index + 1])
        + douglas_peucker_size(line[split_index:])
        - 1
    )


@pytest.mark.parametrize(
    ("data", "block_points"),
    [("awkward_dir", shapes.BLOCK_POINTS), ("sample_dir", 600)],
)
def test_simplified_tracks_are_within_tolerance_and_near_douglas_peucker_size(
    spark, request, data, block_points
):
    data_dir = request.getfixturevalue(data)
    tracks = defaultdict(list)
    retained_indices = defaultdict(list)
    for row in sorted(
        get_duckdb_rows("track_points", data_dir), key=lambda row: row["point_no"]
    ):
        tracks[row["id"], row["tripkey"]].append(row)

    for row in collect_rows(
        shapes.simplify_tracks(
            Study.from_tables(spark, data_dir).track_points, 25, block_points
        )
    ):
        assert (
            row.items()
            <= tracks[row["id"], row["tripkey"]][row["point_no"] - 1].items()
        )
        retained_indices[row["id"], row["tripkey"]].append(row["point_no"] - 1)

    reference_size = 0
    for key, track in tracks.items():
        line = [
            111195
            * complex(row["lon"] * math.cos(math.radians(track[0]["lat"])), row["lat"])
            for row in track
        ]
        assert {0, len(line) - 1} <= set(retained_indices[key])
        for start, end in pairwise(sorted(retained_indices[key])):
            assert all(
                distance_to_segment(point, line[start], line[end]) <= 25
                for point in line[start:end]
            )
        reference_size += douglas_peucker_size(line)
    assert sum(map(len, retained_indices.values())) <= 1.01 * reference_size


def make_track_from_speeds(
    person_id: str, *speed_profile: tuple[float, int]
) -> list[dict]:
    """Generate one GPS fix per minute from consecutive (speed in km/h, duration in minutes) pairs."""
    rng = random.Random(1)
    distance_km = 0.0
    points = [make_fix(person_id, 0, 0.0, 0.0)]
    for speed_kmh in (
        speed for speed, minutes in speed_profile for _ in range(minutes)
    ):
        distance_km += speed_kmh / 60 * rng.uniform(0.9, 1.1)
        points.append(
            make_fix(person_id, 60 * len(points), 0.0, distance_km / KM_PER_DEGREE)
        )
    return points


def test_legs_are_independent_of_declared_end_time_and_block_boundaries(make_study):
    end_times_s = {
        "right": 1800,
        "a day late": 1800 + 86400,
        "a year late": 1800 + 365 * 86400,
    }
    study = make_study(
        individuals=[
            make_person(person_id) for person_id in ("walker", "rider", *end_times_s)
        ],
        trips=[
            make_trip("walker", "t", 0, 1800, "WALKING"),
            make_trip("rider", "t", 0, 1800, "TRAIN"),
            *(
                make_trip(
                    person_id, "t", 0, end_s, "TRAIN", "WALKING", "TRAIN", "WALKING"
                )
                for person_id, end_s in end_times_s.items()
            ),
        ],
        gps_points=[
            *make_track_from_speeds("walker", (5, 30)),
            *make_track_from_speeds("rider", (80, 30)),
            *(
                point
                for person_id in end_times_s
                for point in make_track_from_speeds(
                    person_id, (5, 12), (80, 5), (5, 13)
                )
            ),
        ],
    )

    actual = legs.trip_leg_emissions(study.segments, study.timed_trips, block_steps=7)

    expected = [
        (person_id, leg_no, at(60 * minute))
        for person_id in end_times_s
        for leg_no, minute in [(1, 12), (2, 17), (3, 30)]
    ]
    assert sorted(actual.select("id", "leg_no", "end_ts").collect()) == sorted(expected)


def test_legs_are_split_at_speed_changes(make_study):
    walk_kmh = 5
    bus_kmh = 20
    train_kmh = 80
    idle_kmh = 0.5
    study = make_study(
        individuals=[make_person(person_id) for person_id in "abcmn"],
        trips=[
            *(
                make_trip(person_id, "t", 0, 1800, mode)
                for person_id, mode in zip("abc", ["WALKING", "BUS", "TRAIN"])
            ),
            make_trip(
                "m", "t", 0, 1800, "TRAIN", "WALKING", "BUS", None, "TRAIN", "WALKING"
            ),
            make_trip("n", "t", 0, 1800, "TRAIN", "WALKING", "TRAIN", "WALKING"),
        ],
        gps_points=[
            *(
                point
                for person_id, speed in zip("abc", [walk_kmh, bus_kmh, train_kmh])
                for point in make_track_from_speeds(person_id, (speed, 30))
            ),
            *make_track_from_speeds(
                "m",
                (walk_kmh, 4),
                (bus_kmh, 4),
                (idle_kmh, 1),
                (bus_kmh, 4),
                (train_kmh, 12),
                (walk_kmh, 5),
            ),
            *make_track_from_speeds("n", (train_kmh, 25), (walk_kmh, 5)),
        ],
    )

    actual = legs.trip_leg_emissions(study.segments, study.timed_trips)

    assert sorted(
        actual.selectExpr(
            "id", "leg_no", "mode", "end_ts", "rint(co2_g / distance_km)"
        ).collect()
    ) == [
        ("m", 1, "WALKING", at(4 * 60), 0),
        ("m", 2, "BUS", at(13 * 60), 127),
        ("m", 3, "TRAIN", at(25 * 60), 61),
        ("m", 4, "WALKING", at(30 * 60), 0),
        ("n", 2, "TRAIN", at(25 * 60), 61),
        ("n", 3, "WALKING", at(30 * 60), 0),
    ]


def test_legs_sum_to_trip_totals(spark, awkward_dir):
    study = Study.from_tables(spark, awkward_dir)
    leg_emissions = legs.trip_leg_emissions(study.segments, study.timed_trips)

    columns = ("id", "tripkey", "distance_km", "co2_g")
    totals = (
        leg_emissions.groupBy("id", "tripkey")
        .sum("distance_km", "main_mode_co2_g")
        .toDF(*columns)
    )
    facts = get_duckdb_rows("trip_facts", awkward_dir)
    multimodal_trips = [
        row for row in facts if row["trip_complexity"] == "Multi" and row["distance_km"]
    ]
    assert_same_rows(
        totals, [{name: row[name] for name in columns} for row in multimodal_trips]
    )


def test_speed_quantiles_are_within_rank_error(spark, sample_dir):
    speeds_by_group = defaultdict(list)
    for row in get_duckdb_rows("matched_points", sample_dir):
        if row["tripkey"] is not None and row["speed"] > 0:
            speeds_by_group[row["main_mode_std"], row["local_ts"].hour].append(
                row["speed"]
            )

    for row in collect_rows(
        speeds.speed_quantiles(Study.from_tables(spark, sample_dir).matched_points)
    ):
        values = sorted(speeds_by_group.pop((row["main_mode_std"], row["hour_of_day"])))
        assert row["point_count"] == len(values)
        for percentile in speeds.PERCENTILES:
            estimate = row[f"speed_p{percentile}"]
            rank = len(values) * percentile / 100
            tolerance = len(values) / 500 + 1
            assert estimate in values
            assert (
                bisect_left(values, estimate) - tolerance
                <= rank
                <= bisect_right(values, estimate) + tolerance
            )
    assert not speeds_by_group
