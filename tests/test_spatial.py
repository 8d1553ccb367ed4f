import math
import random
from collections import Counter, defaultdict

import pytest

from kilotrace import Study
from kilotrace.spatial import basins, corridors, flows, grids
from tests.support import (
    KM_PER_DEGREE,
    make_fix,
    make_person,
    collect_rows,
    get_duckdb_rows,
    make_trip,
)


def make_journey_tables(
    journeys: list[tuple[str, list[tuple[float, float]]]], step_s: int = 60
) -> dict[str, list[dict]]:
    """Build raw tables with one person per journey, each given as a mode and a list of (north, east) positions in km."""
    return {
        "individuals": [make_person(f"p{n}") for n in range(len(journeys))],
        "trips": [
            make_trip(f"p{n}", "t", 0, 7200, mode)
            for n, (mode, _) in enumerate(journeys)
        ],
        "gps_points": [
            make_fix(
                f"p{n}", step_s * step, north / KM_PER_DEGREE, east / KM_PER_DEGREE
            )
            for n, (_, path) in enumerate(journeys)
            for step, (north, east) in enumerate(path)
        ],
    }


def get_trip_cell_pairs(
    data_dir: str, cells_per_degree: int
) -> list[tuple[tuple, tuple]]:
    def get_cell(row, endpoint):
        return tuple(
            math.floor(row[f"{endpoint}_{axis}"] * cells_per_degree)
            for axis in ("lat", "lon")
        )

    return [
        (get_cell(row, "first"), get_cell(row, "last"))
        for row in get_duckdb_rows("trip_tracks", data_dir)
    ]


def test_cell_visitors_is_exact_at_low_cardinality(spark, awkward_dir):
    visits = defaultdict(list)
    for row in get_duckdb_rows("valid_points", awkward_dir):
        for period in ("all", f"{row['local_ts']:%Y-%m}"):
            visits[
                math.floor(row["lat"] * 100), math.floor(row["lon"] * 100), period
            ].append(row["id"])

    actual = grids.cell_visitors(Study.from_tables(spark, awkward_dir).points).collect()

    assert sorted(actual) == sorted(
        (*key, len(ids), len(set(ids))) for key, ids in visits.items()
    )


def test_cell_visitors_deduplicates_across_months_at_high_cardinality(spark):
    timestamp_expr = (
        "make_timestamp_ntz(2025, id div 30000 + 1, 1, 0, 0, 0) AS local_ts"
    )
    points = spark.range(90_000).selectExpr(
        "string(id % 60000) AS id", timestamp_expr, "1D AS lat", "1D AS lon"
    )
    visitor_counts = {
        row.period: row.people for row in grids.cell_visitors(points).collect()
    }
    assert visitor_counts == pytest.approx(
        {"2025-01": 30000, "2025-02": 30000, "2025-03": 30000, "all": 60000}, rel=0.05
    )


def test_cell_flow_rank_matches_reference_pagerank(spark, awkward_dir):
    edges = [
        (origin, dest)
        for origin, dest in get_trip_cell_pairs(awkward_dir, 100)
        if origin != dest
    ]
    departures, arrivals = (Counter(cells) for cells in zip(*edges))
    scores = dict.fromkeys(departures | arrivals, 1 / len(departures | arrivals))
    for _ in range(20):
        dangling_mass = sum(
            score for cell, score in scores.items() if not departures[cell]
        )
        previous_scores, scores = scores, dict.fromkeys(
            scores, (0.15 + 0.85 * dangling_mass) / len(scores)
        )
        for origin, dest in edges:
            scores[dest] += 0.85 * previous_scores[origin] / departures[origin]

    actual = flows.cell_flow_rank(
        Study.from_tables(spark, awkward_dir).tracks
    ).collect()

    assert sorted(actual) == [
        (
            *cell,
            departures[cell],
            arrivals[cell],
            pytest.approx(scores[cell], rel=1e-10),
        )
        for cell in sorted(scores)
    ]


def test_basins_separate_towns_with_little_traffic_between_them(make_study):
    def sample_position(town):
        return rng.uniform(0, 4.4), 40.1 * town + rng.uniform(0, 2.1)

    rng = random.Random(1)
    od_pairs = (
        [(town, town) for town in range(3) for _ in range(40)]
        + [(0, 1), (1, 2), (2, 0)] * 2
        + [(0, 4)]
    )
    study = make_study(
        **make_journey_tables(
            [
                ("TAXI", [sample_position(origin), sample_position(dest)])
                for origin, dest in od_pairs
            ]
        )
    )

    cells = basins.mobility_basins(study.tracks, min_containment=0.75)

    actual = (
        cells.filter("trip_ends > 0")
        .select("cell_x", "basin_x", "basin_cells", "outlier")
        .distinct()
        .collect()
    )
    assert sorted(actual) == [
        (0, 0, 18, False),
        (18, 18, 18, False),
        (36, 36, 18, False),
        (72, 72, 13, True),
    ]


def test_basins_are_contiguous_and_meet_min_containment(spark, sample_dir):
    cells = collect_rows(
        basins.mobility_basins(Study.from_tables(spark, sample_dir).tracks)
    )

    basin_by_cell = {
        (row["cell_y"], row["cell_x"]): (row["basin_y"], row["basin_x"])
        for row in cells
    }
    trip_ends = Counter()
    internal_trip_ends = Counter()
    for origin, dest in get_trip_cell_pairs(sample_dir, 50):
        trip_ends.update([basin_by_cell[origin], basin_by_cell[dest]])
        internal_trip_ends[basin_by_cell[origin]] += 2 * (
            basin_by_cell[origin] == basin_by_cell[dest]
        )
    assert len(basin_by_cell) == len(cells)
    assert max(trip_ends.values()) < trip_ends.total() / 2
    for row in cells:
        basin_id = row["basin_y"], row["basin_x"]
        assert row["basin_trip_ends"] == trip_ends[basin_id]
        assert row["containment"] == internal_trip_ends[basin_id] / trip_ends[basin_id]
        assert row["outlier"] or (
            row["containment"] > 0.5 and trip_ends[basin_id] >= 50
        )
    assert (
        sum(row["trip_ends"] for row in cells if row["outlier"])
        < 0.05 * trip_ends.total()
    )

    visited = set(trip_ends)
    frontier = list(trip_ends)
    while frontier:
        y, x = cell = frontier.pop()
        for neighbor in {(y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)} - visited:
            if basin_by_cell.get(neighbor) == basin_by_cell[cell]:
                visited.add(neighbor)
                frontier.append(neighbor)
    assert visited == basin_by_cell.keys()


def test_corridors_separate_routes_and_merge_opposite_directions(make_study):
    def make_route(length_km, amplitude_km, north_km=0.0):
        line = [
            (
                north_km + amplitude_km * math.sin(math.pi * step / 20),
                length_km * step / 20,
            )
            for step in range(21)
        ]
        return [
            (north + rng.gauss(0, 0.03), east + rng.gauss(0, 0.03))
            for north, east in line
        ]

    rng = random.Random(2)
    journeys = [
        *(("TAXI", make_route(20, 4)[:: rng.choice([1, -1])]) for _ in range(6)),
        *(("TAXI", make_route(20, -4)) for _ in range(3)),
        *(("TAXI", make_route(6, 0, north_km=30)) for _ in range(4)),
        ("BUS", make_route(20, 4)),
        ("TAXI", make_route(20, 0, north_km=-30)),
    ]
    study = make_study(**make_journey_tables(journeys))

    actual = corridors.route_corridors(study.segments)

    ranks = {
        int(row.id[1:]): (row.corridor_rank, row.corridor_people)
        for row in actual.collect()
    }
    assert ranks == dict(enumerate([(1, 6)] * 6 + [(2, 3)] * 3 + [(3, 4)] * 4)) | {
        14: (None, None)
    }


def test_trips_on_same_road_share_corridor_despite_different_endpoints(make_study):
    same_road_journeys = [
        ("TAXI", [(3 * (-1) ** n, n), (0.5, n), (0.5, 20 + 2 * n), (n - 3, 22 + 2 * n)])
        for n in range(5)
    ]
    study = make_study(
        **make_journey_tables(
            [*same_road_journeys, ("TAXI", [(-3.0, 10.5), (0.0, 10.5), (3.0, 10.5)])],
            step_s=900,
        )
    )

    actual = corridors.route_corridors(study.segments).orderBy("id").collect()

    assert [row.corridor_rank for row in actual] == [1, 1, 1, 1, 1, None]
    assert (actual[0].to_lon - actual[0].from_lon) * KM_PER_DEGREE > 15
    total_co2_kg = study.trip_emissions.groupBy().sum("trip_co2_g").first()[0] / 1000
    assert actual[0].corridor_co2_kg + actual[5].co2_kg == pytest.approx(total_co2_kg)
