"""A small study that is dense with everything awkward. All of it, damage included, is made up for the tests."""

import random

from kilotrace.sources.tables import TRIP_COLUMNS
from tests.support import at, make_fix, make_person, make_trip

DAY = 86400
# 02:00 on 30 March 2025, the start of the daylight saving gap in the test session's time zone.
DST_GAP_START_S = 6 * DAY + 7200

MODES = [
    "WALKING",
    "PRIV_CAR_DRIVER",
    "TAXI",
    "BUS",
    "TRAMWAY",
    "SUBWAY",
    "PLANE",
    "ON_DEMAND",
    "bus",
    "OTHER",
    " ",
]
NUMERIC_STRINGS = [
    "1",
    "2",
    "0",
    "35",
    "64",
    "51.7",
    "-3.9",
    " 34\t",
    "5.",
    ".5",
    "+5.2e+01",
    "999",
]
INVALID_NUMERIC_STRINGS = [
    "4+",
    "1,5",
    "NaN",
    "Infinity",
    "1e999",
    "1d",
    "0x1p3",
    "\x015",
    "٣",
    "1 2",
    ".",
    "e5",
    "",
    "3e10",
    None,
]
INVALID_TIMESTAMPS = [
    "2025-02-30 10:00:00",
    "2025-03-24 24:00:00",
    "2025-03-24 10:00:60",
    "0000-01-01 00:00:00",
    None,
]
MALFORMED_TIMESTAMPS = [
    " 2025-03-24 10:00:00",
    "2025-03-24 10:00:00\n",
    "2025-03-24T10:00:00",
    "2025-03-24 8:00:00",
]
EDGE_CASE_TEXTS = [
    '"hi", twice',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    " padded ",
    "é😀",
    "",
    "#1",
    '"',
    None,
]
IDS = ["1_1", "1_10", "1_2", "_under", "a b", "50%+", "é😀", " 1_1", "x.csv", "a:b"]
SHORT_TRACK_IDS = [f"brief{n}" for n in range(50)]
# Chosen so that tracks cross the equator, the prime meridian and the antimeridian, or pass near a pole.
HOME_COORDINATES = [(0.0, 0.0), (46.9, 0.01), (-10.0, 179.999), (89.9985, 30.0)]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    trips, points = [], []
    for add_rows in (
        _add_random_walks,
        _add_shared_rides,
        _add_ties_and_duplicates,
        _add_edge_cases,
    ):
        add_rows(rng, trips, points)
    trips += [
        {**row, "main_mode": rng.choice(MODES)} for row in rng.sample(trips, 12)
    ] + rng.sample(trips, 10)
    trips += [{**row, rng.choice(TRIP_COLUMNS): None} for row in rng.sample(trips, 25)]
    points += [
        {**row, "received_at": at(9 * DAY + 0.5)} for row in rng.sample(points, 80)
    ]
    points += [
        {**row, "speed": "77", "valid": rng.choice(EDGE_CASE_TEXTS)}
        for row in rng.sample(points, 60)
    ]
    points += [_corrupt_row(rng, row) for row in rng.sample(points, 120)]
    rng.shuffle(points)
    return {
        "individuals": _generate_individuals(rng),
        "trips": trips,
        "gps_points": points,
        "gps_uploads": _generate_uploads(rng, points),
        "trip_corrections": _generate_corrections(rng, trips),
        "areas": _generate_areas(),
        "factor_sets": [
            {"scenario": "electric", "category": "Car", "g_per_km": 50.0},
            {"scenario": "electric", "category": "Zero emission", "g_per_km": 5.0},
            {"scenario": "ferries", "category": "Ferry", "g_per_km": 250.0},
        ],
    }


def _generate_individuals(rng: random.Random) -> list[dict]:
    person_ids = [
        *IDS,
        *IDS[:4],
        *SHORT_TRACK_IDS,
        *(f"rider{n}" for n in range(6)),
        "edge",
        "still",
        "idle",
        None,
    ]
    rows = [
        make_person(
            person_id,
            gps_record=rng.choice(["True", "TRUE", "true"]),
            age=rng.choice(NUMERIC_STRINGS * 3 + INVALID_NUMERIC_STRINGS),
            sex=rng.choice(["F", "M", "M", "f", None]),
            nb_car=rng.choice(["0", "1", "1.0", "2", "4+", None]),
            weight_indiv=rng.choice(NUMERIC_STRINGS),
            driving_licence=rng.choice(["Yes", "No", "yes", None]),
            navigo_sub=rng.choice(["Yes", "No", None]),
            home_area=rng.choice(["A", "B", "a", None]),
            remarks=EDGE_CASE_TEXTS[person_index % len(EDGE_CASE_TEXTS)],
        )
        for person_index, person_id in enumerate(person_ids)
    ]
    rows += [
        make_person(f"n{n}", age=text, weight_indiv=text)
        for n, text in enumerate(NUMERIC_STRINGS + INVALID_NUMERIC_STRINGS)
    ]
    rows += [
        make_person(f"out{n}", gps_record=flag, sex="X")
        for n, flag in enumerate(["False", " True", "1", None])
    ]
    return [*rows, rows[0], {}]


def _normalize_coordinates(lat: float, lon: float) -> tuple[float, float]:
    return round(min(lat, 90.0), 7), round((lon + 180) % 360 - 180, 7)


def _add_random_walks(
    rng: random.Random, trips: list[dict], points: list[dict]
) -> None:
    """Add irregularly sampled random walks, plus diary trips generated independently of the movement."""
    for person_index, person_id in enumerate([*IDS, "out0", "stranger"]):
        lat, lon = HOME_COORDINATES[person_index % len(HOME_COORDINATES)]
        time_s = track_start_s = rng.choice(
            [DAY - 9000, DST_GAP_START_S - 4000, 7 * DAY - 5000]
        )
        for _ in range(9):
            max_step, speed = rng.choice(
                [(0.0, 0.0), (0.0002, 1.0), (0.001, 5.0), (0.004, 40.0)]
            )
            for _ in range(rng.randint(5, 30)):
                time_s += rng.choice(
                    [0, 1, 20, 30, 45, 60, 60, 61, 120, 300, 301, 600, 601]
                )
                lat, lon = _normalize_coordinates(
                    lat + rng.uniform(-max_step, max_step),
                    lon + rng.uniform(-max_step, max_step),
                )
                delay_s = rng.choice([-1, 0, 90.5, DAY, DAY + 0.5])
                points.append(
                    make_fix(
                        person_id,
                        time_s,
                        lat,
                        lon,
                        speed,
                        received_at=at(time_s + delay_s),
                    )
                )
        trips.append(
            {
                "id": person_id,
                "id_trip_days": "NoTrip",
                "date_o": str(at(time_s).date()),
            }
        )
        start_s = track_start_s
        for trip_index in range(12):
            end_s = start_s + rng.choice([0, 600, 900, 1800, 3000, -600])
            legs = rng.choices([*MODES, None], k=rng.randint(1, 5))
            extra_fields = {
                "purpose_d": rng.choice(["HOME", "HOME", "WORK", "home", None]),
                "area_o": rng.choice(["A", "A", "B", "B", "C", "OUTSIDE", None]),
                "area_d": rng.choice(["A", "A", "A", "B", "C", "b", None]),
                "duration": rng.choice(NUMERIC_STRINGS + INVALID_NUMERIC_STRINGS),
                "weight_day": rng.choice(NUMERIC_STRINGS + INVALID_NUMERIC_STRINGS[:3]),
            }
            trips.append(
                make_trip(
                    person_id,
                    f"t{trip_index}",
                    start_s,
                    end_s,
                    rng.choice(MODES),
                    *legs,
                    **extra_fields,
                )
            )
            start_s = max(start_s, end_s) + rng.choice([0, 0, -300, 240, 600, 4000])


def _add_shared_rides(
    rng: random.Random, trips: list[dict], points: list[dict]
) -> None:
    """Add groups of tracks close to the shared-ride detection thresholds."""
    for ride_index, (lat, lon) in enumerate(HOME_COORDINATES * 2):
        for rider in range(6):
            person_id = f"rider{rider}"
            start_s = 2 * DAY + ride_index * 7200 + rng.choice([0, 0, 100, 300, 301])
            mode = rng.choice(["TAXI", "TAXI", "TAXI", "BUS"])
            trips.append(
                make_trip(person_id, f"r{ride_index}", start_s, start_s + 1200, mode)
            )
            if rider == 0:
                trips.append(
                    make_trip(
                        person_id, f"again{ride_index}", start_s, start_s + 1200, mode
                    )
                )
            for step in range(7):
                lon_offset = rng.choice([0.0, 0.0, 0.0009, 0.0021])
                position = _normalize_coordinates(
                    lat - step * 0.0035 - ride_index * 0.001, lon + lon_offset
                )
                points.append(
                    make_fix(person_id, start_s + step * 200, *position, 30.0)
                )


def _add_ties_and_duplicates(
    rng: random.Random, trips: list[dict], points: list[dict]
) -> None:
    """Add short tracks sampled from a few timestamps, positions and keys to produce many ties and duplicates."""
    times_s = [
        DAY - 900 + offset
        for offset in (0, 1, 60, 61, 300, 301, 600, 899, 900, 901, 1200, 1800)
    ]
    for person_id in SHORT_TRACK_IDS:
        positions = [
            (0.25 + rng.choice([0, 1, 5]) / 1024, 0.125 + rng.choice([0, 7]) / 1024)
            for _ in range(3)
        ]
        for _ in range(rng.randint(0, 5)):
            trips.append(
                make_trip(
                    person_id,
                    rng.choice(["a", "b", None]),
                    *sorted(rng.choices(times_s, k=2)),
                    rng.choice(MODES),
                )
            )
        for _ in range(rng.choice([1, 2, 6, 20])):
            points += [
                make_fix(
                    person_id,
                    rng.choice(times_s),
                    *rng.choice(positions),
                    rng.choice([0.0, 2.0]),
                )
            ] * rng.randint(1, 2)


def _add_edge_cases(rng: random.Random, trips: list[dict], points: list[dict]) -> None:
    trips += [
        make_trip("edge", "endless", 0, 0, date_o="0001-01-01", date_d="9999-12-31"),
        make_trip("edge", "long", 0, 400 * DAY, "TRAIN"),
        make_trip("edge", None, 100, 400, "BUS"),
        make_trip("edge", "padded", 0, 1000, time_o=" 00:00:00  "),
        make_trip("edge", "tab", 0, 1000, time_o="00:00:00\t"),
        make_trip("edge", "short", 0, 1000, time_d="08:00"),
        make_trip("edge", "blank", 0, 1000, time_d=" "),
        make_trip("edge", "none", 0, 1000, id_trip_days="NoTrip"),
        make_trip("edge", "untraced", 0, 1000, id_trip_days="NoTraces"),
        make_trip("still", "parked", 0, 4000),
        make_trip("still", "one fix twice", 9000, 9060),
        make_trip("idle", "unlogged", 0, 30),
        {},
    ]
    extreme_coords = [
        (90.0, 0.0),
        (-90.0, 180.0),
        (12.0, -180.0),
        (-0.0, -0.0),
        (0.0, 0.0),
    ]
    boundary_coords = [
        (y / 8, x / 8)
        for y, x in [(2, 0), (4, 4), (2, 2), (3, 2), (1, 2), (2, 1), (4, -2), (4, 2)]
    ]
    points += [
        make_fix("edge", 100 * step, lat, lon)
        for step, (lat, lon) in enumerate(extreme_coords + boundary_coords)
    ]
    points += [
        make_fix("edge", days * DAY, 1.0, days / 1e5)
        for days in (-30000, -9000, 43, 85, 399, 401)
    ]
    points += [
        make_fix("still", time_s, 46.123456, 0.1, 0.0)
        for time_s in [*range(0, 3000, 450), 9030, 9030]
    ]


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    corruptions = {
        "file_name": [
            ".csv",
            "1_1.CSV",
            "1_1.csv.bak",
            "1_1.csv\n",
            ".hidden.csv",
            "sub/1_1.csv",
        ],
        "local_datetime": INVALID_TIMESTAMPS + MALFORMED_TIMESTAMPS,
        "latitude": [*INVALID_NUMERIC_STRINGS, "90.0001", f" {row['latitude']} "],
        "longitude": [*INVALID_NUMERIC_STRINGS, "-180.5"],
        "speed": [*INVALID_NUMERIC_STRINGS, "-1", "-0", "1.5e1"],
    }
    return {
        **row,
        **{
            column: rng.choice(corruptions[column])
            for column in rng.sample(sorted(corruptions), rng.randint(1, 2))
        },
    }


def _generate_uploads(rng: random.Random, points: list[dict]) -> list[dict]:
    header_to_column = {
        "LOCAL DATETIME": "local_datetime",
        "LATITUDE": "latitude",
        "LONGITUDE": "longitude",
    }
    files = [
        ("1_1.csv", text)
        for text in (None, "", "\n", "LOCAL DATETIME,LATITUDE,LONGITUDE,SPEED,VALID")
    ]
    for person_id in [*IDS[:4], *IDS[:4], "stranger", "idle"]:
        header = [
            *header_to_column,
            "SPEED",
            *rng.choice([["VALID"], [], ["VALID", "SATELLITES"], ["SPEED", "VALID"]]),
        ]
        rng.shuffle(header)
        base_rows = [row for row in points if row["file_name"] == f"{person_id}.csv"][
            :30
        ] or [make_fix(person_id, 5, 1.0, 1.0)]
        rows = base_rows + [{**row, "latitude": "1.5"} for row in base_rows[:5]]
        lines = [
            ",".join(
                (
                    (row[header_to_column[name]] or "")
                    if name in header_to_column
                    else rng.choice(["3", "4.5", ""])
                )
                for name in header
            )
            for row in rows
        ]
        lines += ["", ",".join(header), lines[0] + ",5", lines[0][:21]]
        rng.shuffle(lines)
        text = rng.choice(["", "\ufeff"]) + rng.choice(["\n", "\r\n"]).join(
            [",".join(header), *lines]
        )
        files.append((f"{person_id}.csv", text + rng.choice(["", "\n"])))
    files += [
        ("1_1.tmp", files[4][1]),
        ("1_1.csv", files[4][1].replace("LATITUDE", "latitude")),
    ]
    return [
        {
            "upload_id": upload_id,
            "file_name": name,
            "received_at": at(rng.randint(10, 12) * DAY),
            "csv_text": text,
        }
        for upload_id, (name, text) in enumerate(files)
    ]


def _generate_corrections(rng: random.Random, trips: list[dict]) -> list[dict]:
    target_trips = rng.sample(
        [row for row in trips if row.get("id") and row.get("tripkey")], 15
    )
    target_trips += [make_trip("idle", "new", 0, 60), make_trip("nobody", "new", 0, 60)]
    changes = [
        {
            **rng.choice(target_trips),
            "change_id": change_id,
            "edited_at": at(10 * DAY + rng.choice([0, 0.25, 60, 7200])),
            "change_kind": rng.choice(
                ["upsert", "upsert", "upsert", "delete", "UPSERT"]
            ),
            "main_mode": rng.choice([*MODES, None]),
        }
        for change_id in rng.sample(range(1000), 50)
    ]
    return changes + rng.sample(changes, 8)


def _generate_areas() -> list[dict]:
    rings = {
        "A": [(0.0, 0.0), (0.0, 0.5), (0.5, 0.5), (0.25, 0.25), (0.5, 0.0)],
        "B": [(-0.5, -0.5), (0.5, -0.5), (0.5, 0.125), (-0.5, 0.125)],
        "C": [
            (46.88, -0.01),
            (46.93, 0.005),
            (46.9, 0.012),
            (46.92, 0.04),
            (46.87, 0.02),
        ],
        "0 line": [(0.0, 0.0), (1.0, 1.0)],
        "0 hole": [(-1.0, -1.0), (-1.0, 2.0), (2.0, None), (2.0, -1.0)],
    }
    return [
        {
            "area_code": code,
            "area_name": "Somewhere",
            "district": "North" if code == "A" else "South",
            "centre_lat": ring[0][0],
            "centre_lon": ring[0][1],
            "boundary": [{"lat": lat, "lon": lon} for lat, lon in ring],
        }
        for code, ring in rings.items()
    ]
