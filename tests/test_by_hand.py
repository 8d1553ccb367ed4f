"""Check queries against hand-calculated results, independently of the Spark/SQL parity tests.

All movement is along the equator in steps of 0.01 degrees. Ann and Bob share a taxi for two steps at 08:00
on Monday. Ann continues by train for three steps, departing in the same second that the taxi arrives.
Bob's four-step bus trip spans midnight, and he makes an undeclared trip on Wednesday. Cy never moves.
The taxi trip ends on the boundary between areas X and Y, and the train trip ends outside both.
"""

from datetime import date

import pytest

from kilotrace.quality.queries import implausible_mode_trips
from kilotrace.spatial.queries import destination_hotspots
from tests.awkward_study import DAY
from tests.support import (
    KM_PER_DEGREE,
    assert_same_rows,
    at,
    make_fix,
    make_person,
    run_queries_concurrently,
    make_trip,
    write_tables,
)

STEP_KM = KM_PER_DEGREE / 100
EIGHT_AM_S = 8 * 3600
TAXI_G = 2 * STEP_KM * 194
TRAIN_G = 3 * STEP_KM * 61
BUS_G = 4 * STEP_KM * 127
ANN_KG = (TAXI_G + TRAIN_G) / 1000
BOB_KG = (TAXI_G + BUS_G) / 1000
TOTAL_KG = ANN_KG + BOB_KG
GINI = (ANN_KG + 3 * BOB_KG) / (4 * TOTAL_KG)


def steps(person_id: str, *seconds_and_steps: tuple[int, int]) -> list[dict]:
    return [
        make_fix(person_id, second, 0.0, step / 100 + 0.0025)
        for second, step in seconds_and_steps
    ]


def make_no_trip_row(person_id: str, day: int) -> dict:
    return {
        "id": person_id,
        "id_trip_days": "NoTrip",
        "date_o": str(at(day * DAY).date()),
    }


def area(code: str, district: str, west: float, east: float) -> dict:
    corners = [(-1.0, west), (-1.0, east), (1.0, east), (1.0, west)]
    return {
        "area_code": code,
        "district": district,
        "boundary": [{"lat": lat, "lon": lon} for lat, lon in corners],
    }


AREA_BOUNDARY_LON = 2 / 100 + 0.0025
TABLES = {
    "areas": [
        area("X", "West", 0.0, AREA_BOUNDARY_LON),
        area("Y", "East", AREA_BOUNDARY_LON, 0.045),
    ],
    "individuals": [
        make_person("ann", home_area="X"),
        make_person(
            "bob",
            sex="f",
            nb_car=None,
            gps_record="TRUE",
            home_area="X",
            weight_indiv="300",
        ),
        *[make_person("cy", sex=None)] * 2,
        make_person("dee", gps_record=" True"),
    ],
    "trips": [
        make_trip(
            "ann",
            "a1",
            EIGHT_AM_S,
            EIGHT_AM_S + 600,
            "TAXI",
            area_o="X",
            area_d="Y",
            purpose_d="WORK",
        ),
        make_trip(
            "ann",
            "a2",
            EIGHT_AM_S + 600,
            EIGHT_AM_S + 1800,
            "TRAIN",
            "WALKING",
            None,
            "TRAIN",
            purpose_d="HOME",
        ),
        make_trip(
            "bob",
            "b1",
            EIGHT_AM_S,
            EIGHT_AM_S + 600,
            "TAXI",
            area_o="X",
            area_d="Y",
            purpose_d="WORK",
            weight_day="0",
        ),
        make_trip(
            "bob",
            "b2",
            DAY - 300,
            DAY + 300,
            "BUS",
            "BUS",
            "TRAMWAY",
            purpose_d="WORK",
            weight_day="30",
        ),
        make_trip("cy", "c1", 0, 60, "bus"),
        make_trip("cy", "c2", 0, 60, None),
        make_trip("cy", "c3", 0, 60, time_d=None),
        make_trip("dee", "a1", 0, 60),
        *(
            make_no_trip_row(person_id, day)
            for person_id, day in [("bob", 2), ("cy", 2), ("cy", 3)]
        ),
    ],
    "gps_points": [
        *steps(
            "ann",
            (EIGHT_AM_S - 301, 0),
            (EIGHT_AM_S - 300, 0),
            (EIGHT_AM_S, 0),
            (EIGHT_AM_S + 300, 1),
            (EIGHT_AM_S + 600, 2),
        ),
        *steps(
            "ann", (EIGHT_AM_S + 610, 3), (EIGHT_AM_S + 670, 4), (EIGHT_AM_S + 1800, 5)
        ),
        *steps(
            "bob",
            (EIGHT_AM_S + 300, 0),
            (EIGHT_AM_S + 600, 2),
            (DAY - 300, 0),
            (DAY - 1, 1),
            (DAY + 300, 4),
        ),
        *steps("bob", *((2 * DAY + 300 * step, step) for step in range(5))),
        *steps("cy", (2 * DAY, 0), (2 * DAY, 0)),
    ],
    "factor_sets": [{"scenario": "electric", "category": "Car", "g_per_km": 0.0}],
}

# Query name -> (columns to compare, all expected rows).
EXPECTED = {
    "cohort_retention": (
        "original_rows kept_rows cohort_ids removed_pct",
        [(5, 4, 3, 20.0)],
    ),
    "trip_cleaning_funnel": (
        "step_no rows_left",
        [(0, 11), (1, 8), (2, 7), (3, 6), (4, 5)],
    ),
    "classified_trips": (
        "tripkey main_mode_std trip_complexity",
        [
            ("a1", "Car", "Single"),
            ("a2", "Train", "Multi"),
            ("b1", "Car", "Single"),
            ("b2", "Coach", "Single"),
            ("c1", None, "Single"),
        ],
    ),
    "top_modes": (
        "place main_mode trip_count",
        [(1, "TAXI", 2), (2, "BUS", 1), (3, "TRAIN", 1), (4, "bus", 1)],
    ),
    "mode_transfers": (
        "from_mode to_mode share_pct",
        [("WALKING", "TRAIN", 100.0), ("BUS", "TRAMWAY", 100.0)],
    ),
    "weighted_modal_split": (
        "purpose_d main_mode_std share_pct",
        [
            ("WORK", "Car", 25.0),
            ("WORK", "Coach", 75.0),
            ("HOME", "Train", 100.0),
            (None, None, 100.0),
        ],
    ),
    "repeated_key_audit": (
        "key_value row_count distinct_rows people",
        [("cy", 2, 1, 1), ("a1", 2, 2, 2)],
    ),
    "match_coverage": ("total_rows assigned_rows", [(21, 12)]),
    "trip_emissions": (
        "tripkey trip_co2_g",
        [("a1", TAXI_G), ("a2", TRAIN_G), ("b1", TAXI_G), ("b2", BUS_G)],
    ),
    "population_emissions": (
        "person_count avg_co2_kg_week total_co2_kg_population_week",
        [(4, TOTAL_KG / 4, TOTAL_KG)],
    ),
    "emissions_by_car_ownership": (
        "nb_car person_count avg_co2_kg_week",
        [(0, 1, BOB_KG), (1, 3, ANN_KG / 3)],
    ),
    "emissions_by_sex": (
        "sex avg_co2_kg_week",
        [("F", ANN_KG), ("f", BOB_KG), (None, 0.0)],
    ),
    "top_emitters": ("place id", [(1, "bob"), (2, "ann"), (3, "cy"), (4, "cy")]),
    "emission_deciles": (
        "decile total_kg gini",
        [(3, 0.0, GINI), (5, 0.0, GINI), (8, ANN_KG, GINI), (10, BOB_KG, GINI)],
    ),
    "factor_scenarios": (
        "id scenario_co2_kg",
        [("ann", TRAIN_G / 1000), ("bob", BUS_G / 1000), ("cy", 0.0)],
    ),
    "multimodal_emission_range": (
        "categories low_co2_g high_co2_g",
        [(["Train", "Zero emission"], 0.0, TRAIN_G)],
    ),
    "filtered_trip_emissions": (
        "tripkey kept_km jump_km gap_km",
        [
            ("a1", 2 * STEP_KM, 0.0, 0.0),
            ("a2", STEP_KM, STEP_KM, STEP_KM),
            ("b1", 2 * STEP_KM, 0.0, 0.0),
            ("b2", STEP_KM, 0.0, 3 * STEP_KM),
        ],
    ),
    "emissions_by_trip_length": (
        "main_mode_std band_from_km",
        [("Car", 2), ("Train", 2), ("Coach", 2)],
    ),
    "hourly_emissions": (
        "weekday hour_of_day trip_count co2_g",
        [
            (1, 8, 2, 2 * TAXI_G),
            (1, 8, 1, TRAIN_G),
            (1, 23, 1, BUS_G / 4),
            (2, 0, 1, 3 * BUS_G / 4),
        ],
    ),
    "person_daily_emissions": (
        "id trip_count co2_g_7_days",
        [
            ("ann", 2, TAXI_G + TRAIN_G),
            ("bob", 2, TAXI_G + BUS_G / 4),
            ("bob", 1, TAXI_G + BUS_G),
        ],
    ),
    "emission_grid": (
        "cells_per_degree cell_x segment_count",
        [
            (10, 0, 8),
            *zip(
                [100] * 5 + [1000] * 5,
                (1, 2, 3, 4, 5, 12, 22, 32, 42, 52),
                (2, 2, 1, 2, 1) * 2,
            ),
        ],
    ),
    "od_matrix": (
        "area_o trip_count measured_trips weighted_trips co2_g leading_mode",
        [
            ("X", 2, 2, 10.0, 2 * TAXI_G, "TAXI"),
            (None, 3, 2, 50.0, TRAIN_G + BUS_G, "BUS"),
        ],
    ),
    "home_based_tours": (
        "id purposes ends_home",
        [
            ("ann", ["WORK", "HOME"], True),
            ("bob", ["WORK", "WORK"], False),
            ("cy", ["UNKNOWN"], False),
        ],
    ),
    "overlapping_trips": (
        "tripkey_a tripkey_b overlap_s shared_points",
        [("a1", "a2", 0, 1)],
    ),
    "trip_gps_coverage": (
        "tripkey fix_count longest_silence_s covered_pct",
        [
            ("a1", 3, 300, 0.0),
            ("a2", 4, 1130, 70 / 12),
            ("b1", 2, 300, 0.0),
            ("b2", 3, 301, 0.0),
            ("c1", 0, 60, 0.0),
        ],
    ),
    "shared_rides": (
        "tripkey_a tripkey_b start_gap_s end_gap_s",
        [("a1", "b1", 300, 0)],
    ),
    "occupancy_adjusted_emissions": ("tripkey occupants", [("a1", 2), ("b1", 2)]),
    "nearest_trip_for_unmatched": (
        "tripkey offset_s",
        [("a1", -300)] + [(None, None)] * 7,
    ),
    "undeclared_trips": (
        "id start_ts point_count distance_km",
        [("bob", at(2 * DAY), 5, 4 * STEP_KM)],
    ),
    "weekly_emissions": (
        "id total_trips_week co2_kg_per_day",
        [
            ("ann", 2, ANN_KG / 7),
            ("bob", 2, BOB_KG / 7),
            ("cy", 0, 0.0),
            ("cy", 0, 0.0),
        ],
    ),
    "emission_profiles_pooled": (
        "id total_trips_week total_distance_km_week avg_trip_distance_km",
        [
            ("ann", 2, 5 * STEP_KM, 5 * STEP_KM / 2),
            ("bob", 2, 10 * STEP_KM, 10 * STEP_KM / 3),
            *[("cy", 0, 0.0, 0.0)] * 2,
        ],
    ),
    "clean_trips": (
        "tripkey duration",
        [(key, 0) for key in ("a1", "a2", "b1", "b2", "c1")],
    ),
    "standardized_trips": (
        "mode_1_std mode_2_std mode_3_std",
        [
            *[("Car", None, None)] * 2,
            ("Zero emission", None, "Train"),
            ("Coach", "Coach", None),
            (None, None, None),
        ],
    ),
    "trip_segments": (
        "tripkey distance_km",
        [
            *[("a1", STEP_KM)] * 2,
            *[("a2", STEP_KM)] * 3,
            ("b1", 2 * STEP_KM),
            ("b2", STEP_KM),
            ("b2", 3 * STEP_KM),
        ],
    ),
    "stream_trip_matching": (
        "tripkey",
        [("a1",)] * 3 + [("a2",)] * 4 + [("b1",)] * 2 + [("b2",)] * 3 + [(None,)] * 9,
    ),
    "stage_row_counts": (
        "stage row_count",
        [
            *{
                "individuals": 5,
                "clean_individuals": 4,
                "emission_profiles": 4,
                "trips": 11,
            }.items(),
            *(
                (f"{stage}_trips", 5)
                for stage in ("clean", "standardized", "classified", "timed")
            ),
            *{"gps_points": 20, "valid_points": 20, "matched_points": 21}.items(),
            *{"trip_segments": 8, "trip_emissions": 4}.items(),
        ],
    ),
    "source_reconciliation": (
        "id person_rows trip_rows point_rows timed_trip_rows assigned_rows status",
        [
            ("ann", 1, 2, 8, 2, 7, "ok"),
            ("bob", 1, 3, 10, 2, 5, "ok"),
            ("cy", 2, 5, 2, 1, 0, "no_match"),
            ("dee", 1, 1, 0, 0, 0, "not_in_cohort"),
        ],
    ),
    "mode_distribution": (
        "mode_column raw_mode category trip_count",
        [
            *((column, "TAXI", "Car", 2) for column in ("main_mode", "mode_1")),
            *((column, "BUS", "Coach", 1) for column in ("main_mode", "mode_1")),
            *((column, "bus", None, 1) for column in ("main_mode", "mode_1")),
            *((column, "TRAIN", "Train", 1) for column in ("main_mode", "mode_3")),
            ("mode_1", "WALKING", "Zero emission", 1),
            ("mode_2", "TRAMWAY", "Coach", 1),
        ],
    ),
    "demographic_emissions_cube": (
        "rolled_up person_count",
        [
            *(
                (sex_grouping_id, count)
                for sex_grouping_id in range(8)
                for count in (1, 1, 2)
            ),
            *(
                (car_grouping_id, count)
                for car_grouping_id in (8, 9, 12, 13)
                for count in (1, 3)
            ),
            *((other_grouping_id, 4) for other_grouping_id in (10, 11, 14, 15)),
        ],
    ),
    "weighted_emissions_by_district": (
        "district person_count population avg_co2_kg_week effective_sample",
        [
            ("West", 2, 400.0, (ANN_KG + 3 * BOB_KG) / 4, 1.6),
            (None, 2, 200.0, 0.0, 2.0),
        ],
    ),
    "calendar_week_emissions": (
        "week_start people person_days co2_kg_per_person_week previous_week_ratio",
        [(date(2025, 3, 24), 3, 5, 7 * TOTAL_KG / 5, None)],
    ),
    "area_emissions": (
        "area_code main_mode_std segment_count people co2_g",
        [
            ("X", "Car", 3, 2, 2 * TAXI_G),
            ("X", "Coach", 1, 1, BUS_G / 4),
            ("Y", "Coach", 1, 1, 3 * BUS_G / 4),
            ("Y", "Train", 2, 1, 2 * TRAIN_G / 3),
            (None, "Train", 1, 1, TRAIN_G / 3),
        ],
    ),
    "declared_area_check": (
        "tripkey gps_area_o gps_area_d origin_agrees destination_agrees",
        [
            *((key, "X", "X", True, False) for key in ("a1", "b1")),
            ("a2", "X", None, None, None),
            ("b2", "X", "Y", None, None),
        ],
    ),
    "home_cells": (
        "id cell_x nights point_count observed_nights",
        [("bob", 1, 2, 2, 2), ("cy", 1, 1, 1, 1)],
    ),
    "approx_busy_links": (
        "from_x to_x passages total_passages",
        [
            (0, 1, 2, 8),
            *(
                (*link, 1, 8)
                for link in [(1, 2), (2, 3), (3, 4), (4, 5), (0, 2), (1, 4)]
            ),
        ],
    ),
    "approx_cell_visitors": (
        "period cell_x point_count people",
        [
            (period, *cell)
            for period in ("2025-03", "all")
            for cell in [
                (0, 8, 3),
                (1, 3, 2),
                (2, 3, 2),
                (3, 2, 2),
                (4, 3, 2),
                (5, 1, 1),
            ]
        ],
    ),
    "stay_at_home_check": (
        "id diary_date fix_count verdict",
        [
            ("bob", date(2025, 3, 26), 5, "contradicted"),
            ("cy", date(2025, 3, 26), 1, "confirmed"),
            ("cy", date(2025, 3, 27), 0, "unobserved"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_queries_concurrently(
        spark, write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES), EXPECTED
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    columns = EXPECTED[name][0].split()
    rows = EXPECTED[name][1]
    assert_same_rows(
        results[name].result().select(columns).to_pylist(),
        [dict(zip(columns, row)) for row in rows],
    )


def test_flags_speed_outliers_for_mode(spark, tmp_path):
    # Q1 and Q3 are 10 and 12 steps per hour, so the outlier thresholds are 2.5 and 18.
    lengths = dict(zip("abcdefgh", (2, 10, 10, 10, 12, 12, 17, 19)))
    data_dir = write_tables(
        tmp_path,
        individuals=[make_person(person_id) for person_id in lengths],
        trips=[make_trip(person_id, person_id, 0, 3600) for person_id in lengths],
        gps_points=[
            point
            for person_id, length in lengths.items()
            for point in steps(person_id, (0, 0), (3600, length))
        ],
    )

    outliers_df = implausible_mode_trips(spark, data_dir).select("id", "verdict")

    assert sorted(outliers_df.collect()) == [("a", "too_slow"), ("h", "too_fast")]


def test_hotspots_merge_diagonally_but_not_through_two_person_cells(spark, tmp_path):
    arrivals = [
        (person_id, cell)
        for cell, ids in enumerate(["abc", "abca", "aba", "abc"])
        for person_id in ids
    ]
    data_dir = write_tables(
        tmp_path,
        individuals=[make_person(person_id) for person_id in "abc"],
        trips=[
            make_trip(person_id, str(n), 100 * n, 100 * n + 10)
            for n, (person_id, _) in enumerate(arrivals)
        ],
        gps_points=[
            make_fix(person_id, 100 * n, *[(cell + 0.5) / 200] * 2)
            for n, (person_id, cell) in enumerate(arrivals)
        ],
    )

    hotspots_df = destination_hotspots(spark, data_dir).select(
        "cell_x", "hotspot_x", "hotspot_cells", "hotspot_arrivals"
    )

    assert sorted(hotspots_df.collect()) == [(0, 0, 2, 7), (1, 0, 2, 7), (3, 3, 1, 3)]
