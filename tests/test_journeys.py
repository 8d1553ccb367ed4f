"""Recommendations and published reports must not rely on or disclose a single person's data."""

import pytest

from kilotrace.reports.journeys import mode_shift_potential, publishable_flows
from tests.support import at

FACT_SCHEMA = (
    "id string, area_o string, area_d string, main_mode string, main_mode_std string, "
    "start_ts timestamp_ntz, end_ts timestamp_ntz, distance_km double, co2_g double"
)
MODES = {
    "TAXI": ("Car", 194),
    "TRAIN": ("Train", 61),
    "WALKING": ("Zero emission", 0),
    "BIKE": ("Zero emission", 0),
}


@pytest.fixture
def areas(spark):
    return spark.createDataFrame(
        [("A", "West"), ("B", "West"), ("C", "East")],
        "area_code string, district string",
    )


def make_fact_row(
    person_id: str,
    route: str,
    mode: str = "TAXI",
    minutes: int = 30,
    distance_km: float = 10.0,
) -> tuple:
    category, g_per_km = MODES[mode]
    return (
        person_id,
        *route,
        mode,
        category,
        at(0),
        at(60 * minutes),
        distance_km,
        distance_km * g_per_km,
    )


@pytest.mark.parametrize(
    ("travellers", "published"),
    [
        (
            {"AB": "pqrs", "AC": "pq", "BC": "r"},
            [("area", "A", "B", 4, 4), ("district", "West", "East", 3, 3)],
        ),
        (
            {"AB": "pqrs", "BA": "pqr", "CA": "z"},
            [("area", "A", "B", 4, 4), ("rest", None, None, 4, 4)],
        ),
        ({"AB": "pp", "CA": "z"}, []),
    ],
    ids=["coarsened", "lone traveller", "too few in all"],
)
def test_published_flows_have_at_least_three_people(
    spark, areas, travellers, published
):
    facts_df = spark.createDataFrame(
        [
            make_fact_row(person_id, route)
            for route, ids in travellers.items()
            for person_id in ids
        ],
        FACT_SCHEMA,
    )
    assert [
        row[:5] for row in publishable_flows(facts_df, areas).orderBy("level").collect()
    ] == published


def test_recommends_only_plausible_alternatives_used_by_multiple_people(spark, areas):
    rows = [
        *(make_fact_row("motorist", route) for route in ("AB", "AC", "BC")),
        *(make_fact_row(person_id, "AB", "WALKING", minutes=10) for person_id in "pqr"),
        *(make_fact_row(person_id, "AC", "BIKE") for person_id in "ppp"),
        *(
            make_fact_row(person_id, "BC", "TRAIN", minutes)
            for person_id, minutes in zip("pqr", (40, 45, 900))
        ),
    ]

    result_df = mode_shift_potential(
        spark.createDataFrame(rows, FACT_SCHEMA), areas
    ).orderBy("area_o", "area_d")

    recommendations = result_df.select(
        "alternative", "alternative_minutes", "avoidable_co2_kg"
    ).collect()
    assert recommendations == [
        (None, None, 0),
        (None, None, 0),
        ("Train", 45, pytest.approx(1.33)),
    ]
