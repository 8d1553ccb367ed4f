import math
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import struct

from kilotrace.functions import clock, geo, modes, parsing

DECIMAL_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)


def evaluate_expression(spark, schema, rows, expression):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value
        for (value,) in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("0123456789" * 2 + ".eE+- \t\ndfx,", max_size=6),
        min_size=150,
        max_size=150,
    )
)
def test_parse_double_accepts_only_finite_decimals(spark, texts):
    expected = [
        (
            float(text)
            if DECIMAL_PATTERN.fullmatch(text) and math.isfinite(float(text))
            else None
        )
        for text in texts
    ]
    assert (
        evaluate_expression(spark, "text string", texts, parsing.parse_double("text"))
        == expected
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_int_truncates_toward_zero_and_never_raises(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    cases = {
        "51.7": 51,
        "-51.7": -51,
        "5.2e+02": 520,
        "2147483647.5": 2147483647,
        "2147483648": None,
        "NaN": None,
    }
    assert evaluate_expression(
        spark, "text string", cases, parsing.parse_int("text")
    ) == list(cases.values())


def test_parse_local_timestamp_returns_null_for_invalid_input(spark):
    invalid_values = [
        "bad",
        "2024-02-30 04:10:00",
        "2024-01-01 24:00:00",
        "2024-01-01 8:00:00",
        "2024-01-01",
        None,
    ]
    parsed = evaluate_expression(
        spark,
        "text string",
        ["2024-02-29 23:59:59", *invalid_values],
        parsing.parse_local_timestamp("text"),
    )
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59)] + [None] * len(invalid_values)


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    dst_gap_ts = parsing.parse_local_timestamp("text")
    time_fields = struct(
        clock.seconds_between(
            parsing.parse_local_timestamp("'2025-03-30 01:00:00'"), dst_gap_ts
        ),
        clock.period_start(clock.to_period_index(dst_gap_ts, 900), 900),
        clock.period_start(clock.to_second_index(dst_gap_ts), 1),
        clock.week_start(dst_gap_ts),
    )
    assert evaluate_expression(
        spark, "text string", ["2025-03-30 02:40:00"], time_fields
    ) == [
        (
            6000,
            datetime(2025, 3, 30, 2, 30),
            datetime(2025, 3, 30, 2, 40),
            date(2025, 3, 24),
        )
    ]


def test_parses_participant_id_from_file_name(spark):
    cases = {
        "10_2.csv": "10_2",
        "a.csv.csv": "a.csv",
        ".csv": None,
        "7.CSV": None,
        "7.csv.bak": None,
    }
    assert evaluate_expression(
        spark, "name string", cases, parsing.parse_participant_id("name")
    ) == list(cases.values())


def test_haversine_distances(spark):
    cases = {
        (0.0, 0.0, 0.0, 1.0): pytest.approx(111.194927),
        (0.0, 179.5, 0.0, -179.5): pytest.approx(111.194927),
        (48.8566, 2.3522, 51.5074, -0.1278): pytest.approx(343.556060),
        (46.9, 0.1, 46.9, 0.1): 0.0,
        (None, 0.0, 1.0, 1.0): None,
        **{
            (lat / 7, 0.0, -lat / 7, 180.0): pytest.approx(20015.087, abs=0.001)
            for lat in range(630)
        },
    }
    distance = geo.haversine_km("a", "b", "c", "d")
    assert evaluate_expression(
        spark, "a double, b double, c double, d double", cases, distance
    ) == list(cases.values())


def test_cell_keys_preserve_order_and_round_trip(spark):
    cells = [(-90000, 180000), (-1, -180000), (-1, 0), (0, -1), (0, 0), (90000, -5)]
    keys = evaluate_expression(spark, "y int, x int", cells, geo.cell_key("y", "x"))
    assert keys == sorted(keys)
    assert (
        evaluate_expression(
            spark, "key bigint", keys, struct(*geo.decode_cell_key("key"))
        )
        == cells
    )


def test_mode_lookup_requires_exact_match(spark):
    category = modes.mode_category("mode")
    category_and_factor = struct(category, modes.emission_factor(category))
    actual = evaluate_expression(
        spark, "mode string", ["TRAMWAY", "bus", "BUS ", None], category_and_factor
    )
    assert actual == [("Coach", 127.0), (None, 0.0), (None, 0.0), (None, 0.0)]


def test_trip_complexity_counts_distinct_non_null_modes(spark):
    rows = [("Coach", None, "Coach"), ("Coach", None, "Train"), (None, None, None)]
    actual = evaluate_expression(
        spark, "a string, b string, c string", rows, modes.trip_complexity("abc")
    )
    assert actual == ["Single", "Multi", "Single"]
