"""Compare each catalog query with its equivalent SQL on edge-case and empty tables."""

import pytest

from kilotrace import catalog
from tests.support import (
    assert_same_rows,
    crowded_everywhere,
    run_queries_concurrently,
    run_duckdb_query,
)

QUERIES = catalog.queries()
# These reports summarize their input, so they return rows even when it is empty.
NON_EMPTY_QUERIES = {
    "cohort_retention",
    "inspect_matched_points",
    "match_coverage",
    "population_emissions",
    "raw_column_profile",
    "stage_row_counts",
    "trip_cleaning_funnel",
}
# One representative query for each time-slice processing pattern.
SLICED_QUERIES = [
    "emission_profiles",
    "emission_profiles_pooled",
    "hourly_emissions",
    "radius_of_gyration",
    "resampled_tracks",
    "smoothed_tracks",
    "stream_person_emissions",
    "trip_gps_coverage",
    "trip_segments",
    "trip_tracks",
    "undeclared_trips",
]


def assert_matches_duckdb(result, query_name: str, data_dir: str) -> None:
    expected = run_duckdb_query(query_name, data_dir)
    assert result.column_names == expected.column_names
    assert_same_rows(result.to_pylist(), expected.to_pylist())


@pytest.fixture(scope="module", params=["awkward_dir", "empty_dir"])
def results(request, spark):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, run_queries_concurrently(spark, data_dir, QUERIES)


@pytest.fixture(scope="module")
def crowded_results(spark, awkward_dir):
    with crowded_everywhere():
        return run_queries_concurrently(spark, awkward_dir, SLICED_QUERIES)


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
