"""Tests for the physical plan properties that let jobs scale to large, skewed inputs."""

import re

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from kilotrace import Study, catalog
from kilotrace.functions.clock import add_seconds
from kilotrace.operators.crowds import rebalance_skewed_slices
from kilotrace.operators.joins import broadcast_if_small, semi_join
from kilotrace.plans.matching import track_points
from kilotrace.plans.points import FIX_COLUMNS
from kilotrace.spatial.places import personal_places
from kilotrace.spatial.rides import occupancy_adjusted_emissions
from tests.support import at, get_executed_plan

# Simulate cluster-scale input by disabling automatic broadcast joins and partition coalescing.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("result", ["profiles", "tracks", "segments"])
def test_points_are_parsed_and_shuffled_once_without_python_udfs(
    spark, configure, awkward_dir, result
):
    configure(LARGE_INPUT_CONF)

    plan = get_executed_plan(getattr(Study.from_tables(spark, awkward_dir), result))

    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert re.findall(r"ReadSchema: struct<(file_name.*)>", plan) == [
        "file_name:string,local_datetime:string,latitude:string,longitude:string,speed:string"
    ]
    assert len(re.findall(r"- Exchange hashpartitioning\((lane|slice)#", plan)) == 1


@pytest.mark.parametrize(
    "name",
    ["radius_of_gyration", "resampled_tracks", "simplified_tracks", "smoothed_tracks"],
)
def test_two_pass_queries_scan_points_once(spark, configure, awkward_dir, name):
    configure(LARGE_INPUT_CONF)
    assert (
        get_executed_plan(catalog.queries()[name](spark, awkward_dir)).count(
            "FileScan parquet [file_name"
        )
        == 1
    )


@pytest.mark.parametrize(
    ("second", "lat", "distinct"),
    [
        ("30 * id", "0", 400_000),
        ("0", "id / 1e6", 400_000),
        ("IF(id % 10 = 0, 3 * id, 0)", "0", 40_000),
    ],
    ids=["endless trip", "stuck clock", "mass of copies"],
)
def test_skewed_trip_is_distributed_across_tasks(
    spark, configure, second, lat, distinct
):
    configure(LARGE_INPUT_CONF)
    timestamp = add_seconds(expr(f"TIMESTAMP_NTZ '{at(0)}'"), expr(second))
    fixes = (
        spark.range(400_000)
        .select(lit("p"), timestamp, expr(f"double({lat})"), lit(0.0))
        .toDF(*FIX_COLUMNS)
    )
    trips = spark.createDataFrame(
        [("p", "t", at(0), at(10**9))],
        "id string, tripkey string, start_ts timestamp_ntz, end_ts timestamp_ntz",
    )

    rebalanced = rebalance_skewed_slices(fixes)
    partition_sizes = [
        count
        for _, count in track_points(rebalanced, trips)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]

    assert rebalanced.count() == sum(partition_sizes) == distinct
    assert max(partition_sizes) < distinct / 4


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark, configure):
    thresholds = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "1k",
    }
    configure(
        {
            **LARGE_INPUT_CONF,
            **{
                f"spark.sql.adaptive.{name}": value
                for name, value in thresholds.items()
            },
        }
    )
    skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "IF(id % 100 = 0, id, 0) AS key", "id AS value"
    )

    assert "skew=true" in get_executed_plan(
        semi_join(skewed_df, skewed_df, ["key"]).groupBy("key").sum("value")
    )


@pytest.mark.parametrize(
    ("limit_bytes", "strategy"),
    [(10**6, "BroadcastHashJoin"), (10**4, "SortMergeJoin")],
)
def test_exploded_dataframe_is_broadcast_only_within_size_limit(
    spark, limit_bytes, strategy
):
    exploded = spark.range(1).selectExpr(
        "explode(sequence(1L, 1000L)) AS id", "repeat('x', 100) AS text"
    )

    assert strategy in get_executed_plan(
        spark.range(10).join(broadcast_if_small(exploded, limit_bytes), "id", "left")
    )


def make_two_cluster_tracks(
    spark, size: int, person_id_expr: str, apart_degrees: float
):
    """Build simultaneous tracks ending in two dense clusters, offset diagonally to just beyond the linking distance."""
    coordinate_template = f"id % 2 * {apart_degrees} + pmod(hash(id, {{}}), 1000) / 1e8"
    return spark.range(2 * size).selectExpr(
        f"{person_id_expr} AS id",
        "string(id) AS tripkey",
        *(
            f"TIMESTAMP_NTZ '{at(0)}' AS {endpoint}_ts"
            for endpoint in ("first", "last")
        ),
        *(
            f"1D AS {name}"
            for name in ("first_lat", "first_lon", "path_km", "direct_km", "co2_g")
        ),
        f"{coordinate_template.format(1)} AS last_lat",
        f"{coordinate_template.format(2)} AS last_lon",
    )


def test_personal_places_scales_to_many_visits_without_pairwise_join(spark):
    places = personal_places(
        make_two_cluster_tracks(spark, 100_000, "'courier'", apart_degrees=0.001)
    )
    assert places.select("visit_count").collect() == [(100_000,)] * 2


def test_occupancy_scales_to_many_riders_without_pairwise_join(spark):
    tracks = make_two_cluster_tracks(spark, 50_000, "string(id)", apart_degrees=0.002)
    emissions = occupancy_adjusted_emissions(
        tracks, tracks.selectExpr("id", "tripkey", "'Car' AS main_mode_std")
    )
    assert sorted(emissions.select("party_id", "occupants").distinct().collect()) == [
        ("0", 50_000),
        ("1", 50_000),
    ]
