"""Assign segments and track endpoints to the region's areas."""

from pyspark.sql import DataFrame

from kilotrace.operators.polygons import AreaIndex
from kilotrace.plans.trips import TRIP_KEY_COLUMNS
from kilotrace.spatial.grids import aggregate_segments


def area_emissions(segments: DataFrame, areas: DataFrame) -> DataFrame:
    """Aggregate emissions by mode category and the area containing each segment's end point (null if none)."""
    return aggregate_segments(
        AreaIndex(areas).locate(segments), ["area_code", "main_mode_std"]
    )


def declared_area_check(
    tracks: DataFrame, diary: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compare each track's declared origin and destination with the areas containing its GPS endpoints."""
    index = AreaIndex(areas)
    with_diary = tracks.join(diary, list(TRIP_KEY_COLUMNS))
    with_origin = index.locate(with_diary, "first_lat", "first_lon", "gps_area_o")
    return index.locate(with_origin, "last_lat", "last_lon", "gps_area_d").selectExpr(
        *TRIP_KEY_COLUMNS,
        "area_o",
        "area_d",
        "gps_area_o",
        "gps_area_d",
        "area_o = gps_area_o AS origin_agrees",
        "area_d = gps_area_d AS destination_agrees",
    )
