"""De-identification of tracks for release to other researchers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, length, lit, sha2, struct

from kilotrace.functions.clock import (
    HOUR_S,
    to_period_index,
    period_start,
    seconds_between,
)
from kilotrace.functions.geo import cartesian_km, haversine_km
from kilotrace.operators.paths import PATH_POINT_COLUMNS
from kilotrace.operators.proximity import (
    DistanceThreshold,
    proximity_anti_join,
    clique_cell_key,
)
from kilotrace.plans.trips import TRIP_KEY_COLUMNS
from kilotrace.trajectories.shapes import number_points

_AXES = ("x", "y", "z")


def shareable_tracks(
    track_points: DataFrame, diary: DataFrame, secret: str, radius_km: float = 0.2
) -> DataFrame:
    """De-identify tracks, dropping points within ``radius_km`` of any of the same person's track endpoints.

    Times are relative to a track's first remaining point, whose timestamp is truncated to the hour. ``track_code``
    is a keyed hash of the trip key: codes are stable for a given ``secret`` and cannot be linked without it.
    """
    cartesian_coords = dict(zip(_AXES, cartesian_km("lat", "lon")))
    thresholds = [DistanceThreshold(_AXES, radius_km)]

    endpoints = track_points.groupBy(*TRIP_KEY_COLUMNS).agg(
        array(
            F.min(struct(*PATH_POINT_COLUMNS)), F.max(struct(*PATH_POINT_COLUMNS))
        ).alias("ends")
    )
    endpoint_locations = (
        endpoints.select("id", inline("ends"))
        .drop("local_ts")
        .distinct()
        .withColumns(cartesian_coords)
    )
    # Points in the same small cell as an endpoint need no distance search, which handles hotspots such as depots.
    # The cell key is computed from latitude and longitude after the shuffle to reduce shuffle size.
    cell_key = clique_cell_key(thresholds, cartesian_coords.get)
    is_within_radius = haversine_km("lat", "lon", "other.lat", "other.lon") <= radius_km
    shareable_points = proximity_anti_join(
        track_points.withColumns(cartesian_coords),
        endpoint_locations,
        thresholds,
        is_within_radius,
        ["id"],
        cell_key,
    )

    trip_key = concat(length("id"), lit(":"), *TRIP_KEY_COLUMNS)
    return number_points(
        shareable_points,
        diary.select(*TRIP_KEY_COLUMNS, "main_mode_std"),
        first_ts=col("local_ts"),
    ).select(
        sha2(concat(lit(secret), sha2(concat(lit(secret), trip_key), 256)), 256).alias(
            "track_code"
        ),
        "point_no",
        period_start(to_period_index("first_ts", HOUR_S), HOUR_S).alias("start_hour"),
        seconds_between("first_ts", "local_ts").alias("elapsed_s"),
        "lat",
        "lon",
        "main_mode_std",
    )
