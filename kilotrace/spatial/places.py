"""Per-person spatial analyses: home location, visited places and radius of gyration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, desc, expr, greatest, least, to_date

from kilotrace.functions.clock import HOUR_S, add_seconds
from kilotrace.functions.geo import cartesian_km, grid_cell, haversine_km
from kilotrace.operators.intervals import join_intervals
from kilotrace.operators.paths import PATH_POINT_COLUMNS
from kilotrace.operators.proximity import (
    DistanceThreshold,
    single_linkage_clusters,
    clique_cell_key,
)
from kilotrace.operators.ranking import top_n_per_key
from kilotrace.operators.slices import deduplicate_within_slice
from kilotrace.plans.points import FIX_COLUMNS
from kilotrace.plans.trips import TRIP_KEY_COLUMNS
from kilotrace.sources.scratch import checkpoint

NIGHT_BEGINS_HOUR = 22
NIGHT_ENDS_HOUR = 6


def home_cells(points: DataFrame, cells_per_degree: int = 500) -> DataFrame:
    """Infer each person's home as the cell where their logger recorded points on the most nights."""
    night = to_date(add_seconds("local_ts", -NIGHT_ENDS_HOUR * HOUR_S)).alias("night")
    nightly_counts = checkpoint(
        points.filter(
            f"hour(local_ts) >= {NIGHT_BEGINS_HOUR} OR hour(local_ts) < {NIGHT_ENDS_HOUR}"
        )
        .select(*FIX_COLUMNS)
        .distinct()
        .groupBy("id", *grid_cell("lat", "lon", cells_per_degree), night)
        .count()
    )
    cells = nightly_counts.groupBy("id", "cell_y", "cell_x").agg(
        expr("count(*) AS nights"), expr("sum(count) AS point_count")
    )
    top_cells = top_n_per_key(
        cells, ["id"], [desc("nights"), desc("point_count"), "cell_y", "cell_x"]
    )
    return top_cells.join(
        nightly_counts.groupBy("id").agg(
            expr("count(DISTINCT night) AS observed_nights")
        ),
        "id",
    )


def radius_of_gyration(fixes: DataFrame, timed_trips: DataFrame) -> DataFrame:
    """Compute the centroid of each person's in-trip fixes, and their root-mean-square and maximum distance from it.

    The centroid is computed for each ``lane`` of a person, so joining it to the fixes reuses the interval
    join's partitioning and avoids shuffling all of a person's fixes to one partition.
    """
    intervals = (
        timed_trips.filter("tripkey IS NOT NULL")
        .select("id", "start_ts", "end_ts")
        .distinct()
    )
    trip_fixes = deduplicate_within_slice(
        join_intervals(fixes, intervals, "left_semi"), ["id"], PATH_POINT_COLUMNS
    )
    partial_stats = trip_fixes.groupBy("lane", "id").agg(
        count("*").alias("fixes"),
        *(
            expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
            for axis in ("lat", "lon")
            for agg_func in ("sum", "min", "max")
        ),
    )
    centroids = partial_stats.select(
        "lane", "id", _clamped_person_mean("lat"), _clamped_person_mean("lon")
    )
    agg_exprs = (
        "count(*) AS point_count",
        "min(centre_lat) AS centre_lat",
        "min(centre_lon) AS centre_lon",
        "sqrt(avg(km * km)) AS radius_km",
        "max(km) AS farthest_km",
    )
    return (
        trip_fixes.join(centroids, ["lane", "id"])
        .withColumn("km", haversine_km("centre_lat", "centre_lon", "lat", "lon"))
        .groupBy("id")
        .agg(*map(expr, agg_exprs))
    )


def _clamped_person_mean(axis: str) -> Column:
    """Return the per-person mean of ``axis``, clamped to its range so identical positions have no rounding error."""
    person_window = Window.partitionBy("id")
    mean = F.sum(f"sum_{axis}").over(person_window) / F.sum("fixes").over(person_window)
    lower_bound = F.min(f"min_{axis}").over(person_window)
    upper_bound = F.max(f"max_{axis}").over(person_window)
    return least(greatest(mean, lower_bound), upper_bound).alias(f"centre_{axis}")


def personal_places(tracks: DataFrame, max_distance_km: float = 0.15) -> DataFrame:
    """Group each person's track destinations into places, using single-linkage clustering at ``max_distance_km``."""
    thresholds = [DistanceThreshold(("x", "y", "z"), max_distance_km)]
    visits = checkpoint(
        tracks.selectExpr(
            *TRIP_KEY_COLUMNS,
            "to_date(last_ts) AS day",
            "last_lat AS lat",
            "last_lon AS lon",
            "co2_g",
        )
        .withColumns(dict(zip("xyz", cartesian_km("lat", "lon"))))
        .withColumn("clique", concat_ws(" ", clique_cell_key(thresholds), "id"))
    )

    def is_within_distance(a: str, b: str) -> Column:
        return (
            haversine_km(f"{a}.lat", f"{a}.lon", f"{b}.lat", f"{b}.lon")
            <= max_distance_km
        )

    agg_exprs = (
        "min(tripkey) AS place_key",
        "count(*) AS visit_count",
        "count(DISTINCT day) AS visit_days",
        "avg(lat) AS lat",
        "avg(lon) AS lon",
        "sum(co2_g) AS co2_g",
    )
    clustered = single_linkage_clusters(
        visits, thresholds, ["lat", "lon"], is_within_distance, keys=["id"]
    )
    return clustered.groupBy("id", "cluster").agg(*map(expr, agg_exprs)).drop("cluster")
