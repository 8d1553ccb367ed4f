"""Shared ride detection and occupancy-adjusted car emissions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, struct, to_json

from kilotrace.functions.clock import to_second_index
from kilotrace.functions.geo import cartesian_km, haversine_km
from kilotrace.operators.joins import lookup_join
from kilotrace.operators.proximity import (
    DistanceThreshold,
    single_linkage_clusters,
    find_candidate_pairs,
    clique_cell_key,
)
from kilotrace.plans.trips import TRIP_KEY_COLUMNS
from kilotrace.sources.scratch import checkpoint

_ENDPOINT_PREFIXES = {"start": "first", "end": "last"}
_COMPARISON_COLUMNS = (
    "id",
    *(
        f"{prefix}_{suffix}"
        for prefix in _ENDPOINT_PREFIXES.values()
        for suffix in ("s", "lat", "lon")
    ),
)


@dataclass(frozen=True)
class SharedRideCriteria:
    """Two people's tracks match if they cover a minimum distance and both endpoints are close in space and time."""

    max_gap_km: float = 0.3
    max_gap_s: int = 300
    min_direct_km: float = 0.5

    def reaches(self) -> list[DistanceThreshold]:
        spatial_thresholds = [
            DistanceThreshold([f"{prefix}_{axis}" for axis in "xyz"], self.max_gap_km)
            for prefix in _ENDPOINT_PREFIXES.values()
        ]
        return [
            *spatial_thresholds,
            *(
                DistanceThreshold([f"{prefix}_s"], self.max_gap_s)
                for prefix in _ENDPOINT_PREFIXES.values()
            ),
        ]

    def leads_far_enough(self) -> Column:
        return col("direct_km") >= self.min_direct_km

    def holds(self, a: str, b: str) -> Column:
        is_shared_ride = expr(f"{a}.id <> {b}.id")
        for name, gap in _endpoint_differences(a, b).items():
            is_shared_ride &= gap <= (
                self.max_gap_s if name.endswith("_s") else self.max_gap_km
            )
        return is_shared_ride


def _endpoint_differences(a: str, b: str) -> dict[str, Column]:
    time_gaps = {
        f"{endpoint}_gap_s": expr(f"abs({a}.{prefix}_s - {b}.{prefix}_s)")
        for endpoint, prefix in _ENDPOINT_PREFIXES.items()
    }
    distance_gaps = {
        f"{endpoint}_gap_km": haversine_km(
            f"{a}.{prefix}_lat",
            f"{a}.{prefix}_lon",
            f"{b}.{prefix}_lat",
            f"{b}.{prefix}_lon",
        )
        for endpoint, prefix in _ENDPOINT_PREFIXES.items()
    }
    return {**time_gaps, **distance_gaps}


def _with_search_axes(tracks: DataFrame) -> DataFrame:
    axes = {}
    for prefix in _ENDPOINT_PREFIXES.values():
        axes[f"{prefix}_s"] = to_second_index(f"{prefix}_ts")
        axes.update(
            zip(
                (f"{prefix}_{axis}" for axis in "xyz"),
                cartesian_km(f"{prefix}_lat", f"{prefix}_lon"),
            )
        )
    return tracks.withColumns(axes).select(
        *dict.fromkeys([*TRIP_KEY_COLUMNS, *_COMPARISON_COLUMNS, *axes])
    )


def shared_rides(
    tracks: DataFrame, criteria: SharedRideCriteria = SharedRideCriteria()
) -> DataFrame:
    """Return one row per pair of tracks that form a shared ride, with the time and distance gaps at each endpoint."""
    rides = checkpoint(_with_search_axes(tracks.filter(criteria.leads_far_enough())))
    pairs = (
        find_candidate_pairs(rides, criteria.reaches())
        .filter("a.id < b.id")
        .filter(criteria.holds("a", "b"))
    )
    key_columns = [
        expr(f"{side}.{column} AS {column}_{side}")
        for side in "ab"
        for column in TRIP_KEY_COLUMNS
    ]
    return pairs.select(
        *key_columns,
        *(gap.alias(name) for name, gap in _endpoint_differences("a", "b").items()),
    )


def occupancy_adjusted_emissions(
    tracks: DataFrame,
    diary: DataFrame,
    criteria: SharedRideCriteria = SharedRideCriteria(),
) -> DataFrame:
    """Divide each measured car trip's CO2 by the number of people in its party.

    A party is a connected component of car trips linked by shared rides. It is found without enumerating
    its pairs, so the cost is linear in the party's size.
    """
    car_trip_keys = diary.filter("main_mode_std = 'Car'").select(*TRIP_KEY_COLUMNS)
    car_trips = checkpoint(
        tracks.filter("path_km > 0").join(car_trip_keys, list(TRIP_KEY_COLUMNS))
    )
    rides = _with_cliques(
        _with_search_axes(car_trips.filter(criteria.leads_far_enough())), criteria
    )
    clusters = single_linkage_clusters(
        checkpoint(rides), criteria.reaches(), _COMPARISON_COLUMNS, criteria.holds
    ).select(*TRIP_KEY_COLUMNS, "cluster")
    members = checkpoint(
        car_trips.join(clusters, list(TRIP_KEY_COLUMNS), "left").select(
            *TRIP_KEY_COLUMNS,
            "co2_g",
            coalesce("cluster", to_json(array(*TRIP_KEY_COLUMNS))).alias("party"),
        )
    )
    parties = members.groupBy("party").agg(
        F.min(struct(*TRIP_KEY_COLUMNS)).alias("leader"),
        expr("count(DISTINCT id) AS occupants"),
    )
    return lookup_join(members, parties, ["party"]).selectExpr(
        *TRIP_KEY_COLUMNS,
        "leader.id AS party_id",
        "leader.tripkey AS party_tripkey",
        "occupants",
        "co2_g",
        "co2_g / occupants AS adjusted_co2_g",
    )


def _with_cliques(rides: DataFrame, criteria: SharedRideCriteria) -> DataFrame:
    """Add a ``clique`` key shared by the rides in each cell, which is small enough that they are connected.

    If all rides in a cell belong to one person, each gets its own key, as a shared ride requires two people.
    """
    with_cell = rides.withColumn("cell", clique_cell_key(criteria.reaches()))
    cells = with_cell.groupBy("cell").agg(expr("min(id) <> max(id) AS shared"))
    clique = expr("IF(shared, cell, to_json(array(id, tripkey)))")
    return lookup_join(with_cell, cells, ["cell"]).withColumn("clique", clique)
