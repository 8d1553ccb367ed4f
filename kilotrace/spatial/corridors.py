"""Corridors: stretches of road shared by several people's car tracks, in either direction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_distinct,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    struct,
)

from kilotrace.functions.columns import sum_columns
from kilotrace.operators.joins import semi_join, lookup_join
from kilotrace.operators.ranking import top_n_per_key, log_bucket, with_running_total
from kilotrace.plans.emissions import with_segment_kind
from kilotrace.plans.trips import TRIP_KEY_COLUMNS
from kilotrace.sources.scratch import checkpoint, materialize_table

_LINK_COLUMNS = ("link_lat", "link_lon")


def route_corridors(
    segments: DataFrame,
    cells_per_degree: int = 100,
    min_links: int = 2,
    min_share: float = 0.25,
    min_people: int = 3,
) -> DataFrame:
    """Return every measured car trip with its corridor, or nulls if it has none. Corridors are ranked by CO2.

    A track is modelled as the set of *links* it traverses between adjacent grid cells. Each link is assigned a
    representative track (``guide``): the one through it with the highest total traffic. Each trip is assigned to
    the representative that covers most of its links, regardless of its endpoints, provided the overlap is at
    least ``min_links`` and ``min_share`` of the trip's links. A corridor requires ``min_people``, and its ``from``
    and ``to`` are the outermost links shared by that many people. Links are only counted and tracks are never
    compared pairwise, so the cost is linear in traffic even on a motorway.
    """
    car_segments = materialize_table(
        with_segment_kind(segments.filter("main_mode_std = 'Car'"))
    )
    track_links = materialize_table(
        _extract_track_links(car_segments.filter("kind <> 'jump'"), cells_per_degree)
    )
    link_traffic = track_links.groupBy(*_LINK_COLUMNS).agg(
        count_distinct("id").alias("traffic")
    )
    track_links = materialize_table(
        lookup_join(track_links, link_traffic, _LINK_COLUMNS)
    )
    track_stats = checkpoint(
        track_links.groupBy(*TRIP_KEY_COLUMNS).agg(
            expr("count(*) AS links"), expr("sum(traffic) AS met")
        )
    )
    tracks_by_link = lookup_join(track_links, track_stats, TRIP_KEY_COLUMNS).groupBy(
        *_LINK_COLUMNS, "traffic"
    )
    representatives = checkpoint(
        tracks_by_link.agg(
            expr("max(struct(met, struct(id, tripkey) AS guide, passed)) AS best")
        ).select("*", "best.*")
    )

    overlaps = (
        lookup_join(
            track_links, representatives.select(*_LINK_COLUMNS, "guide"), _LINK_COLUMNS
        )
        .groupBy(*TRIP_KEY_COLUMNS, "guide")
        .count()
    )
    candidates = checkpoint(
        overlaps.join(track_stats, list(TRIP_KEY_COLUMNS)).filter(
            f"count >= greatest({min_links}, {min_share} * links)"
        )
    )
    people_count = count_distinct("id").alias("corridor_people")
    eligible_corridors = (
        candidates.groupBy("guide")
        .agg(people_count)
        .filter(f"corridor_people >= {min_people}")
    )
    assignments = top_n_per_key(
        semi_join(candidates, eligible_corridors, ["guide"]),
        TRIP_KEY_COLUMNS,
        [desc("count"), "guide"],
    )
    trips = checkpoint(
        car_segments.groupBy(*TRIP_KEY_COLUMNS)
        .agg(*sum_columns("distance_km"), expr("sum(co2_g) / 1000 AS co2_kg"))
        .join(
            assignments.selectExpr(
                *TRIP_KEY_COLUMNS, "guide", "100 * count / links AS shared_pct"
            ),
            list(TRIP_KEY_COLUMNS),
            "left",
        )
    )

    endpoints = (
        representatives.filter(f"traffic >= {min_people}")
        .groupBy("guide")
        .agg(
            *(
                min_by(f"link_{axis}", "passed").alias(f"from_{axis}")
                for axis in ("lat", "lon")
            ),
            *(
                max_by(f"link_{axis}", "passed").alias(f"to_{axis}")
                for axis in ("lat", "lon")
            ),
        )
    )
    corridors = checkpoint(
        trips.filter("guide IS NOT NULL")
        .groupBy("guide")
        .agg(
            expr("count(*) AS corridor_trips"),
            people_count,
            expr("sum(co2_kg) AS corridor_co2_kg"),
        )
        .filter(f"corridor_people >= {min_people}")
        .join(endpoints, "guide")
    )
    order_by = [desc("corridor_co2_kg"), "guide"]
    ranked = with_running_total(
        corridors, [], order_by, -log_bucket("corridor_co2_kg"), lit(1)
    )
    return lookup_join(trips, ranked, ["guide"], "left").selectExpr(
        *TRIP_KEY_COLUMNS,
        "distance_km",
        "co2_kg",
        "before + 1 AS corridor_rank",
        "IF(before IS NULL, NULL, shared_pct) AS shared_pct",
        *corridors.drop("guide").columns,
    )


def _extract_track_links(segments: DataFrame, cells_per_degree: int) -> DataFrame:
    """Return each track's links (midpoints of the cell borders it crosses), with the first crossing as ``passed``.

    Crossings are interpolated along each segment, so they do not depend on the logger's sampling rate.
    """

    def build_crossings_sql(axis: str, other_axis: str) -> str:
        start, end = (f"{name} * {cells_per_degree}" for name in (f"prev_{axis}", axis))
        first_border = f"floor(least({start}, {end})) + 1"
        last_border = f"floor(greatest({start}, {end}))"
        fraction = f"(border - {start}) / ({end} - {start})"
        midpoint = f"floor((prev_{other_axis} + ({other_axis} - prev_{other_axis}) * {fraction}) * {cells_per_degree}) + 0.5D"
        grid_coords = {axis: "double(border)", other_axis: midpoint}
        link_fields = ", ".join(
            f"({grid_coords[name]}) / {cells_per_degree} AS link_{name}"
            for name in ("lat", "lon")
        )
        borders = f"IF({first_border} <= {last_border}, sequence({first_border}, {last_border}), array())"
        return f"transform({borders}, border -> struct({link_fields}, {fraction} AS progress))"

    crossings = segments.selectExpr(
        *TRIP_KEY_COLUMNS,
        "local_ts",
        f"inline({build_crossings_sql('lat', 'lon')} || {build_crossings_sql('lon', 'lat')})",
    )
    return crossings.groupBy(*TRIP_KEY_COLUMNS, *_LINK_COLUMNS).agg(
        F.min(struct("local_ts", "progress", *_LINK_COLUMNS)).alias("passed")
    )
