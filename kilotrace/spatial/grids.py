"""Aggregations on latitude/longitude grids with an integer number of cells per degree."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from kilotrace.functions.columns import sum_columns
from kilotrace.functions.geo import grid_cell
from kilotrace.sources.scratch import checkpoint


def aggregate_segments(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the segment count, exact distinct count of people, total distance and total CO2 per key."""
    counts = (expr("count(*) AS segment_count"), expr("count(DISTINCT id) AS people"))
    return segments.groupBy(*keys).agg(*counts, *sum_columns("distance_km", "co2_g"))


def emission_grid(
    segments: DataFrame, resolutions: Sequence[int] = (10, 100, 1000)
) -> DataFrame:
    """Aggregate emissions per cell at each resolution (``cells_per_degree``), assigning segments by end point."""
    with_resolution = segments.withColumn(
        "cells_per_degree", explode(lit(list(resolutions)))
    )
    with_cell = with_resolution.select(
        "*", *grid_cell("lat", "lon", col("cells_per_degree"))
    )
    return aggregate_segments(with_cell, ["cells_per_degree", "cell_y", "cell_x"])


def cell_visitors(
    points: DataFrame, cells_per_degree: int = 100, sketch_bits: int = 12
) -> DataFrame:
    """Count points and estimate distinct people per cell, for each month and overall (``period`` is ``all``).

    People are counted with HyperLogLog sketches, whose relative error is about 1.6% at 12 bits. The
    overall estimate merges the monthly sketches, so the points are scanned only once.
    """
    month = expr("left(string(to_date(local_ts)), 7) AS month")
    monthly = points.groupBy(*grid_cell("lat", "lon", cells_per_degree), month).agg(
        count("*").alias("point_count"),
        hll_sketch_agg("id", sketch_bits).alias("sketch"),
    )
    return (
        monthly.withColumn("period", expr("explode(array(month, 'all'))"))
        .groupBy("cell_y", "cell_x", "period")
        .agg(
            *sum_columns("point_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("people"),
        )
    )


def busy_links(
    segments: DataFrame, cells_per_degree: int = 100, support_denominator: int = 1000
) -> DataFrame:
    """Return the links that account for at least ``1 / support_denominator`` of all cell-to-cell transitions.

    There are far fewer links than segments and they are partially aggregated before the shuffle, so no
    sketch is needed and the counts are exact.
    """
    origin = grid_cell("prev_lat", "prev_lon", cells_per_degree, "from")
    target = grid_cell("lat", "lon", cells_per_degree, "to")
    transitions = segments.select(*origin, *target).filter(
        "from_y <> to_y OR from_x <> to_x"
    )
    link_counts = checkpoint(
        transitions.groupBy(*transitions.columns).agg(count("*").alias("passages"))
    )
    total = link_counts.agg(F.sum("passages")).scalar()
    return link_counts.withColumn("total_passages", total).filter(
        f"passages * {support_denominator} >= total_passages"
    )
