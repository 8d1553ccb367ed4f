"""Divide the region into contiguous basins that contain most of their own trips.

The method follows that of travel-to-work areas (Smart, 1974). Every cell starts as a basin. A basin that is
too small, or whose self-containment is too low, merges with its most strongly connected neighbour. All such
basins merge at once, so their number at least halves with every iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from kilotrace.functions.columns import sum_columns
from kilotrace.functions.geo import cell_key, decode_cell_key
from kilotrace.operators.components import connected_components, relabel_nodes
from kilotrace.operators.joins import lookup_join
from kilotrace.sources.scratch import materialize_table
from kilotrace.spatial.flows import cell_flows

_NEIGHBOUR_OFFSETS = ((0, 1), (1, 0), (0, -1), (-1, 0))


def mobility_basins(
    tracks: DataFrame,
    cells_per_degree: int = 50,
    min_containment: float = 0.5,
    min_trip_ends: int = 50,
    buffer_cells: int = 2,
) -> DataFrame:
    """Return one row per cell within ``buffer_cells`` of a track endpoint, with its basin and the basin's metrics.

    A basin's cells are 4-connected, and the busiest one identifies it. Its ``containment``, the share of its
    trip ends whose other end is also in the basin, exceeds ``min_containment``, and it has at least
    ``min_trip_ends``. A basin that fails either threshold but has no neighbour to merge with is an ``outlier``.
    Each trip's CO2 is split between its origin and destination basins.
    """
    bidirectional_edges = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    measures = ("trips AS trip_ends", "co2_g / 2000 AS co2_kg", "0L AS border")
    flows = materialize_table(
        cell_flows(tracks, cells_per_degree).selectExpr(bidirectional_edges, *measures)
    )
    cells = _with_gaps_filled(
        flows.groupBy(expr("source AS cell")).agg(*sum_columns("trip_ends")),
        buffer_cells,
    )
    borders = _adjacent_cells(cells).join(
        cells.selectExpr("cell", "source AS target"), "cell"
    )
    edges = flows.union(borders.selectExpr("source", "target", "0L", "0D", "1L"))

    fails_thresholds = (
        f"(containment <= {min_containment} OR basin_trip_ends < {min_trip_ends})"
    )
    while True:
        edges = materialize_table(
            edges.groupBy("source", "target").agg(
                *sum_columns("trip_ends", "co2_kg", "border")
            )
        )
        basins = materialize_table(_summarize_basins(edges))
        components = connected_components(
            _select_merge_targets(edges, basins.filter(fails_thresholds), basins)
        )
        if components.isEmpty():
            break
        cells = relabel_nodes(cells, "source", components)
        edges = relabel_nodes(
            relabel_nodes(edges, "source", components), "target", components
        )

    cells = materialize_table(cells)
    cell_stats = cells.groupBy("source").agg(
        expr("max(struct(trip_ends, cell)).cell AS core"),
        expr("count(*) AS basin_cells"),
    )
    return lookup_join(cells, cell_stats.join(basins, "source"), ["source"]).select(
        *decode_cell_key("cell"),
        "trip_ends",
        *decode_cell_key("core", "basin"),
        "basin_cells",
        "basin_trip_ends",
        "containment",
        "basin_co2_kg",
        expr(f"{fails_thresholds} AS outlier"),
    )


def _adjacent_cells(cells: DataFrame) -> DataFrame:
    """Return each ``cell`` that shares a side with a cell of the basin ``source``."""
    neighbour_keys = [
        cell_key(col("cell_y") + dy, col("cell_x") + dx)
        for dy, dx in _NEIGHBOUR_OFFSETS
    ]
    return cells.select("source", *decode_cell_key("cell")).select(
        "source", explode(array(*neighbour_keys)).alias("cell")
    )


def _with_gaps_filled(cells: DataFrame, buffer_cells: int) -> DataFrame:
    """Expand each cell's basin into adjacent empty cells, one ring at a time so that it stays contiguous."""
    cells = cells.withColumn("source", col("cell"))
    for _ in range(buffer_cells):
        empty_neighbours = _adjacent_cells(cells).join(
            cells.select("cell"), "cell", "left_anti"
        )
        cells = materialize_table(
            cells.union(empty_neighbours.groupBy("cell").agg(lit(0), F.min("source")))
        )
    return cells


def _summarize_basins(edges: DataFrame) -> DataFrame:
    return edges.groupBy("source").agg(
        expr("sum(trip_ends) AS basin_trip_ends"),
        expr("sum(IF(source = target, trip_ends, 0)) / sum(trip_ends) AS containment"),
        expr("sum(co2_kg) AS basin_co2_kg"),
    )


def _select_merge_targets(
    edges: DataFrame, basins_to_merge: DataFrame, basins: DataFrame
) -> DataFrame:
    """Select the most strongly connected neighbour of each basin in ``basins_to_merge``.

    Flows are normalized by the neighbour's trip ends so that the central basin does not absorb all the others.
    """
    adjacent = lookup_join(
        edges.filter("source <> target AND border > 0"),
        basins_to_merge,
        ["source"],
        "left_semi",
    )
    candidates = lookup_join(
        adjacent, basins.selectExpr("source AS target", "basin_trip_ends"), ["target"]
    )
    return candidates.groupBy("source").agg(
        expr("max((trip_ends / basin_trip_ends, border, target)).target AS target")
    )
