"""Origin-destination flows between grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr

from kilotrace.functions.columns import sum_columns
from kilotrace.functions.geo import cell_key, decode_cell_key, grid_cell
from kilotrace.operators.components import connected_components, relabel_nodes
from kilotrace.operators.joins import lookup_join
from kilotrace.operators.pagerank import pagerank
from kilotrace.sources.scratch import checkpoint

# (dy, dx) offsets to four of a cell's eight neighbours. Adjacency is symmetric, so the rest are redundant.
_FORWARD_NEIGHBOURS = ((0, 1), (1, -1), (1, 0), (1, 1))


def cell_flows(tracks: DataFrame, cells_per_degree: int) -> DataFrame:
    """Aggregate ``trips`` and ``co2_g`` by ``source`` and ``target`` cell key."""
    source = cell_key(*grid_cell("first_lat", "first_lon", cells_per_degree)).alias(
        "source"
    )
    target = cell_key(*grid_cell("last_lat", "last_lon", cells_per_degree)).alias(
        "target"
    )
    return tracks.groupBy(source, target).agg(
        count("*").alias("trips"), *sum_columns("co2_g")
    )


def cell_flow_rank(
    tracks: DataFrame, cells_per_degree: int = 100, iterations: int = 20
) -> DataFrame:
    """Compute each cell's PageRank in the graph of trips between different cells."""
    edges = cell_flows(tracks, cells_per_degree).filter("source <> target")
    return pagerank(
        edges.selectExpr("source", "target", "trips AS weight"), iterations
    ).select(
        *decode_cell_key("node"),
        expr("out_weight AS departures"),
        expr("in_weight AS arrivals"),
        "score",
    )


def destination_hotspots(
    tracks: DataFrame, cells_per_degree: int = 200, min_people: int = 3
) -> DataFrame:
    """Return the cells where at least ``min_people`` end a trip, each labelled with its contiguous hotspot."""
    busy_cells = checkpoint(
        tracks.groupBy(*grid_cell("last_lat", "last_lon", cells_per_degree))
        .agg(expr("count(*) AS arrivals"), expr("count(DISTINCT id) AS people"))
        .filter(f"people >= {min_people}")
        .withColumn("hotspot", cell_key("cell_y", "cell_x"))
    )
    neighbour_keys = [
        cell_key(expr(f"cell_y + {dy}"), expr(f"cell_x + {dx}"))
        for dy, dx in _FORWARD_NEIGHBOURS
    ]
    edges = busy_cells.select(
        expr("hotspot AS source"), explode(array(*neighbour_keys)).alias("target")
    ).join(busy_cells.selectExpr("hotspot AS target"), "target", "left_semi")
    cells = checkpoint(
        relabel_nodes(busy_cells, "hotspot", connected_components(edges))
    )
    hotspots = cells.groupBy("hotspot").agg(
        F.min(cell_key("cell_y", "cell_x")).alias("first_cell"),
        expr("count(*) AS hotspot_cells"),
        expr("sum(arrivals) AS hotspot_arrivals"),
    )
    return lookup_join(cells, hotspots, ["hotspot"]).select(
        "cell_y",
        "cell_x",
        "arrivals",
        "people",
        *decode_cell_key("first_cell", "hotspot"),
        "hotspot_cells",
        "hotspot_arrivals",
    )
