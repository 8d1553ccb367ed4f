"""Point-in-polygon lookup as an equi-join on a grid."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    lit,
    when,
)

from kilotrace.operators.joins import broadcast_if_small, lookup_join
from kilotrace.sources.scratch import checkpoint

# Approximate number of grid cells per area, chosen so that most cells intersect only one or two areas.
_CELLS_PER_AREA = 100

_IS_RING = "size(boundary) >= 3 AND forall(boundary, c -> abs(c.lat) + abs(c.lon) < double('inf'))"
# Orient edges south to north so that areas sharing an edge get the same side test result, leaving no gaps.
_EDGES = """
    zip_with(boundary, concat(slice(boundary, 2, size(boundary)), slice(boundary, 1, 1)),
             (p, q) -> named_struct('low', least(p, q), 'high', greatest(p, q)))
"""


class AreaIndex:
    """Spatial index that maps each grid cell to its candidate areas and the edges needed to test containment.

    Each point joins at most one index row, so the lookup needs no fan-out or re-aggregation. Rings
    may be concave; rings with nulls or fewer than three vertices are ignored.
    """

    def __init__(self, areas: DataFrame):
        rings = areas.filter(_IS_RING).selectExpr(
            "area_code",
            f"{_EDGES} AS edges",
            "array_min(boundary.lat) AS south",
            "array_max(boundary.lat) AS north",
            "array_min(boundary.lon) AS west",
            "array_max(boundary.lon) AS east",
        )
        count, extent = rings.selectExpr(
            "count(*)", "greatest(max(north) - min(south), max(east) - min(west))"
        ).first()
        self._cell_degrees = (
            extent / (count * _CELLS_PER_AREA) ** 0.5 if extent else 1.0
        )

        cell = self._cell
        row_edges_sql = f"filter(edges, e -> {cell('e.low.lat')} <= _row AND _row <= {cell('e.high.lat')})"
        ray_edges_sql = (
            f"filter(edges, e -> {cell('greatest(e.low.lon, e.high.lon)')} >= _column)"
        )
        is_boundary_cell = expr(
            f"exists(edges, e -> {cell('least(e.low.lon, e.high.lon)')} <= _column)"
        )
        centre = [
            (col(index) + 0.5) * self._cell_degrees for index in ("_row", "_column")
        ]
        cells = (
            rings.withColumn(
                "_row", expr(f"explode(sequence({cell('south')}, {cell('north')}))")
            )
            .withColumn("edges", expr(row_edges_sql))
            .withColumn(
                "_column", expr(f"explode(sequence({cell('west')}, {cell('east')}))")
            )
            .withColumn("edges", expr(ray_edges_sql))
            # A non-boundary cell is either fully outside (dropped) or fully inside (marked by null edges).
            .filter(is_boundary_cell | _contains(col("edges"), *centre))
            .withColumn("edges", when(is_boundary_cell, col("edges")))
            .groupBy("_row", "_column")
            .agg(
                expr(
                    "sort_array(collect_list(struct(area_code, edges))) AS _candidates"
                )
            )
        )
        self._cells = broadcast_if_small(checkpoint(cells))

    def _cell(self, degrees: str) -> str:
        return f"floor({degrees} / {self._cell_degrees}D)"

    def locate(
        self,
        points: DataFrame,
        lat: str = "lat",
        lon: str = "lon",
        output_col: str = "area_code",
    ) -> DataFrame:
        """Add the smallest code of the areas containing each point (boundary inclusive), or null if there is none."""
        gridded_df = points.withColumns(
            {"_row": expr(self._cell(lat)), "_column": expr(self._cell(lon))}
        )
        containing_areas = F.filter(
            "_candidates", lambda area: _contains(area["edges"], col(lat), col(lon))
        )
        return (
            lookup_join(gridded_df, self._cells, ["_row", "_column"], "left")
            .withColumn(output_col, get(containing_areas, 0)["area_code"])
            .drop("_row", "_column", "_candidates")
        )


def _contains(edges: Column, lat: Column, lon: Column) -> Column:
    """Test containment by casting a ray east (even-odd rule).

    For a point on an edge, the accumulator becomes null and stays null, which counts as inside.
    """

    def update_parity(inside: Column, edge: Column) -> Column:
        y1, x1, y2, x2 = (
            edge[end][axis] for end in ("low", "high") for axis in ("lat", "lon")
        )
        cross_product = (x2 - x1) * (lat - y1) - (y2 - y1) * (lon - x1)
        return (
            when((lat < y1) | (lat > y2), inside)
            .when(
                lon.between(least(x1, x2), greatest(x1, x2)) & (cross_product == 0),
                None,
            )
            .otherwise(inside != ((lat < y2) & (cross_product > 0)))
        )

    return coalesce(aggregate(edges, lit(False), update_parity), lit(True))
