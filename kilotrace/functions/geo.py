"""Distances and grids on a spherical Earth. Positions are latitude and longitude in degrees."""

from pyspark.sql import Column
from pyspark.sql.functions import cos, expr, floor, radians, shiftleft, sin

from kilotrace.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Compute great-circle distance from named columns; exactly 0 for equal positions, null if any input is null."""
    hav_lat, hav_lon = (
        f"pow(sin(({end} - {start}) * (pi() / 360)), 2)"
        for start, end in [(lat1, lat2), (lon1, lon2)]
    )
    half_angle = f"asin(sqrt({hav_lat} + cos(radians({lat1})) * cos(radians({lat2})) * {hav_lon}))"
    # For antipodal points, rounding error can push the sine slightly above 1, where asin returns NaN.
    return expr(f"nanvl({half_angle}, pi() / 2) * {2 * EARTH_RADIUS_KM}D")


def grid_index(degrees: ColumnOrName, cells_per_degree: Column | int) -> Column:
    """Return the grid row or column index of a coordinate. Handles negative coordinates."""
    return floor(as_column(degrees) * cells_per_degree).cast("int")


def grid_cell(
    lat: ColumnOrName,
    lon: ColumnOrName,
    cells_per_degree: Column | int,
    prefix: str = "cell",
) -> list[Column]:
    """Return the ``<prefix>_y`` and ``<prefix>_x`` columns of the grid cell containing a position."""
    return [
        grid_index(lat, cells_per_degree).alias(f"{prefix}_y"),
        grid_index(lon, cells_per_degree).alias(f"{prefix}_x"),
    ]


def cell_key(cell_y: ColumnOrName, cell_x: ColumnOrName) -> Column:
    """Encode a cell as a single long, for use as a graph node id. Keys sort by ``cell_y``, then ``cell_x``."""
    return shiftleft(as_column(cell_y).cast("long"), 32) + as_column(cell_x) + 2**31


def decode_cell_key(key: str, prefix: str = "cell") -> list[Column]:
    """Decode a :func:`cell_key` into ``<prefix>_y`` and ``<prefix>_x`` columns."""
    return [
        expr(f"int({key} >> 32) AS {prefix}_y"),
        expr(f"int(({key} & {2**32 - 1}) - {2**31}) AS {prefix}_x"),
    ]


def cartesian_km(lat: ColumnOrName, lon: ColumnOrName) -> list[Column]:
    """Convert a position to Earth-centred Cartesian coordinates (x, y, z).

    Positions within ``d`` km of each other differ by at most ``d`` on each axis, so a grid on these
    axes supports neighbour search everywhere, including at the poles and across the antimeridian.
    """
    lat, lon = radians(lat), radians(lon)
    xy_radius = cos(lat) * EARTH_RADIUS_KM
    return [xy_radius * cos(lon), xy_radius * sin(lon), sin(lat) * EARTH_RADIUS_KM]
