"""Track resampling, smoothing and simplification. Long tracks are distributed across multiple tasks."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    get,
    lead,
    lit,
    sort_array,
    struct,
)

from kilotrace.functions.clock import MINUTE_S, period_start, to_second_index
from kilotrace.functions.geo import haversine_km
from kilotrace.operators.kernels import simplify_lines
from kilotrace.operators.paths import PATH_POINT_COLUMNS
from kilotrace.operators.ranking import top_n_per_key, with_running_total
from kilotrace.operators.slices import (
    SLICE_ORDER,
    deduplicate_within_slice,
    has_split_slices,
    with_lag_across_slices,
)
from kilotrace.plans.matching import inner_join_trips
from kilotrace.plans.points import FIX_COLUMNS
from kilotrace.plans.trips import TRIP_KEY_COLUMNS

METRES_PER_DEGREE = 111195
BLOCK_POINTS = 50_000

# Number of points on each side of the centre of the rolling median window.
_MEDIAN_HALF_WINDOW = 2


def resample_tracks(
    fixes: DataFrame, timed_trips: DataFrame, max_gap_s: int = 300
) -> DataFrame:
    """Resample each track to one position per whole minute.

    Positions are interpolated linearly across gaps of up to ``max_gap_s`` and never extrapolated. Fixes
    in the same second are deduplicated, keeping the one with the lowest latitude, then longitude.
    """
    if has_split_slices(fixes):
        # Fixes in the same second may span several pieces of a slice. Keeping one per second also removes the skew.
        fixes = top_n_per_key(
            fixes.select(*FIX_COLUMNS), ["local_ts", "id"], ["lat", "lon"]
        )
    deduplicated_fixes = deduplicate_within_slice(
        inner_join_trips(fixes, timed_trips, labels=()),
        TRIP_KEY_COLUMNS,
        ["local_ts"],
        then=["lat", "lon"],
    )
    lag_columns = {"prev_s": "own_s", "prev_lat": "lat", "prev_lon": "lon"}
    lagged_fixes = with_lag_across_slices(
        deduplicated_fixes.withColumn("own_s", to_second_index("local_ts")),
        TRIP_KEY_COLUMNS,
        ["local_ts"],
        lag_columns,
    )

    # Each fix covers the interval since the previous fix, or only its own second if the gap exceeds max_gap_s.
    interval_start_s = f"IF(own_s - prev_s <= {max_gap_s}, prev_s, own_s - 1)"
    minute_grid = (
        lagged_fixes.selectExpr(
            "*",
            f"{interval_start_s} div {MINUTE_S} + 1 AS first_minute",
            f"own_s div {MINUTE_S} AS last_minute",
        )
        .filter("first_minute <= last_minute")
        .withColumn("minute", expr("explode(sequence(first_minute, last_minute))"))
        .withColumn("interpolated", expr(f"minute * {MINUTE_S} <> own_s"))
    )
    fraction_expr = f"(minute * {MINUTE_S} - prev_s) / (own_s - prev_s)"
    position_exprs = [
        expr(
            f"IF(interpolated, prev_{axis} + ({axis} - prev_{axis}) * {fraction_expr}, {axis}) AS {axis}"
        )
        for axis in ("lat", "lon")
    ]
    return minute_grid.select(
        *TRIP_KEY_COLUMNS,
        period_start("minute", MINUTE_S).alias("minute_ts"),
        *position_exprs,
        "interpolated",
    )


def number_points(
    track_points: DataFrame, labels: DataFrame | None = None, **min_exprs: Column
) -> DataFrame:
    """Add a 1-based ``point_no`` per track, the track's point count (``total``), per-track minima and ``labels``."""
    running_counts = with_running_total(
        track_points,
        TRIP_KEY_COLUMNS,
        PATH_POINT_COLUMNS,
        expr(SLICE_ORDER),
        lit(1),
        min_exprs,
        labels,
    )
    added_columns = running_counts.drop(*track_points.columns, "before").columns
    return running_counts.selectExpr(
        *TRIP_KEY_COLUMNS, "before + 1 AS point_no", *PATH_POINT_COLUMNS, *added_columns
    )


def smooth_tracks(
    track_points: DataFrame, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Smooth positions with a five-point rolling median whose window shrinks near the ends of the track.

    Tracks are split into blocks. Points near a boundary are replicated to the adjacent block to complete its windows.
    """
    half_window = _MEDIAN_HALF_WINDOW
    block_ids_expr = f"sequence((point_no - {half_window}) div {block_points}, (point_no + {half_window}) div {block_points})"
    block_window = Window.partitionBy(*TRIP_KEY_COLUMNS, "block").orderBy("point_no")
    return (
        number_points(track_points)
        .withColumn("block", explode(expr(block_ids_expr)))
        .withColumn(
            "reach", expr(f"int(least({half_window}, point_no - 1, total - point_no))")
        )
        .withColumns(
            {
                f"median_{axis}": _running_median(axis, block_window)
                for axis in ("lat", "lon")
            }
        )
        .filter(f"block = point_no div {block_points}")
        .withColumn("shift_km", haversine_km("lat", "lon", "median_lat", "median_lon"))
        .selectExpr(
            *TRIP_KEY_COLUMNS,
            "point_no",
            "local_ts",
            "median_lat AS lat",
            "median_lon AS lon",
            "shift_km",
        )
    )


def _running_median(axis: str, window: WindowSpec) -> Column:
    window_values = array(
        *(
            lead(axis, offset).over(window)
            for offset in range(-_MEDIAN_HALF_WINDOW, _MEDIAN_HALF_WINDOW + 1)
        )
    )
    centred_values = F.slice(
        window_values, expr(f"{_MEDIAN_HALF_WINDOW + 1} - reach"), expr("2 * reach + 1")
    )
    return get(sort_array(centred_values), "reach")


def simplify_tracks(
    track_points: DataFrame, tolerance_m: float = 25.0, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Simplify tracks with Douglas-Peucker, dropping points within ``tolerance_m`` of the simplified line.

    Distances use an equirectangular projection at the track's first latitude. Long tracks are simplified in
    blocks, which retains both endpoints of every block and preserves the tolerance guarantee.
    """
    numbered_points = number_points(track_points, origin=struct("local_ts", "lat"))
    projected_points = (
        numbered_points.selectExpr(
            *TRIP_KEY_COLUMNS,
            "point_no",
            *PATH_POINT_COLUMNS,
            f"lon * {METRES_PER_DEGREE} * cos(radians(origin.lat)) AS x",
            f"point_no = total OR point_no % {block_points} = 0 AS closes",
        )
        .repartition(*TRIP_KEY_COLUMNS, expr(f"(point_no - 1) div {block_points}"))
        .sortWithinPartitions(*TRIP_KEY_COLUMNS, "point_no")
        .withColumn("y", expr(f"lat * {METRES_PER_DEGREE}"))
    )
    return projected_points.mapInArrow(
        partial(simplify_lines, tolerance=tolerance_m), projected_points.schema
    ).drop("x", "y", "closes")
