"""Stay point detection from GPS fixes."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, greatest, lag, lead

from kilotrace.functions.clock import HOUR_S, MINUTE_S, period_start, to_second_index
from kilotrace.functions.columns import sum_columns
from kilotrace.functions.geo import EARTH_RADIUS_KM, haversine_km
from kilotrace.operators.joins import (
    broadcast_if_small,
    anti_join,
    semi_join,
    lookup_join,
)
from kilotrace.operators.kernels import anchored_runs
from kilotrace.operators.slices import SLICE_ORDER, with_slices
from kilotrace.sources.scratch import checkpoint, materialize_table

BLOCK_FIXES = 250_000

_BLOCK_KEYS = ("id", "block")
_SORT_COLUMNS = ("point_count", "last_s", "lat", "lon")
_RUN_SCHEMA = (
    "id string, block bigint, anchor_s bigint, lat double, lon double, last_s bigint, point_count bigint, "
    "lat_sum double, lon_sum double, seeded boolean"
)


def stay_points(
    fixes: DataFrame,
    radius_km: float = 0.2,
    max_gap_s: int = 6 * HOUR_S,
    min_stay_s: int = 20 * MINUTE_S,
    block_fixes: int = BLOCK_FIXES,
) -> DataFrame:
    """Find runs of a person's fixes that stay within ``radius_km`` of the first fix for at least ``min_stay_s``.

    Run boundaries depend on all earlier fixes, but a long history must not be processed by a single task.
    Each history is split into blocks that are scanned in parallel, assuming each block starts a new run.
    Blocks are then seeded with the run left open by the preceding blocks and rescanned until no seed changes.
    This fixed point is identical to the sequential result. Scans with different seeds converge at the next
    real stop, so one rescan is usually enough, and only people with multiple blocks need it.
    """
    kernel = partial(
        anchored_runs, radius_rad=radius_km / EARTH_RADIUS_KM, min_duration_s=min_stay_s
    )

    def scan_blocks(df: DataFrame) -> DataFrame:
        stretches = _find_candidate_stretches(df, radius_km, max_gap_s, min_stay_s)
        return stretches.sortWithinPartitions(*_BLOCK_KEYS, *_SORT_COLUMNS).mapInArrow(
            kernel, _RUN_SCHEMA
        )

    blocks = _split_into_blocks(fixes, block_fixes)
    runs = materialize_table(scan_blocks(blocks))
    changed_seeds = seeds = materialize_table(_build_seed_runs(runs))
    single_block_runs = anti_join(runs, seeds, ["id"])
    runs = semi_join(runs, seeds, ["id"])
    while not changed_seeds.isEmpty():
        stale_blocks = lookup_join(
            blocks,
            broadcast_if_small(changed_seeds.select(*_BLOCK_KEYS)),
            _BLOCK_KEYS,
            "left_semi",
        )
        runs = checkpoint(
            anti_join(runs, changed_seeds, _BLOCK_KEYS).union(
                scan_blocks(stale_blocks.unionByName(changed_seeds))
            )
        )
        previous_seeds = seeds
        seeds = checkpoint(_build_seed_runs(runs))
        changed_seeds = checkpoint(seeds.subtract(previous_seeds))

    return (
        runs.union(single_block_runs)
        .groupBy("id", "anchor_s", "lat", "lon")
        .agg(
            F.max("last_s").alias("last_s"),
            *sum_columns("point_count", "lat_sum", "lon_sum"),
        )
        .filter(f"last_s - anchor_s >= {min_stay_s}")
        .select(
            "id",
            period_start("anchor_s", 1).alias("arrival_ts"),
            period_start("last_s", 1).alias("departure_ts"),
            "point_count",
            expr("lat_sum / point_count AS lat"),
            expr("lon_sum / point_count AS lon"),
        )
    )


def _split_into_blocks(fixes: DataFrame, block_fixes: int) -> DataFrame:
    """Convert each fix to a single-point run and assign it a block number, keeping each slice in one block."""
    sliced_fixes = materialize_table(
        with_slices(fixes).select(
            "id",
            expr(SLICE_ORDER).alias("slice"),
            to_second_index("local_ts").alias("last_s"),
            "lat",
            "lon",
        )
    )
    slice_offset = F.sum("count").over(Window.partitionBy("id").orderBy("slice")) - col(
        "count"
    )
    slice_blocks = (
        sliced_fixes.groupBy("id", "slice")
        .count()
        .select("id", "slice", floor(slice_offset / block_fixes).alias("block"))
    )
    later_blocks = broadcast_if_small(checkpoint(slice_blocks.filter("block > 0")))
    return lookup_join(sliced_fixes, later_blocks, ["id", "slice"], "left").selectExpr(
        "id",
        "coalesce(block, 0) AS block",
        "last_s AS anchor_s",
        "lat",
        "lon",
        "last_s",
        "1L AS point_count",
    )


def _find_candidate_stretches(
    df: DataFrame, radius_km: float, max_gap_s: int, min_stay_s: int
) -> DataFrame:
    """Return the fixes that need scanning, labeled with a ``stretch`` number.

    A fix starts a new run regardless of the anchor if it follows a gap longer than ``max_gap_s``, or if it is
    more than one radius from the previous fix and more than two radii from either of the previous two fixes.
    A stretch between two such boundaries that is shorter than ``min_stay_s`` cannot contain a stay, so it is
    filtered out in the JVM and never sent to Python.
    """
    block_window = Window.partitionBy(*_BLOCK_KEYS).orderBy(*_SORT_COLUMNS)
    stretch_window = Window.partitionBy(*_BLOCK_KEYS, "stretch")
    lag_columns = {
        f"{axis}_{offset}": lag(axis, offset).over(block_window)
        for axis in ("lat", "lon")
        for offset in (1, 2)
    }
    lag1_radii, lag2_radii = (
        haversine_km(f"lat_{offset}", f"lon_{offset}", "lat", "lon") / radius_km
        for offset in (1, 2)
    )
    is_far = (lag1_radii > 1.0001) & (greatest(lag1_radii, lag2_radii) > 2.0001)
    stretch_id = count_if(is_far | expr(f"last_s - prev_s > {max_gap_s}")).over(
        block_window
    )
    is_block_boundary = (
        col("prev_s").isNull() | lead("last_s").over(block_window).isNull()
    )
    duration_s = F.max("last_s").over(stretch_window) - F.min("last_s").over(
        stretch_window
    )
    return (
        df.withColumns({"prev_s": lag("last_s").over(block_window), **lag_columns})
        .withColumns({"stretch": stretch_id, "at_an_end": is_block_boundary})
        .withColumn(
            "matters",
            F.max("at_an_end").over(stretch_window) | (duration_s >= min_stay_s),
        )
        .filter("matters")
        .select(
            *_BLOCK_KEYS, "stretch", "anchor_s", "lat", "lon", "last_s", "point_count"
        )
    )


def _build_seed_runs(runs: DataFrame) -> DataFrame:
    """Build a seed row for the run that is open at the start of each block, except a person's first block.

    A block that starts no new run propagates its seed, so a stay can span many blocks in a single iteration.
    """
    block_end_states = runs.groupBy(*_BLOCK_KEYS).agg(
        expr("max(IF(seeded, NULL, struct(anchor_s, lat, lon))) AS anchor"),
        expr("max(last_s) AS last_s"),
    )
    preceding_window = (
        Window.partitionBy("id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        block_end_states.withColumns(
            {name: F.max(name).over(preceding_window) for name in ("anchor", "last_s")}
        )
        .filter("anchor IS NOT NULL")
        .selectExpr(*_BLOCK_KEYS, "anchor.*", "last_s", "0L AS point_count")
    )
