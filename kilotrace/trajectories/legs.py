"""Segmentation of multi-modal tracks into legs, each with its own emission factor.

The diary lists a trip's modes in order, but not the transition points. A speed distribution is fitted for
each mode from single-leg trips. Each multi-modal track is then split at the points that maximize the
likelihood of its speeds under the declared mode sequence.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    lit,
    ln,
    log1p,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
)

from kilotrace.assumptions import Assumptions
from kilotrace.functions.clock import HOUR_S, to_period_index
from kilotrace.functions.columns import lookup, sum_columns, with_column_once
from kilotrace.functions.modes import (
    LEG_MODES,
    emission_factor,
    non_null_modes,
    mode_category,
)
from kilotrace.operators.kernels import (
    align_to_legs,
    find_block_leg_boundaries,
    build_leg_score_table,
)
from kilotrace.operators.slices import NUM_LANES
from kilotrace.plans.emissions import with_segment_kind
from kilotrace.plans.trips import TRIP_KEY_COLUMNS, deduplicate_trips
from kilotrace.sources.scratch import materialize_table

STEP_S = 45
BLOCK_STEPS = 512

# Speeds are modelled as ln(1 + km/h). These fallback parameters apply to modes with no single-leg trips.
_VAGUE_MEAN, _VAGUE_SPREAD = 3.0, 1.0
_MIN_SPREAD = 0.25
# Log-likelihood penalty for skipping a declared leg, i.e. treating it as not recorded.
_SKIP_PENALTY = 4.0


def trip_leg_emissions(
    segments: DataFrame,
    timed_trips: DataFrame,
    assumptions: Assumptions = Assumptions(),
    block_steps: int = BLOCK_STEPS,
) -> DataFrame:
    """Compute distance and emissions for each recorded leg of every measured multi-modal trip.

    ``leg_no`` is the leg's position in the declared mode sequence; unrecorded legs are omitted.
    ``end_lat`` and ``end_lon`` are where the mode changes or the trip ends. Leg distances sum to the trip's
    measured distance, and ``main_mode_co2_g`` is the CO2 that the weekly metrics attribute to the leg.
    """
    blocks = materialize_table(
        _build_step_blocks(_aggregate_time_steps(segments), timed_trips, block_steps)
    )
    single_leg_steps = blocks.filter("size(legs) = 1").select(
        "legs", explode("log_speeds").alias("log_speed")
    )
    log_likelihood = _fit_speed_model(
        single_leg_steps, list(assumptions.mode_categories)
    )
    scores = flatten(
        transform(
            "log_speeds",
            lambda log_speed: transform(
                "legs", lambda mode: log_likelihood(mode, log_speed)
            ),
        )
    )
    return (
        _assign_legs(
            with_column_once(blocks.filter("size(legs) > 1"), "scores", scores)
        )
        .groupBy(
            *TRIP_KEY_COLUMNS,
            "leg_no",
            "mode",
            mode_category("mode", assumptions.mode_categories).alias("category"),
        )
        .agg(
            expr("min(start_ts) AS start_ts"),
            expr("max(finish.local_ts) AS end_ts"),
            *(
                expr(f"max_by(finish.{axis}, step) AS end_{axis}")
                for axis in ("lat", "lon")
            ),
            *sum_columns("distance_km"),
            expr("sum(co2_g) AS main_mode_co2_g"),
        )
        .withColumn(
            "co2_g",
            col("distance_km")
            * emission_factor("category", assumptions.emission_factors),
        )
    )


def _aggregate_time_steps(segments: DataFrame) -> DataFrame:
    """Aggregate each trip's segments into fixed time steps. GPS jumps count towards distance but not speed."""
    speed_expr = f"try_divide(sum(IF(kind = 'jump', 0, distance_km)), sum(IF(kind = 'jump', 0, duration_s)) / {HOUR_S})"
    return (
        with_segment_kind(segments)
        .groupBy(*TRIP_KEY_COLUMNS, to_period_index("local_ts", STEP_S).alias("step"))
        .agg(
            expr("min(prev_ts) AS start_ts"),
            expr("max(struct(local_ts, lat, lon)) AS finish"),
            expr(f"log1p({speed_expr}) AS log_speed"),
            *sum_columns("distance_km", "co2_g"),
        )
    )


def _build_step_blocks(
    steps: DataFrame, timed_trips: DataFrame, block_steps: int
) -> DataFrame:
    """Group each trip's steps into blocks with ``log_speeds``, ``legs`` and, for multi-leg trips, ``steps``.

    Each trip is replicated to the salt buckets (``lane``) it spans, so the join and aggregation share one shuffle.
    ``whole`` is true if the entire trip falls within a single block.
    """
    first_block, last_block = (
        to_period_index(ts, STEP_S * block_steps)
        for ts in (F.min("start_ts"), F.max("end_ts"))
    )
    block_ranges = (
        timed_trips.groupBy(*TRIP_KEY_COLUMNS)
        .agg(first_block.alias("first"), last_block.alias("last"))
        .filter("first <= last")
    )
    replicated_trips = (
        deduplicate_trips(timed_trips, LEG_MODES)
        .select(*TRIP_KEY_COLUMNS, "trip_complexity", non_null_modes().alias("legs"))
        .filter("trip_complexity = 'Multi' OR size(legs) = 1")
        .join(block_ranges, list(TRIP_KEY_COLUMNS))
        .withColumn(
            "block",
            expr(f"explode(sequence(first, least(last, first + {NUM_LANES - 1})))"),
        )
    )
    salt = expr(f"pmod(block, {NUM_LANES}) AS lane")
    step_detail = expr(
        "IF(size(legs) > 1, struct(step, start_ts, finish, distance_km, co2_g), NULL) AS detail"
    )
    return (
        steps.withColumn("block", expr(f"step div {block_steps}"))
        .select("*", salt)
        .join(
            replicated_trips.select(
                *TRIP_KEY_COLUMNS, salt, "legs", expr("first = last AS whole")
            ).hint("shuffle_hash"),
            [*TRIP_KEY_COLUMNS, "lane"],
        )
        .groupBy(*TRIP_KEY_COLUMNS, "lane", "block", "whole", "legs")
        .agg(
            sort_array(collect_list(struct("step", "log_speed", step_detail))).alias(
                "steps"
            )
        )
        .selectExpr(
            *TRIP_KEY_COLUMNS,
            "block",
            "whole",
            "legs",
            "steps.log_speed AS log_speeds",
            "steps.detail AS steps",
        )
    )


def _fit_speed_model(
    single_leg_steps: DataFrame, modes: list[str]
) -> Callable[[Column, Column], Column]:
    """Fit a speed distribution per mode and return a function mapping (mode, log speed) to a log-likelihood."""
    mode_stats = (
        single_leg_steps.selectExpr("get(legs, 0) AS mode", "log_speed")
        .filter(col("mode").isin(modes) & col("log_speed").isNotNull())
        .groupBy("mode")
        .agg(avg("log_speed"), stddev_pop("log_speed"))
    )
    means = dict.fromkeys(modes, _VAGUE_MEAN)
    stddevs = dict.fromkeys(modes, _VAGUE_SPREAD)
    for mode, mean, stddev in mode_stats.collect():
        means[mode], stddevs[mode] = mean, max(stddev, _MIN_SPREAD)

    def log_likelihood(mode: Column, log_speed: Column) -> Column:
        stddev = coalesce(lookup(mode, stddevs), lit(_VAGUE_SPREAD))
        z_score = (log_speed - coalesce(lookup(mode, means), lit(_VAGUE_MEAN))) / stddev
        # Student's t (four degrees of freedom) tolerates outliers, so a bus at a stop is not classified as walking.
        return coalesce(-ln(stddev) - log1p(F.pow(z_score, 2) / 4) * 2.5, lit(0.0))

    return log_likelihood


def _assign_legs(blocks: DataFrame) -> DataFrame:
    """Assign a ``leg_no`` and ``mode`` to each step based on its ``scores`` for each of the trip's ``legs``.

    To avoid collecting a long track into one row, each block is reduced to a small score table. A trip's tables
    determine the active leg at each block boundary, and the blocks are then aligned independently.
    Single-block trips (``whole``) are aligned directly, without a shuffle.
    """

    def iter_matrices(scores: pa.Array, leg_counts: pa.Array) -> Iterator[np.ndarray]:
        return (
            row.values.to_numpy().reshape(-1, num_legs)
            for row, num_legs in zip(scores, leg_counts.to_pylist())
        )

    @arrow_udf("array<double>")
    def build_score_tables(scores: pa.Array, leg_counts: pa.Array) -> pa.Array:
        return pa.array(
            [
                build_leg_score_table(block, _SKIP_PENALTY).ravel()
                for block in iter_matrices(scores, leg_counts)
            ]
        )

    @arrow_udf("array<long>")
    def find_boundaries(score_tables: pa.Array, leg_counts: pa.Array) -> pa.Array:
        stacked_tables = (
            matrix.reshape(-1, matrix.shape[1] + 1, matrix.shape[1])
            for matrix in iter_matrices(score_tables, leg_counts)
        )
        return pa.array(
            [
                find_block_leg_boundaries(trip_tables, _SKIP_PENALTY)
                for trip_tables in stacked_tables
            ]
        )

    def align_block(
        block: np.ndarray, start_state: int | None, end_state: int | None
    ) -> np.ndarray:
        if start_state is None:
            start_state, end_state = find_block_leg_boundaries(
                build_leg_score_table(block, _SKIP_PENALTY)[np.newaxis], _SKIP_PENALTY
            )
        return align_to_legs(block, _SKIP_PENALTY, start_state, end_state)

    @arrow_udf("array<int>")
    def align_blocks(
        scores: pa.Array,
        leg_counts: pa.Array,
        start_states: pa.Array,
        end_states: pa.Array,
    ) -> pa.Array:
        return pa.array(
            list(
                map(
                    align_block,
                    iter_matrices(scores, leg_counts),
                    start_states.to_pylist(),
                    end_states.to_pylist(),
                )
            )
        )

    scores = col("scores")
    leg_count = size("legs")
    split_trip_blocks = blocks.filter("NOT whole")
    boundaries = (
        split_trip_blocks.withColumn("table", build_score_tables(scores, leg_count))
        .groupBy(*TRIP_KEY_COLUMNS, "legs")
        .agg(sort_array(collect_list(struct("block", "table"))).alias("tables"))
        .withColumn("begun", find_boundaries(flatten("tables.table"), leg_count))
        .selectExpr(
            *TRIP_KEY_COLUMNS,
            "inline(transform(tables, (t, i) -> (t.block, begun[i] AS before, begun[i + 1] AS after)))",
        )
    )
    return (
        split_trip_blocks.join(boundaries, [*TRIP_KEY_COLUMNS, "block"])
        .unionByName(blocks.filter("whole"), allowMissingColumns=True)
        .withColumn("leg", align_blocks(scores, leg_count, "before", "after"))
        .selectExpr(*TRIP_KEY_COLUMNS, "legs", "inline(arrays_zip(steps, leg))")
        .selectExpr(
            *TRIP_KEY_COLUMNS, "leg + 1 AS leg_no", "legs[leg] AS mode", "steps.*"
        )
    )
