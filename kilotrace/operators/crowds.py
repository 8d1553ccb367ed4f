"""Skew handling for time slices with too many rows for one task.

Skew arises from heavily duplicated rows, a stuck logger clock or very high-frequency logging.
Rebalancing unconditionally would cost a second shuffle of all points. Instead, one job inspects a
small sample, and the data is rebalanced only if a skewed slice is found.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    log2,
    pmod,
    rand,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kilotrace.functions.clock import to_period_index
from kilotrace.operators.joins import broadcast_if_small, semi_join, lookup_join
from kilotrace.operators.paths import PATH_POINT_COLUMNS
from kilotrace.operators.slices import SLICE_S, with_partition_hint
from kilotrace.sources.scratch import checkpoint

SKEW_THRESHOLD_ROWS = 200_000

_SAMPLE_RATE = 2e-4
# A row sampled this many times has tens of thousands of duplicates.
_MASS_DRAWS = 5
# Approximate number of splits for a slice at the skew threshold. Larger slices get proportionally more.
_SPLITS_PER_SKEWED_SLICE = 64


def draw_sample(rows: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Sample reproducibly at the rate :func:`rebalance_skewed_slices` expects. ``observation`` counts the input ``rows``."""
    if observation is None:
        return rows.sample(_SAMPLE_RATE, seed=0)
    # Spark materializes every observed row, so unsampled rows are counted without their fields.
    sampled = rows.select(when(rand(seed=0) < _SAMPLE_RATE, struct("*")).alias("drawn"))
    return (
        sampled.observe(observation, F.count("*").alias("rows"))
        .filter("drawn IS NOT NULL")
        .select("drawn.*")
    )


def rebalance_skewed_slices(
    fixes: DataFrame, sample: DataFrame | None = None, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Rebalance fixes for per-slice operations that ignore duplicates, preserving the set of distinct rows.

    A key's slice is skewed if it has at least ``SKEW_THRESHOLD_ROWS`` rows and would fill half a shuffle
    partition. If any slice is skewed, heavily repeated rows are deduplicated and a ``piece`` column splits
    the skewed slices into consecutive ranges of points. The sample affects only partitioning, never
    results. If ``fixes`` is expensive to compute, pass a ``sample`` of it derived from :func:`draw_sample`.
    """
    slice_keys = [*keys, "slice"]
    slice_index = to_period_index("local_ts", SLICE_S)
    sampled = (draw_sample(fixes) if sample is None else sample).select(
        *fixes.columns, slice_index.alias("slice")
    )
    slice_counts = sampled.groupBy(*slice_keys).count()
    max_count, sample_size = slice_counts.selectExpr(
        "coalesce(max(count), 0)", "coalesce(sum(count), 0)"
    ).first()
    threshold = _crowded_draws(
        sample_size, int(fixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    if max_count < threshold:
        return with_partition_hint(fixes, sample_size / _SAMPLE_RATE)

    skewed = checkpoint(
        semi_join(sampled, slice_counts.filter(f"count >= {threshold}"), slice_keys)
        .groupBy(*sampled.columns)
        .count()
    )
    heavy_hitters = skewed.filter(f"count >= {_MASS_DRAWS}").select(*fixes.columns)
    deduplicated = lookup_join(
        fixes, broadcast_if_small(heavy_hitters), fixes.columns, "left_anti"
    ).union(heavy_hitters)

    point = struct(*(name for name in PATH_POINT_COLUMNS if name in fixes.columns))
    split_points = skewed.filter(
        pmod(xxhash64(point), lit(int(threshold))) < _SPLITS_PER_SKEWED_SLICE
    )
    bounds = checkpoint(
        split_points.groupBy(*slice_keys).agg(
            sort_array(collect_list(point)).alias("cuts")
        )
    )
    piece_index = _bisect_right(col("cuts"), point)
    with_bounds = lookup_join(
        deduplicated.withColumn("slice", slice_index),
        broadcast_if_small(bounds),
        slice_keys,
        "left",
    )
    return with_bounds.select(
        *fixes.columns, coalesce(piece_index, lit(0)).alias("piece")
    )


def _bisect_right(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than or equal to ``value`` using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + F.pow(lit(2), bit).cast("int")
        return when(get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            count
        )

    return aggregate(
        sequence(ceil(log2(array_size(sorted_array))), lit(0)), lit(0), advance
    )


def _crowded_draws(sample_size: int, num_partitions: int) -> float:
    return max(SKEW_THRESHOLD_ROWS * _SAMPLE_RATE, sample_size / num_partitions / 2)
