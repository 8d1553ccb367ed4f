"""Ranks, running totals and top-N queries that avoid sorting a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit

from kilotrace.functions.columns import ColumnOrName

# Values are ranked in log-scale buckets with a relative width of about 0.1%.
_BLOCKS_PER_LOG_UNIT = 1024


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_position", row_number)
        .filter(f"_position <= {n}")
        .drop("_position")
    )


def top_n(df: DataFrame, order: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the first ``n`` rows overall, numbered in ``place``. The limit is applied before the window."""
    row_number = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(row_number.alias("place"), "*")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    bucket: Column,
    weight: Column,
    min_exprs: Mapping[str, Column] | None = None,
    labels_df: DataFrame | None = None,
) -> DataFrame:
    """Add ``before``, the cumulative ``weight`` of the key's preceding rows, and the key's ``total``.

    ``bucket`` splits each key into contiguous ranges, so it must be non-decreasing in ``order``. Running
    sums are computed per bucket and offset by the totals of earlier buckets. Keys and buckets must not
    be null. ``min_exprs`` adds the per-key minimum of each expression. ``df`` is read twice.
    ``labels_df`` has one row per key and is joined to the bucket totals to avoid another shuffle of ``df``.
    """
    min_exprs = min_exprs or {}
    key_window = Window.partitionBy(*keys)
    # A non-nullable bucket avoids a null filter on only one branch, so Spark can reuse the shuffles upstream of ``df``.
    bucketed_df = df.withColumns(
        {"_block": coalesce(bucket, lit(0)), "_weight": weight}
    )
    offsets = (
        bucketed_df.groupBy("_block", *keys)
        .agg(
            F.sum("_weight").alias("_weight"),
            *(F.min(expr).alias(name) for name, expr in min_exprs.items()),
        )
        .select(
            "_block",
            *keys,
            _preceding_weight_sum(key_window.orderBy("_block")).alias("_offset"),
            F.sum("_weight").over(key_window).alias("total"),
            *(F.min(name).over(key_window).alias(name) for name in min_exprs),
        )
    )
    if labels_df is not None:
        offsets = offsets.join(labels_df, list(keys))
    bucket_running_sum = _preceding_weight_sum(
        Window.partitionBy("_block", *keys).orderBy(*order)
    )
    return (
        bucketed_df.join(offsets, ["_block", *keys])
        .withColumn("before", col("_offset") + bucket_running_sum)
        .select(
            *df.columns, "before", *offsets.drop("_block", "_offset", *keys).columns
        )
    )


def _preceding_weight_sum(window: WindowSpec) -> Column:
    return coalesce(
        F.sum("_weight").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def log_bucket(value_col: str) -> Column:
    """Return a log-scale bucket of a non-negative column of unknown scale, for :func:`with_running_total`."""
    return F.expr(f"floor(ln(`{value_col}` + 1e-12) * {_BLOCKS_PER_LOG_UNIT})")


def value_ranks(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute exact ranks of a non-negative column, with one row per key and distinct value.

    A value that occurs ``copies`` times has ranks ``before + 1`` to ``before + copies`` out of ``total``.
    Ties are aggregated before the shuffle, so a frequent value such as zero collapses to one row.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    return with_running_total(
        value_counts, keys, [value_col], log_bucket(value_col), col("copies")
    )


def split_into_ntiles(ranks: DataFrame, num_tiles: Column) -> DataFrame:
    """Split the output of :func:`value_ranks` into equal-sized tiles. Tied values may span several tiles.

    Rank ``r`` is assigned to ``part`` ceil(``num_tiles`` * r / ``total``).
    """
    tile_range_sql = "sequence((parts * (before + 1) - 1) div total + 1, (parts * (before + copies) - 1) div total + 1)"
    overlap_sql = "least(before + copies, part * total div parts) - greatest(before, (part - 1) * total div parts)"
    return (
        ranks.withColumn("parts", num_tiles)
        .withColumn("part", explode(F.expr(tile_range_sql)))
        .withColumn("copies", F.expr(overlap_sql))
        .withColumn("before", F.expr("greatest(before, (part - 1) * total div parts)"))
        .filter("copies > 0")
    )
