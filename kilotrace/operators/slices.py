"""Time-based partitioning that distributes the history of one person or trip across tasks.

A *slice* is a 15-minute time bucket. Window functions run within each slice, and only a slice's first
and last rows are used to connect the slices of a key. A task therefore processes either one slice of
a key or up to two boundary rows per slice, never the key's whole history.

A *lane* is the slice index modulo ``NUM_LANES``, a cycle of about six weeks. An interval of any length
spans at most ``NUM_LANES`` lanes, which bounds its replication in an interval join.

A skewed slice that is too large for one task is split into *pieces*, which are then treated as separate
slices; see :mod:`kilotrace.operators.crowds`.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import expr, lag, lead, lit, struct

from kilotrace.functions.clock import to_period_index
from kilotrace.functions.columns import ColumnOrName

SLICE_S = 900
NUM_LANES = 4096
ROWS_PER_TASK = 500_000

SLICE_COLUMNS = ("slice", "lane", "piece")
# Sort key that orders by slice, then by piece.
SLICE_ORDER = "shiftleft(slice, 31) + piece"


def with_slices(frame: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """Add the ``SLICE_COLUMNS`` derived from ``local_ts``."""
    return with_pieces(with_slice_join_keys(frame, slice_s))


def with_slice_join_keys(frame: DataFrame, slice_s: int = SLICE_S) -> DataFrame:
    """Add only the join keys ``slice`` and ``lane``. Call :func:`with_pieces` after the join."""
    return with_lane(frame.withColumn("slice", to_period_index("local_ts", slice_s)))


def with_lane(frame: DataFrame) -> DataFrame:
    # Keep the join key non-nullable, or Spark evaluates it again for a null filter before the join.
    return frame.withColumn("lane", expr(f"coalesce(pmod(slice, {NUM_LANES}), 0)"))


def with_pieces(frame: DataFrame) -> DataFrame:
    """Salt ``lane`` with ``piece`` to spread split slices across tasks, or set ``piece`` to 0 if none are split."""
    return (
        frame.withColumn("lane", expr("lane + piece"))
        if has_split_slices(frame)
        else frame.withColumn("piece", lit(0))
    )


def has_split_slices(fixes: DataFrame) -> bool:
    """Return whether rebalancing has split skewed slices of ``fixes`` into pieces."""
    return "piece" in fixes.columns


def with_partition_hint(fixes: DataFrame, rows: float) -> DataFrame:
    """Store the partition count needed for ``rows`` rows in ``local_ts`` metadata, if above the default parallelism."""
    num_partitions = math.ceil(rows / ROWS_PER_TASK)
    if num_partitions <= fixes.sparkSession.sparkContext.defaultParallelism:
        return fixes
    return fixes.withMetadata("local_ts", {"tasks": num_partitions})


def get_partition_hint(fixes: DataFrame) -> int | None:
    """Return the partition count stored by :func:`with_partition_hint`, if any."""
    return fixes.schema["local_ts"].metadata.get("tasks")


def slice_window(keys: Sequence[str], order: Sequence[ColumnOrName]) -> WindowSpec:
    """Return a window partitioned by slice and key. It needs no extra shuffle after an interval join."""
    return Window.partitionBy(*SLICE_COLUMNS, *keys).orderBy(*order)


def lag_columns(
    source_cols: Mapping[str, str], window: WindowSpec
) -> dict[str, Column]:
    """Build ``lag`` expressions from a mapping of output names to source columns."""
    return {name: lag(source).over(window) for name, source in source_cols.items()}


def deduplicate_within_slice(
    sliced_df: DataFrame,
    keys: Sequence[str],
    subset: Sequence[str],
    then: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate on ``subset`` per key and slice, keeping the first row ordered by ``then``. Adds no shuffle."""
    dedup_key = struct(*subset)
    is_duplicate = dedup_key.eqNullSafe(
        lag(dedup_key).over(slice_window(keys, [*subset, *then]))
    )
    return (
        sliced_df.withColumn("_repeated", is_duplicate)
        .filter("NOT _repeated")
        .drop("_repeated")
    )


def with_lag_across_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    source_cols: Mapping[str, str],
) -> DataFrame:
    """Apply ``lag`` across all rows of a key without putting them in a single window partition.

    ``order`` must start with the timestamp used for slicing. ``source_cols`` maps each output column to
    the column to lag. The output columns are null on the first row of a key.
    """
    within_slice_window = slice_window(keys, order)
    flagged_df = sliced_df.withColumns(
        {
            **lag_columns(source_cols, within_slice_window),
            "_opens": lag(lit(False), 1, True).over(within_slice_window),
            "_closes": lead(lit(False), 1, True).over(within_slice_window),
        }
    )
    boundary_window = Window.partitionBy(*keys).orderBy(expr(SLICE_ORDER), "_closes")
    first_rows = (
        flagged_df.filter("_opens OR _closes")
        .withColumns(lag_columns(source_cols, boundary_window))
        .filter("_opens")
    )
    return (
        flagged_df.filter("NOT _opens")
        .unionByName(first_rows)
        .drop("_opens", "_closes")
    )
