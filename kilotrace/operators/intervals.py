"""Range join between events and the closed time intervals of the same person."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, least, sequence

from kilotrace.functions.clock import to_period_index
from kilotrace.operators.joins import broadcast_if_small
from kilotrace.operators.slices import (
    NUM_LANES,
    SLICE_S,
    get_partition_hint,
    with_lane,
    with_pieces,
    with_slice_join_keys,
)


def join_intervals(
    events: DataFrame,
    intervals: DataFrame,
    how: str = "inner",
    *,
    may_broadcast: bool = False,
) -> DataFrame:
    """Join each event (``id``, ``local_ts``) to every interval (``id``, ``start_ts``, ``end_ts``) containing it.

    Both bounds are inclusive, and an interval that ends before it starts matches nothing. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``. The result includes the events' slice columns.

    The join keys are id and lane, so a hot id is spread over up to ``NUM_LANES`` tasks and an event is
    compared only with intervals that overlap its lane. Each event has one lane, so no pair is duplicated.

    By default both sides are shuffled, which adds no cost when a per-slice operation follows. With
    ``may_broadcast``, the intervals are sized first and broadcast if small. Without it, rebalanced events
    are repartitioned according to their row count, so the sort size per task does not grow with the input.
    """
    first_slice = to_period_index("start_ts", SLICE_S)
    last_slice = to_period_index("end_ts", SLICE_S)
    overlapping_slices = explode(
        sequence(first_slice, least(last_slice, first_slice + (NUM_LANES - 1)))
    )
    by_lane = (
        with_lane(
            intervals.filter("start_ts <= end_ts").withColumn(
                "slice", overlapping_slices
            )
        )
        .drop("slice")
        .withColumnsRenamed({"id": "_id", "lane": "_lane"})
    )
    events = with_slice_join_keys(events)
    if not may_broadcast and (num_partitions := get_partition_hint(events)):
        events = events.withMetadata("local_ts", {"tasks": 0}).repartition(
            num_partitions, "lane", "id"
        )
        by_lane = by_lane.repartition(num_partitions, "_lane", "_id")
    by_lane = broadcast_if_small(by_lane) if may_broadcast else by_lane.hint("merge")
    condition = expr(
        "lane = _lane AND id = _id AND local_ts >= start_ts AND local_ts <= end_ts"
    )
    return with_pieces(events.join(by_lane, condition, how).drop("_id", "_lane"))
