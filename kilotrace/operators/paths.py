"""Single-pass metrics for paths of GPS points.

A *stretch* is a partial aggregate of the steps of a path that end in one time slice. There are far
fewer stretches than points, and they roll up to totals per trip, hour, day or person.

Points are ordered by time, latitude, longitude and then by their *labels*, such as the mode. A step
between two points is attributed to the labels of the later point, so a slice has one stretch for
each combination of labels in it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, lead, lit

from kilotrace.functions.clock import seconds_between
from kilotrace.functions.columns import ColumnOrName, nulls_last, sum_columns
from kilotrace.functions.geo import haversine_km
from kilotrace.operators.slices import (
    SLICE_COLUMNS,
    SLICE_ORDER,
    lag_columns,
    slice_window,
)

PATH_POINT_COLUMNS = ("local_ts", "lat", "lon")


def point_columns(prefix: str) -> dict[str, str]:
    """Map ``<prefix>_ts``, ``<prefix>_lat`` and ``<prefix>_lon`` to their source point columns."""
    return {f"{prefix}_ts": "local_ts", f"{prefix}_lat": "lat", f"{prefix}_lon": "lon"}


PREVIOUS = point_columns("prev")
FIRST = point_columns("first")
LAST = point_columns("last")


def path_order(labels: Sequence[str] = ()) -> list[ColumnOrName]:
    """Return the sort keys for a path's points."""
    return [*PATH_POINT_COLUMNS, *nulls_last(*labels)]


def summarize_slices(
    sliced_points: DataFrame,
    keys: Sequence[str],
    labels: Sequence[str] = (),
    extra: Sequence[Column] = (),
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the steps within each slice of each path into one row per slice and label combination.

    The ``first_*`` and ``last_*`` columns are populated on the row containing that endpoint of the slice.
    Slices are independent, so a late-arriving point changes only its own slice's summary.
    ``extra`` aggregates may use ``is_new``, which is false for a duplicate of the previous point;
    among duplicates, it is true for the row that sorts first by ``tiebreak``.
    """
    window = slice_window(keys, path_order([*labels, *tiebreak]))
    steps = sliced_points.withColumns(
        {
            **lag_columns(PREVIOUS, window),
            "closes": lead(lit(False), 1, True).over(window),
        }
    ).withColumns(
        {
            "step_km": haversine_km("prev_lat", "prev_lon", "lat", "lon"),
            "step_s": seconds_between("prev_ts", "local_ts"),
            "is_new": expr(
                "NOT (local_ts <=> prev_ts AND lat <=> prev_lat AND lon <=> prev_lon)"
            ),
        }
    )
    agg_exprs = [
        "count_if(is_new) AS point_count",
        "count_if(step_km > 0) AS segment_count",
        "coalesce(sum(step_km), 0) AS distance_km",
        "max(IF(is_new, step_s, NULL)) AS max_gap_s",
        *(
            f"max(IF(prev_ts IS NULL, {source}, NULL)) AS {name}"
            for name, source in FIRST.items()
        ),
        *(
            f"max(IF(closes, {source}, NULL)) AS {name}"
            for name, source in LAST.items()
        ),
    ]
    return (
        steps.groupBy(*keys, *labels, *SLICE_COLUMNS)
        .agg(*map(expr, agg_exprs), *extra)
        .drop("lane")
    )


def with_entry_step(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``entry_km`` and ``entry_s``, the distance and duration of the step from the previous slice, if any."""
    # Only rows with a slice endpoint must share a window partition; salt the rest to keep them distributed.
    salt = expr(f"IF(first_ts IS NULL AND last_ts IS NULL, {SLICE_ORDER}, NULL)")
    preceding_window = (
        Window.partitionBy(*keys, salt)
        .orderBy(expr(SLICE_ORDER))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prev_point_cols = {
        prev: F.last(last, ignorenulls=True).over(preceding_window)
        for prev, last in zip(PREVIOUS, LAST)
    }
    entry_cols = {
        "entry_km": haversine_km("prev_lat", "prev_lon", "first_lat", "first_lon"),
        "entry_s": seconds_between("prev_ts", "first_ts"),
    }
    return (
        summaries.withColumns(prev_point_cols).withColumns(entry_cols).drop(*PREVIOUS)
    )


def slices_to_stretches(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert slice summaries to stretches by including the step from the previous slice."""
    updated_metrics = {
        "segment_count": expr("segment_count + IF(entry_km > 0, 1, 0)"),
        "distance_km": expr("distance_km + coalesce(entry_km, 0)"),
        "max_gap_s": greatest("max_gap_s", "entry_s"),
    }
    return (
        with_entry_step(summaries, keys)
        .withColumns(updated_metrics)
        .drop("entry_km", "entry_s")
    )


def path_aggregates() -> list[Column]:
    """Return the aggregates that merge consecutive stretches: point count, distance, longest gap and endpoints."""
    return [
        *sum_columns("point_count", "distance_km"),
        expr("max(max_gap_s) AS max_gap_s"),
        *(
            expr(f"min_by({name}, IF(first_ts IS NULL, NULL, {SLICE_ORDER})) AS {name}")
            for name in FIRST
        ),
        *(
            expr(f"max_by({name}, IF(last_ts IS NULL, NULL, {SLICE_ORDER})) AS {name}")
            for name in LAST
        ),
    ]
