"""Consistency checks within the trip diary and against the GPS data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, count_distinct, expr, lag, lit, to_date

from kilotrace.functions.clock import (
    HOUR_S,
    to_period_index,
    to_second_index,
    seconds_between,
)
from kilotrace.functions.columns import percent, sum_columns
from kilotrace.functions.parsing import parse_local_timestamp
from kilotrace.operators.intervals import join_intervals
from kilotrace.operators.joins import lookup_join, adaptive_semi_join
from kilotrace.operators.ranking import value_ranks, with_running_total
from kilotrace.operators.slices import (
    SLICE_COLUMNS,
    SLICE_S,
    deduplicate_within_slice,
    slice_window,
)
from kilotrace.plans.trips import TRIP_KEY_COLUMNS, restrict_to_cohort
from kilotrace.sources.scratch import checkpoint


def overlapping_trips(diary: DataFrame, points: DataFrame) -> DataFrame:
    """Find each person's overlapping trip pairs (bounds inclusive) and count the GPS points they share.

    Two trips overlap if and only if the later start falls within the other trip. An interval join on
    start times finds those pairs without comparing all pairs of trips.
    """
    intervals = diary.filter("start_ts <= end_ts").select(
        *TRIP_KEY_COLUMNS, "start_ts", "end_ts"
    )
    starts = intervals.selectExpr(
        "id", "tripkey AS later_key", "start_ts AS local_ts", "end_ts AS later_end"
    )
    pairs = checkpoint(
        join_intervals(starts, intervals)
        .filter("start_ts < local_ts OR tripkey < later_key")
        .selectExpr(
            "id",
            "least(tripkey, later_key) AS tripkey_a",
            "greatest(tripkey, later_key) AS tripkey_b",
            "local_ts AS start_ts",
            "least(end_ts, later_end) AS end_ts",
        )
    )
    join_keys = ["id", "start_ts", "end_ts"]
    return lookup_join(
        pairs, _count_points(pairs.select(*join_keys).distinct(), points), join_keys
    ).select(
        "id",
        "tripkey_a",
        "tripkey_b",
        col("start_ts").alias("overlap_start"),
        col("end_ts").alias("overlap_end"),
        seconds_between("start_ts", "end_ts").alias("overlap_s"),
        "shared_points",
    )


def _count_points(intervals: DataFrame, points: DataFrame) -> DataFrame:
    """Count points per interval as the difference between the running counts at its end and start.

    Each point is processed once, regardless of how many intervals contain it.
    """
    matched = join_intervals(
        points.select("id", "local_ts"), intervals, "left_semi", may_broadcast=True
    )
    ts_counts = checkpoint(
        matched.groupBy("id", "local_ts").agg(
            count("*").alias("copies"), lit(0).alias("side")
        )
    )
    endpoints = intervals.selectExpr(
        "*", "stack(2, start_ts, -1, end_ts, 1) AS (local_ts, side)", "0L AS copies"
    )
    events = endpoints.unionByName(ts_counts, allowMissingColumns=True)
    cumulative = with_running_total(
        events,
        ["id"],
        ["local_ts", "side"],
        to_period_index("local_ts", SLICE_S),
        col("copies"),
    )
    return (
        cumulative.filter("side <> 0")
        .groupBy(*intervals.columns)
        .agg(expr("sum(side * before) AS shared_points"))
    )


def trip_gps_coverage(
    diary: DataFrame, fix_times: DataFrame, max_gap_s: int = 60
) -> DataFrame:
    """Compute GPS coverage per trip. Gaps of up to ``max_gap_s`` seconds between fixes count as covered."""
    intervals = diary.filter("start_ts < end_ts").select(
        *TRIP_KEY_COLUMNS, "start_ts", "end_ts"
    )
    gap_stats = _summarize_gaps(
        deduplicate_within_slice(
            join_intervals(fix_times, intervals), TRIP_KEY_COLUMNS, ["local_ts"]
        ),
        max_gap_s,
    )
    duration_columns = {
        "declared_s": seconds_between("start_ts", "end_ts"),
        "lead_s": col("first_s") - to_second_index("start_ts"),
        "tail_s": to_second_index("end_ts") - col("last_s"),
    }
    covered_expr = f"covered_s + {_zero_if_over_limit('lead_s', max_gap_s)} + {_zero_if_over_limit('tail_s', max_gap_s)}"
    return (
        intervals.join(gap_stats, list(TRIP_KEY_COLUMNS), "left")
        .withColumns(duration_columns)
        .select(
            *TRIP_KEY_COLUMNS,
            "declared_s",
            expr("coalesce(fix_count, 0) AS fix_count"),
            expr(
                "coalesce(greatest(longest_s, lead_s, tail_s), declared_s) AS longest_silence_s"
            ),
            percent(expr(f"coalesce({covered_expr}, 0)"), "declared_s").alias(
                "covered_pct"
            ),
        )
    )


def _summarize_gaps(fix_times: DataFrame, max_gap_s: int) -> DataFrame:
    """Aggregate the gaps between each trip's fixes in two stages: within time slices, then across them."""
    agg_exprs = (
        "sum(fix_count) AS fix_count",
        "min(first_s) AS first_s",
        "max(last_s) AS last_s",
        "max(greatest(longest_s, gap_s)) AS longest_s",
        f"sum(covered_s + {_zero_if_over_limit('gap_s', max_gap_s)}) AS covered_s",
    )
    gap_stats = fix_times.withColumn("first_s", to_second_index("local_ts")).selectExpr(
        "*", "first_s AS last_s", "1 AS fix_count", "0 AS longest_s", "0 AS covered_s"
    )
    agg_levels = [
        (
            slice_window(TRIP_KEY_COLUMNS, ["local_ts"]),
            (*TRIP_KEY_COLUMNS, *SLICE_COLUMNS),
        ),
        (Window.partitionBy(*TRIP_KEY_COLUMNS).orderBy("first_s"), TRIP_KEY_COLUMNS),
    ]
    for window, group_keys in agg_levels:
        with_gaps = gap_stats.withColumn(
            "gap_s", col("first_s") - lag("last_s").over(window)
        )
        gap_stats = with_gaps.groupBy(*group_keys).agg(*map(expr, agg_exprs))
    return gap_stats


def _zero_if_over_limit(seconds_expr: str, limit_s: int) -> str:
    return f"IF({seconds_expr} <= {limit_s}, {seconds_expr}, 0)"


def implausible_mode_trips(facts: DataFrame) -> DataFrame:
    """Find trips whose speed is an outlier for their declared mode, using exact per-mode quartiles."""
    hours = seconds_between("start_ts", "end_ts") / HOUR_S
    speeds = checkpoint(
        facts.filter("distance_km IS NOT NULL AND start_ts < end_ts").select(
            *TRIP_KEY_COLUMNS,
            "main_mode",
            (col("distance_km") / hours).alias("speed_kmh"),
        )
    )
    quartiles = (
        value_ranks(speeds, ["main_mode"], "speed_kmh")
        .groupBy("main_mode")
        .agg(
            *(
                expr(
                    f"min(IF(4 * (before + copies) >= {q} * total, speed_kmh, NULL)) AS q{q}_kmh"
                )
                for q in (1, 3)
            )
        )
    )
    verdict = expr(
        "CASE WHEN speed_kmh > q3_kmh + 3 * (q3_kmh - q1_kmh) THEN 'too_fast' "
        "WHEN speed_kmh < q1_kmh / 4 THEN 'too_slow' END"
    )
    return (
        lookup_join(speeds, quartiles, ["main_mode"])
        .withColumn("verdict", verdict)
        .filter("verdict IS NOT NULL")
    )


def stay_at_home_check(
    trips: DataFrame, cohort: DataFrame, undeclared: DataFrame, points: DataFrame
) -> DataFrame:
    """Validate each cohort member's declared no-trip days against undeclared trips starting on those days.

    Reporting no trips is the easiest way to skip a diary day, and it biases emissions downward. The ``verdict``
    is ``contradicted`` if any trip is detected, ``unobserved`` if the day has no valid GPS point, and ``confirmed``
    otherwise. ``fix_count`` counts the day's distinct timestamps, to show how much data supports the result.
    """
    join_keys = ["id", "diary_date"]
    day = to_date(parse_local_timestamp("date_o || ' 00:00:00'")).alias("diary_date")
    no_trip_days = (
        trips.filter("id_trip_days = 'NoTrip'")
        .select("id", day)
        .filter("diary_date IS NOT NULL")
        .distinct()
    )
    no_trip_days = checkpoint(restrict_to_cohort(no_trip_days, cohort))
    daily_travel = undeclared.groupBy(
        "id", to_date("start_ts").alias("diary_date")
    ).agg(count("*").alias("journeys"), *sum_columns("distance_km"))
    day_points = adaptive_semi_join(
        points.withColumn("diary_date", to_date("local_ts")), no_trip_days, join_keys
    )
    fix_counts = day_points.groupBy(*join_keys).agg(
        count_distinct("local_ts").alias("fix_count")
    )
    verdict = "CASE WHEN journeys > 0 THEN 'contradicted' WHEN fix_count > 0 THEN 'confirmed' ELSE 'unobserved' END"
    daily_stats = (
        no_trip_days.join(daily_travel, join_keys, "left")
        .join(fix_counts, join_keys, "left")
        .fillna(0)
    )
    return daily_stats.withColumn("verdict", expr(verdict))
