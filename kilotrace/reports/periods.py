"""Emission reports by hour, day and week.

Segments are assigned to periods by end time. A stretch aggregates the segments that end in the same
15-minute slice, so it never crosses a period boundary and these reports do not need segment-level rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date, try_divide, unix_date

from kilotrace.functions.clock import period_start, week_start
from kilotrace.functions.columns import sum_columns
from kilotrace.operators.slices import SLICE_S
from kilotrace.plans.emissions import filter_moving_segments
from kilotrace.plans.trips import restrict_to_cohort


def _moving_stretches(stretches: DataFrame) -> DataFrame:
    return filter_moving_segments(stretches).withColumn(
        "local_ts", period_start("slice", SLICE_S)
    )


def hourly_emissions(stretches: DataFrame) -> DataFrame:
    """Aggregate distance and CO2 by weekday (Monday is 1), hour and mode category.

    A trip that spans several hours is counted in each of them.
    """
    return (
        _moving_stretches(stretches)
        .groupBy(
            expr("weekday(local_ts) + 1 AS weekday"),
            expr("hour(local_ts) AS hour_of_day"),
            "main_mode_std",
        )
        .agg(
            expr("count(DISTINCT id, tripkey) AS trip_count"),
            *sum_columns("distance_km", "co2_g")
        )
    )


def person_daily_emissions(stretches: DataFrame) -> DataFrame:
    """Aggregate distance and CO2 by person and date, with a trailing 7-day CO2 total that includes that date."""
    trailing_week_window = (
        Window.partitionBy("id").orderBy(unix_date("travel_date")).rangeBetween(-6, 0)
    )
    return (
        _moving_stretches(stretches)
        .groupBy("id", to_date("local_ts").alias("travel_date"))
        .agg(
            expr("count(DISTINCT tripkey) AS trip_count"),
            *sum_columns("distance_km", "co2_g")
        )
        .withColumn("co2_g_7_days", F.sum("co2_g").over(trailing_week_window))
    )


def calendar_week_emissions(
    points: DataFrame, cohort: DataFrame, stretches: DataFrame
) -> DataFrame:
    """Compute per-person CO2 for each calendar week, normalized by the person-days with GPS data."""
    person_days = restrict_to_cohort(
        points.select("id", to_date("local_ts").alias("day")).distinct(), cohort
    )
    weekly_coverage = person_days.groupBy(week_start("day").alias("week_start")).agg(
        expr("count(DISTINCT id) AS people"), expr("count(*) AS person_days")
    )
    weekly_co2 = (
        _moving_stretches(stretches)
        .groupBy(week_start("local_ts").alias("week_start"))
        .agg(*sum_columns("co2_g"))
    )
    # An unpartitioned window is safe here: its input has only one row per calendar week.
    previous_week_window = Window.orderBy(unix_date("week_start")).rangeBetween(-7, -7)
    rate_column = "co2_kg_per_person_week"
    return (
        weekly_coverage.join(weekly_co2, "week_start", "left")
        .selectExpr(
            "week_start", "people", "person_days", "coalesce(co2_g, 0) / 1000 AS co2_kg"
        )
        .withColumn(rate_column, expr("7 * co2_kg / person_days"))
        .withColumn(
            "previous_week_ratio",
            try_divide(rate_column, F.max(rate_column).over(previous_week_window)),
        )
    )
