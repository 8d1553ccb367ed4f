"""Daily aggregate table of distance and CO2 per participant."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kilotrace.operators.crowds import rebalance_skewed_slices
from kilotrace.operators.intervals import join_intervals
from kilotrace.operators.joins import adaptive_semi_join
from kilotrace.plans import emissions, matching, points
from kilotrace.plans.individuals import select_gps_cohort
from kilotrace.plans.study import Study
from kilotrace.plans.trips import (
    TRIP_KEY_COLUMNS,
    build_timed_trips,
    normalize_trips,
    parse_trip_times,
)
from kilotrace.reports.periods import person_daily_emissions
from kilotrace.sources.scratch import materialize_table
from kilotrace.sources.stored_table import VersionedTable, by_date

_SCHEMA = "id string, travel_date date, trip_count bigint, distance_km double, co2_g double, co2_g_7_days double"


class DailyTable:
    """Daily metrics per participant, partitioned by travel date."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA, by_date("travel_date"))

    def rebuild(
        self, study: Study, first: date = date.min, last: date = date.max
    ) -> None:
        """Overwrite only the partitions from ``first`` to ``last`` inclusive, clearing any that no longer have rows."""
        segments_df = (
            study.stretches
            if (first, last) == (date.min, date.max)
            else _measure_segments_for_dates(study, first, last)
        )
        daily_df = person_daily_emissions(segments_df).filter(
            f"travel_date BETWEEN DATE '{first}' AND DATE '{last}'"
        )
        self._table.commit(
            daily_df,
            replacing=[
                day for day in self._table.partitions if str(first) <= day <= str(last)
            ],
        )

    def read(self) -> DataFrame:
        return self._table.read()


def _measure_segments_for_dates(study: Study, first: date, last: date) -> DataFrame:
    """Measure only the trips that overlap the date range or the six-day lookback needed for the rolling total."""
    timed_trips_df = parse_trip_times(normalize_trips(study.table("trips")))
    overlapping_df = timed_trips_df.filter(
        f"date(start_ts) <= DATE '{last}' AND date(end_ts) >= DATE '{first}' - 6"
    )
    diary_df = materialize_table(
        adaptive_semi_join(study.table("trips"), overlapping_df, TRIP_KEY_COLUMNS)
    )
    cohort_df = adaptive_semi_join(
        select_gps_cohort(study.table("individuals")), diary_df, ["id"]
    )
    trips_df = materialize_table(
        matching.trip_intervals(
            build_timed_trips(diary_df, cohort_df, study.assumptions.mode_categories)
        )
    )
    points_df = points.valid_points(
        points.filter_gps_by_person(study.table("gps_points"), trips_df)
    )
    fixes_df = materialize_table(
        join_intervals(points_df, trips_df, "left_semi", may_broadcast=True).select(
            *points.FIX_COLUMNS
        )
    )
    summaries_df = emissions.summarize_trip_slices(
        matching.inner_join_trips(rebalance_skewed_slices(fixes_df), trips_df)
    )
    return emissions.trip_stretches(summaries_df, study.assumptions.emission_factors)
