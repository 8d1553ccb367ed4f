"""Lazily evaluated DataFrames for a study's raw and derived tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kilotrace.assumptions import Assumptions
from kilotrace.plans import emissions, individuals, matching, points, trips
from kilotrace.sources.tables import ParquetSource, Source


class Study:
    """Entry point for all analyses.

    Each property is a query plan built on first access. No data is cached, so an action reads only the tables
    and columns it needs. Building a plan may trigger a lightweight Spark job to estimate the data size.
    """

    def __init__(self, source: Source, assumptions: Assumptions = Assumptions()):
        self.source = source
        self.assumptions = assumptions
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Study:
        """Create a study from raw tables stored in ``data_dir`` as ``<table>.parquet``."""
        return cls(ParquetSource(spark, data_dir))

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self.source.read(name)
        return self._tables[name]

    @cached_property
    def cohort(self) -> DataFrame:
        """Typed survey records of the participants who carried a GPS logger."""
        return individuals.clean_individuals(self.table("individuals"))

    @cached_property
    def cohort_ids(self) -> DataFrame:
        return individuals.cohort_ids(
            individuals.select_gps_cohort(self.table("individuals"))
        )

    @cached_property
    def clean_trips(self) -> DataFrame:
        return trips.clean_trips(self.table("trips"), self.cohort_ids)

    @cached_property
    def standardized_trips(self) -> DataFrame:
        return trips.standardize_mode_columns(
            self.clean_trips, self.assumptions.mode_categories
        )

    @cached_property
    def classified_trips(self) -> DataFrame:
        return trips.classify_trip_complexity(self.standardized_trips)

    @cached_property
    def timed_trips(self) -> DataFrame:
        return trips.parse_trip_times(self.classified_trips)

    @cached_property
    def diary(self) -> DataFrame:
        """Deduplicated diary with exactly one row per declared trip. Does not read GPS data."""
        return trips.deduplicate_trips(self.timed_trips)

    @cached_property
    def points(self) -> DataFrame:
        """Valid GPS points, including duplicates."""
        return points.valid_points(self.table("gps_points"))

    @cached_property
    def fixes(self) -> DataFrame:
        """GPS fixes per person, with skewed time slices split up. May contain duplicates."""
        return points.balanced_points(self.table("gps_points"))

    @cached_property
    def fixes_with_speed(self) -> DataFrame:
        return points.balanced_points(
            self.table("gps_points"), (*points.FIX_COLUMNS, "speed")
        )

    @cached_property
    def matched_points(self) -> DataFrame:
        return matching.build_matched_points(self.points, self.timed_trips)

    @cached_property
    def trip_fixes(self) -> DataFrame:
        return matching.inner_join_trips(self.fixes, self.timed_trips)

    @cached_property
    def track_points(self) -> DataFrame:
        return matching.track_points(self.fixes, self.timed_trips)

    @cached_property
    def segments(self) -> DataFrame:
        """Segments between consecutive GPS fixes of each trip."""
        return emissions.trip_segments(
            self.trip_fixes, self.assumptions.emission_factors
        )

    @cached_property
    def stretches(self) -> DataFrame:
        """Segments aggregated by trip and 15-minute slice; much cheaper to compute than ``segments``."""
        slice_summaries = emissions.summarize_trip_slices(self.trip_fixes)
        return emissions.trip_stretches(
            slice_summaries, self.assumptions.emission_factors
        )

    @cached_property
    def trip_emissions(self) -> DataFrame:
        return emissions.summarize_trips(self.stretches)

    @cached_property
    def profiles(self) -> DataFrame:
        """Cohort survey records enriched with weekly distance and CO2."""
        return emissions.build_emission_profiles(
            self.stretches, self.cohort, self.assumptions.diary_days
        )

    @cached_property
    def facts(self) -> DataFrame:
        """Trip fact table: ``diary`` enriched with measured distance and CO2."""
        return emissions.trip_facts(self.diary, self.stretches)

    @cached_property
    def tracks(self) -> DataFrame:
        return emissions.trip_tracks(self.stretches)
