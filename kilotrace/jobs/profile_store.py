"""Persisted per-participant metrics, refreshed incrementally for participants whose data changed."""

from pyspark.sql import DataFrame, SparkSession

from kilotrace.operators.crowds import rebalance_skewed_slices, draw_sample
from kilotrace.operators.joins import adaptive_semi_join
from kilotrace.plans import emissions, matching, points, trips
from kilotrace.plans.corrections import apply_corrections
from kilotrace.plans.emissions import METRICS_SCHEMA
from kilotrace.plans.study import Study
from kilotrace.plans.uploads import uploaded_points
from kilotrace.sources.scratch import checkpoint, materialize_table
from kilotrace.sources.stored_table import DEFAULT_BUCKETS, KeyedTable, by_hash

_SCHEMA = (
    f"id string, affected boolean, previous_co2_kg_per_week double, {METRICS_SCHEMA}"
)


class ProfileStore:
    """Table with one row per cohort member: current metrics and the baseline CO2 before any late-arriving data."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS):
        self._table = KeyedTable(spark, path, _SCHEMA, ["id"], by_hash(["id"], buckets))

    def initialize(self, study: Study) -> None:
        """Compute and save metrics for the initial snapshot. No-op if the store already exists."""
        if not self._table.exists:
            diary_days = study.assumptions.diary_days
            profiles_df = emissions.build_emission_profiles(
                study.stretches, study.cohort_ids, diary_days
            )
            self._table.upsert(
                profiles_df.selectExpr(
                    "*",
                    "false AS affected",
                    "co2_kg_per_week AS previous_co2_kg_per_week",
                )
            )

    def refresh(self, study: Study) -> None:
        """Recompute metrics for participants who appear in the study's uploads or corrections.

        All of their raw rows are reprocessed, so the refresh is idempotent and matches a full rerun.
        GPS rows of unaffected participants are not parsed, matched or measured.
        """
        late_fixes_df = checkpoint(
            uploaded_points(study.table("gps_uploads"))
            .select(*points.FIX_COLUMNS)
            .distinct()
        )
        changed_ids_df = checkpoint(
            study.table("trip_corrections")
            .select("id")
            .union(late_fixes_df.select("id"))
            .distinct()
        )
        participants_df = checkpoint(
            self._table.matching(changed_ids_df, ["id"]).selectExpr(
                "id", "true AS affected", "previous_co2_kg_per_week"
            )
        )
        refreshed_df = emissions.attach_person_metrics(
            participants_df, _recompute_metrics(study, participants_df, late_fixes_df)
        )
        self._table.upsert(refreshed_df)

    def read(self) -> DataFrame:
        return self._table.read()


def _recompute_metrics(
    study: Study, participants_df: DataFrame, late_fixes_df: DataFrame
) -> DataFrame:
    assumptions = study.assumptions
    diary_df = apply_corrections(
        adaptive_semi_join(study.table("trips"), participants_df, ["id"]),
        study.table("trip_corrections"),
    )
    timed_trips_df = trips.build_timed_trips(
        diary_df, participants_df, assumptions.mode_categories
    )
    raw_gps_df = materialize_table(
        points.filter_gps_by_person(study.table("gps_points"), participants_df)
    )
    all_fixes_df = (
        points.valid_points(raw_gps_df).select(*points.FIX_COLUMNS).union(late_fixes_df)
    )
    fixes_df = rebalance_skewed_slices(
        all_fixes_df, sample=points.valid_points(draw_sample(raw_gps_df))
    )
    summaries_df = emissions.summarize_trip_slices(
        matching.inner_join_trips(fixes_df, timed_trips_df)
    )
    return emissions.person_metrics_from_slices(summaries_df, assumptions)
