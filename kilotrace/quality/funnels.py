"""Row count metrics showing where the pipeline retains, drops or duplicates rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, lit, when

from kilotrace.functions.columns import percent
from kilotrace.operators.crowds import rebalance_skewed_slices
from kilotrace.operators.intervals import join_intervals
from kilotrace.operators.joins import lookup_join
from kilotrace.plans.emissions import (
    summarize_trip_slices,
    summarize_trips,
    trip_stretches,
)
from kilotrace.plans.individuals import cohort_ids, in_gps_cohort
from kilotrace.plans.matching import inner_join_trips
from kilotrace.plans.points import FIX_COLUMNS, cast_gps, reject_reason
from kilotrace.plans.study import Study
from kilotrace.plans.trips import CLEANING_RULES, with_trip_interval
from kilotrace.sources.scratch import materialize_table

IN_COHORT = "_in_cohort"
FUNNEL_STEPS = {"raw": "true", **CLEANING_RULES, "cohort": IN_COHORT}


def cohort_retention(individuals: DataFrame) -> DataFrame:
    """Return a single row counting the survey records kept and removed by the GPS cohort filter."""
    cohort_member_id = when(in_gps_cohort(), col("id"))
    return (
        individuals.agg(
            count("*").alias("original_rows"),
            count(cohort_member_id).alias("kept_rows"),
            count_distinct(cohort_member_id).alias("cohort_ids"),
        )
        .withColumn("removed_rows", expr("original_rows - kept_rows"))
        .withColumn("removed_pct", percent("removed_rows", "original_rows"))
    )


def trip_cleaning_funnel(trips: DataFrame, cohort: DataFrame) -> DataFrame:
    """Count the diary rows remaining and removed after each cumulative cleaning step, in a single pass."""
    return funnel_steps(with_cohort_flag(trips, cohort).select(funnel_counts()))


def with_cohort_flag(trips: DataFrame, cohort: DataFrame) -> DataFrame:
    return lookup_join(
        trips, cohort_ids(cohort).withColumn(IN_COHORT, lit(True)), ["id"], "left"
    )


def funnel_counts() -> Column:
    """Build the ``counts`` aggregate: the number of :func:`with_cohort_flag` rows remaining after each step."""
    rules = list(FUNNEL_STEPS.values())
    count_exprs = [
        f"count_if({' AND '.join(rules[: step + 1])})" for step in range(len(rules))
    ]
    return expr(f"array({', '.join(count_exprs)}) AS counts")


def funnel_steps(counts: DataFrame) -> DataFrame:
    """Unpivot the single row from :func:`funnel_counts` into one row per step."""
    values = ", ".join(
        f"{step}, '{name}', counts[{step}], counts[{max(step - 1, 0)}] - counts[{step}]"
        for step, name in enumerate(FUNNEL_STEPS)
    )
    return (
        counts.selectExpr(
            f"stack({len(FUNNEL_STEPS)}, {values}) AS (step_no, step_name, rows_left, rows_removed)",
            "*",
        )
        .withColumn("retained_pct", percent("rows_left", expr("counts[0]")))
        .drop("counts")
    )


def match_coverage(matched_points: DataFrame) -> DataFrame:
    """Return a single row with the percentage of ``matched_points`` rows that have a trip key."""
    counts = matched_points.selectExpr(
        "count(*) AS total_rows", "count(tripkey) AS assigned_rows"
    )
    return counts.withColumn("assigned_pct", percent("assigned_rows", "total_rows"))


def count_matches(points: DataFrame, timed_trips: DataFrame) -> DataFrame:
    """Return partial row counts for the point-to-trip join, to be summed per id.

    ``matched_rows`` counts all output rows and ``assigned_rows`` those with a trip key.
    Duplicate trips are pre-aggregated into counts to avoid join fan-out.
    """
    intervals = timed_trips.groupBy("id", "start_ts", "end_ts").agg(
        expr("count(*) AS copies"), expr("count(tripkey) AS assigned_rows")
    )
    matches = join_intervals(points, intervals, "left", may_broadcast=True)
    return matches.selectExpr(
        "id", "coalesce(copies, 1) AS matched_rows", "assigned_rows"
    )


def stage_row_counts(study: Study) -> DataFrame:
    """Count the rows at each pipeline stage. GPS rows are parsed once, and stages share a scan where possible."""
    count_expr = "count(*)"
    fixes = materialize_table(study.points.select(*FIX_COLUMNS))
    slice_summaries = summarize_trip_slices(
        inner_join_trips(rebalance_skewed_slices(fixes), study.timed_trips)
    )
    count_dfs = [
        _counts(study.table("individuals"), {"individuals": count_expr}),
        _counts(study.table("trips"), {"trips": count_expr}),
        _counts(study.table("gps_points"), {"gps_points": count_expr}),
        _counts(
            study.cohort,
            {"clean_individuals": count_expr, "emission_profiles": count_expr},
        ),
        _counts(
            with_trip_interval(study.classified_trips),
            {
                **dict.fromkeys(
                    ("clean_trips", "standardized_trips", "classified_trips"),
                    count_expr,
                ),
                "timed_trips": "count(start_ts, end_ts)",
            },
        ),
        _counts(fixes, {"valid_points": count_expr}),
        _counts(
            count_matches(fixes, study.timed_trips),
            {"matched_points": "sum(matched_rows)"},
        ),
        _counts(
            summarize_trips(
                trip_stretches(slice_summaries), expr("sum(segment_count) AS segments")
            ),
            {"trip_segments": "sum(segments)", "trip_emissions": count_expr},
        ),
    ]
    return reduce(DataFrame.union, count_dfs)


def _counts(df: DataFrame, stage_exprs: Mapping[str, str]) -> DataFrame:
    entries = ", ".join(
        f"'{stage}', coalesce({count_expr}, 0)"
        for stage, count_expr in stage_exprs.items()
    )
    return df.selectExpr(f"map({entries}) AS counts").selectExpr(
        "explode(counts) AS (stage, row_count)"
    )


def gps_outcomes(raw_points: DataFrame) -> DataFrame:
    """Count rows per logger file and validation outcome: ``ok`` or the first rule that failed."""
    outcome = coalesce(reject_reason(), lit("ok")).alias("outcome")
    counts = (
        cast_gps(raw_points)
        .groupBy("file_name", outcome)
        .agg(count("*").alias("row_count"))
    )
    return counts.withColumn(
        "file_pct",
        percent("row_count", F.sum("row_count").over(Window.partitionBy("file_name"))),
    )
