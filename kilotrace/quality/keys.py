"""Referential integrity and uniqueness checks on the join keys of the three input tables."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from kilotrace.functions.columns import sum_or_zero
from kilotrace.plans.individuals import in_gps_cohort
from kilotrace.quality.funnels import count_matches

# Order matters: a person gets the first status whose count column is 0.
_DROPOUT_REASONS = {
    "not_surveyed": "person_rows",
    "not_in_cohort": "cohort_rows",
    "no_trips": "timed_trip_rows",
    "no_points": "point_rows",
    "no_match": "assigned_rows",
}
_REPORTED_COUNTS = (
    "person_rows",
    "trip_rows",
    "point_rows",
    "timed_trip_rows",
    "assigned_rows",
)


def source_reconciliation(
    individuals: DataFrame, trips: DataFrame, timed_trips: DataFrame, points: DataFrame
) -> DataFrame:
    """For every id in any input, return its row count per input and the first step at which it drops out."""
    count_dfs = [
        individuals.select(
            "id",
            lit(1).alias("person_rows"),
            in_gps_cohort().cast("int").alias("cohort_rows"),
        ),
        trips.selectExpr("id", "1 AS trip_rows"),
        timed_trips.selectExpr("id", "1 AS timed_trip_rows"),
        points.selectExpr("id", "1 AS point_rows"),
        count_matches(points, timed_trips),
    ]
    all_counts = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs
    )
    when_clauses = " ".join(
        f"WHEN {column} = 0 THEN '{status}'"
        for status, column in _DROPOUT_REASONS.items()
    )
    return (
        all_counts.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in (*_REPORTED_COUNTS, "cohort_rows")
            )
        )
        .selectExpr(
            "id", *_REPORTED_COUNTS, f"CASE {when_clauses} ELSE 'ok' END AS status"
        )
    )


def find_duplicate_keys(df: DataFrame, key_column: str, table_name: str) -> DataFrame:
    """Find duplicate values of a key that should be unique. ``distinct_rows = 1`` indicates exact duplicates."""
    row_counts = (
        df.filter(col(key_column).isNotNull())
        .groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
    )
    return (
        row_counts.groupBy(
            lit(table_name).alias("table_name"), col(key_column).alias("key_value")
        )
        .agg(
            *map(
                expr,
                (
                    "sum(_copies) AS row_count",
                    "count(*) AS distinct_rows",
                    "count(DISTINCT id) AS people",
                ),
            )
        )
        .filter("row_count > 1")
    )
