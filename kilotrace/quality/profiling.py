"""Data profiling: table sizes, null counts and distinct counts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, explode, expr, lit, struct


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type and null count, plus the table's row and column counts."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(data_type).alias("data_type"),
            expr(f"count_if(`{name}` IS NULL) AS null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    summary = df.agg(
        array(*column_stats).alias("columns"), count("*").alias("row_count")
    )
    return summary.selectExpr(
        "inline(columns)", "row_count", f"{len(column_stats)} AS column_count"
    )


def profile_text_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row, null, space-padded and exact distinct counts and maximum length of each string column.

    Each table is scanned once. Values are pre-aggregated map-side and are part of the shuffle key,
    so neither a large table nor a skewed value ends up in a single task.
    """
    count_dfs = [
        _value_counts(df).withColumn("table_name", lit(name))
        for name, df in tables.items()
    ]
    agg_exprs = (
        "sum(copies) AS row_count",
        "sum(IF(value IS NULL, copies, 0)) AS null_count",
        "sum(IF(startswith(value, ' ') OR endswith(value, ' '), copies, 0)) AS padded_count",
        "count(value) AS distinct_count",
        "max(length(value)) AS max_length",
    )
    return (
        reduce(DataFrame.union, count_dfs)
        .groupBy("table_name", "column_name")
        .agg(*map(expr, agg_exprs))
    )


def _value_counts(df: DataFrame) -> DataFrame:
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    unpivoted = df.unpivot(
        [], [f"`{name}`" for name in string_columns], "column_name", "value"
    )
    counts = unpivoted.groupBy("column_name", "value").agg(count("*").alias("copies"))
    # Add a zero-count row per column so that an empty table's columns still appear in the result.
    placeholders = df.sparkSession.range(1).select(
        explode(lit(string_columns)), lit(None), lit(0)
    )
    return counts.union(placeholders)
