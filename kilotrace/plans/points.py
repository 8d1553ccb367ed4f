"""Parse raw GPS logger rows into typed, validated points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from kilotrace.functions.columns import with_column_once
from kilotrace.functions.parsing import (
    parse_double,
    parse_local_timestamp,
    parse_participant_id,
)
from kilotrace.operators.crowds import rebalance_skewed_slices, draw_sample
from kilotrace.operators.joins import adaptive_semi_join

# A fix is a person's timestamped position; a point is a fix plus the logger's speed and quality flag.
FIX_COLUMNS = ("id", "local_ts", "lat", "lon")
POINT_COLUMNS = (*FIX_COLUMNS, "speed", "valid")
POINT_SCHEMA = "id string, local_ts timestamp_ntz, lat double, lon double, speed double, valid string"

# Order matters: the first failing rule is reported as the reject reason. The logger's own
# quality flag is passed through but not validated.
VALIDATION_RULES = {
    "file_name": "parsed.id IS NOT NULL",
    "timestamp": "parsed.local_ts IS NOT NULL",
    "latitude": "abs(parsed.lat) <= 90",
    "longitude": "abs(parsed.lon) <= 180",
    "speed": "parsed.speed >= 0",
}

_MAX_PUSHDOWN_FILE_NAMES = 1000


def cast_gps(raw_df: DataFrame) -> DataFrame:
    """Add a ``parsed`` struct of typed fields, keeping the raw string columns for quarantined rows."""
    fields = {
        "id": parse_participant_id("file_name"),
        "local_ts": parse_local_timestamp("local_datetime"),
        "lat": parse_double("latitude"),
        "lon": parse_double("longitude"),
        "speed": parse_double("speed"),
    }
    return with_column_once(
        raw_df, "parsed", struct(*(value.alias(name) for name, value in fields.items()))
    )


def reject_reason() -> Column:
    """Return the name of the first rule that a :func:`cast_gps` row fails, or null if the row is valid."""
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
        for name, rule in VALIDATION_RULES.items()
    )
    return expr(f"CASE {when_clauses} END")


def filter_valid_gps(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Keep the :func:`cast_gps` rows that pass every rule, selecting ``passthrough_cols`` then the point columns."""
    return parsed_df.filter(" AND ".join(VALIDATION_RULES.values())).select(
        *passthrough_cols, "parsed.*", "valid"
    )


def valid_points(raw_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse raw GPS rows and return the valid points. Duplicates are kept."""
    return filter_valid_gps(cast_gps(raw_df), *passthrough_cols)


def rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw GPS rows that fail validation, unchanged except for an added ``reason`` column."""
    return (
        cast_gps(raw_df)
        .withColumn("reason", reject_reason())
        .filter("reason IS NOT NULL")
        .drop("parsed")
    )


def filter_gps_by_person(raw_df: DataFrame, people: DataFrame) -> DataFrame:
    """Filter raw GPS rows to the ids in ``people`` before parsing.

    A short id list is pushed down to the scan, which then skips other participants' files and row groups.
    """
    files_df = people.selectExpr("id || '.csv' AS file_name").distinct()
    file_names = [name for (name,) in files_df.take(_MAX_PUSHDOWN_FILE_NAMES + 1)]
    if len(file_names) > _MAX_PUSHDOWN_FILE_NAMES:
        return adaptive_semi_join(raw_df, files_df, ["file_name"])
    return raw_df.filter(col("file_name").isin(file_names))


def balanced_points(
    raw_df: DataFrame,
    columns: Sequence[str] = FIX_COLUMNS,
    keys: Sequence[str] = ("id",),
) -> DataFrame:
    """Return ``columns`` of the valid points, rebalanced for duplicate-insensitive processing per key and slice."""
    return rebalance_skewed_slices(
        valid_points(raw_df).select(*columns), valid_points(draw_sample(raw_df)), keys
    )
