"""Trip diary transformations: cleaning, mode classification, timestamp parsing and deduplication."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, trim

from kilotrace.assumptions import MODE_CATEGORIES
from kilotrace.functions.columns import nulls_last
from kilotrace.functions.modes import (
    LEG_CATEGORIES,
    MODE_COLUMNS,
    mode_category,
    trip_complexity,
)
from kilotrace.functions.parsing import parse_double, parse_int, parse_local_timestamp
from kilotrace.operators.joins import semi_join
from kilotrace.operators.ranking import top_n_per_key

# Trip keys are not unique across people, so the composite key includes the person id.
TRIP_KEY_COLUMNS = ("id", "tripkey")
TRIP_LABELS = ("main_mode_std", "trip_complexity")

# Predicates a diary row must satisfy, in the order the cleaning funnel reports them.
CLEANING_RULES = {
    "placeholder": "id_trip_days NOT IN ('NoTraces', 'NoTrip')",
    "mode": "main_mode IS NOT NULL",
    "times": "time_o IS NOT NULL AND time_d IS NOT NULL",
}

# Sort order for deduplication: the first row for each trip is kept.
_DIARY_DEDUP_ORDER = (
    "start_ts",
    "end_ts",
    "main_mode",
    "main_mode_std",
    "trip_complexity",
    "area_o",
    "area_d",
    "purpose_d",
    "weight_day",
)


def drop_placeholder_trips(trips: DataFrame) -> DataFrame:
    """Drop placeholder rows for days without trips or traces, and rows with a null trip number."""
    return trips.filter(CLEANING_RULES["placeholder"])


def drop_incomplete_trips(trips: DataFrame) -> DataFrame:
    """Drop rows with a null main mode, start time or end time. Blank strings are not treated as null."""
    return trips.filter(CLEANING_RULES["mode"]).filter(CLEANING_RULES["times"])


def restrict_to_cohort(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Filter to cohort members with a semi join, so duplicate cohort ids do not duplicate rows."""
    return semi_join(df, cohort, ["id"])


def normalize_trips(trips: DataFrame) -> DataFrame:
    """Trim the time columns, which remain strings, and parse the numeric columns. Missing durations default to 0."""
    return trips.withColumns(
        {
            "time_o": trim("time_o"),
            "time_d": trim("time_d"),
            "duration": coalesce(parse_int("duration"), lit(0)),
            "weight_day": parse_double("weight_day"),
        }
    )


def clean_trips(trips: DataFrame, cohort: DataFrame) -> DataFrame:
    """Return the GPS cohort's complete, normalized trips. Duplicate rows and extra columns are preserved."""
    complete_trips = drop_incomplete_trips(drop_placeholder_trips(trips))
    return normalize_trips(restrict_to_cohort(complete_trips, cohort))


def standardize_mode_columns(
    trips: DataFrame, categories: Mapping[str, str] = MODE_CATEGORIES
) -> DataFrame:
    """Add a ``<column>_std`` category column for the main mode and for each leg."""
    return trips.withColumns(
        {f"{name}_std": mode_category(name, categories) for name in MODE_COLUMNS}
    )


def classify_trip_complexity(
    trips: DataFrame, leg_columns: Sequence[str] = LEG_CATEGORIES
) -> DataFrame:
    """Label trips ``Single`` or ``Multi``. Compares mode categories by default, so bus then tram is ``Single``."""
    return trips.withColumn("trip_complexity", trip_complexity(leg_columns))


def with_trip_interval(trips: DataFrame) -> DataFrame:
    """Add ``start_ts`` and ``end_ts``. Each uses its own date column, so a trip can cross midnight."""
    return trips.withColumns(
        {
            "start_ts": parse_local_timestamp("date_o || ' ' || time_o"),
            "end_ts": parse_local_timestamp("date_d || ' ' || time_d"),
        }
    )


def filter_timed_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with non-null start and end timestamps, including those that end before they start."""
    return trips.filter("start_ts IS NOT NULL AND end_ts IS NOT NULL")


def parse_trip_times(trips: DataFrame) -> DataFrame:
    """Parse start and end timestamps, dropping trips where either fails to parse."""
    return filter_timed_trips(with_trip_interval(trips))


def build_timed_trips(
    trips: DataFrame, cohort: DataFrame, categories: Mapping[str, str] = MODE_CATEGORIES
) -> DataFrame:
    """Run the full pipeline from the raw diary to classified trips with timestamps."""
    standardized_trips = standardize_mode_columns(
        clean_trips(trips, cohort), categories
    )
    return parse_trip_times(classify_trip_complexity(standardized_trips))


def deduplicate_trips(
    timed_trips: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the earliest row per trip, with the diary columns and ``extra_columns``. Null trip keys are dropped."""
    columns = (*_DIARY_DEDUP_ORDER, *extra_columns)
    keyed_trips = timed_trips.filter("tripkey IS NOT NULL").select(
        *TRIP_KEY_COLUMNS, *columns
    )
    return top_n_per_key(keyed_trips, TRIP_KEY_COLUMNS, nulls_last(*columns))
