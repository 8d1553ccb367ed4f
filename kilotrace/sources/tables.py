"""Schemas and sources for a study's raw tables."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from kilotrace.errors import InputError
from kilotrace.functions.modes import MODE_COLUMNS

INDIVIDUAL_COLUMNS = (
    "id",
    "gps_record",
    "age",
    "sex",
    "nb_car",
    "nbpers_house",
    "weight_indiv",
    "driving_licence",
    "navigo_sub",
    "home_area",
    "occupation",
    "remarks",
)
TRIP_COLUMNS = (
    "tripkey",
    "id",
    "id_trip_days",
    "date_o",
    "time_o",
    "date_d",
    "time_d",
    "duration",
    "weight_day",
    "area_o",
    "area_d",
    *MODE_COLUMNS,
    "purpose_d",
)
GPS_COLUMNS = ("local_datetime", "latitude", "longitude", "speed", "valid")


def _string_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in columns)


SCHEMAS = {
    "individuals": _string_schema(INDIVIDUAL_COLUMNS),
    "trips": _string_schema(TRIP_COLUMNS),
    "gps_points": f"file_name string, {_string_schema(GPS_COLUMNS)}, received_at timestamp_ntz",
    "gps_uploads": "upload_id bigint, file_name string, received_at timestamp_ntz, csv_text string",
    "trip_corrections": f"change_id bigint, edited_at timestamp_ntz, change_kind string, {_string_schema(TRIP_COLUMNS)}",
    "areas": (
        "area_code string, area_name string, district string, centre_lat double, centre_lon double, "
        "boundary array<struct<lat: double, lon: double>>"
    ),
    "factor_sets": "scenario string, category string, g_per_km double",
}

# The weekly run needs the required columns. Optional columns are only used by individual analyses.
_OPTIONAL_COLUMNS = {
    "home_area",
    "occupation",
    "remarks",
    "area_o",
    "area_d",
    "purpose_d",
}
REQUIRED_COLUMNS = {
    "individuals": tuple(
        name for name in INDIVIDUAL_COLUMNS if name not in _OPTIONAL_COLUMNS
    ),
    "trips": tuple(name for name in TRIP_COLUMNS if name not in _OPTIONAL_COLUMNS),
    "gps_points": ("file_name", *GPS_COLUMNS),
}


class Source(Protocol):
    """Interface for reading a study's raw tables."""

    spark: SparkSession

    def location(self, table: str) -> str:
        """Return the path of the table's file or folder."""

    def settings(self) -> dict:
        """Return the settings that, in addition to the files, determine which rows are read."""

    def skipped_files(self) -> list[str]:
        """Return the names of GPS files that exist but cannot be read."""

    def check(self, table: str) -> None:
        """Raise the same error as :meth:`read` for a missing table or column, more cheaply if possible."""

    def read(self, table: str) -> DataFrame:
        """Read the table. Raise ``InputError`` if the table or a required column is missing."""


@dataclass(frozen=True)
class ParquetSource:
    """A folder with one Parquet file or dataset ``<table>.parquet`` per raw table."""

    spark: SparkSession
    folder: str

    def location(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def settings(self) -> dict:
        return {}

    def skipped_files(self) -> list[str]:
        return []

    def check(self, table: str) -> None:
        self.read(table)

    def read(self, table: str) -> DataFrame:
        path = self.location(table)
        with expecting_input(table, path):
            df = self.spark.read.parquet(path)
        return require_columns(df, REQUIRED_COLUMNS.get(table, ()), path)


def require_columns(df: DataFrame, columns: Iterable[str], path: str) -> DataFrame:
    """Return ``df``, or raise ``InputError`` listing the missing columns."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise InputError(f"{path} lacks the required columns: {', '.join(missing)}")
    return df


@contextmanager
def expecting_input(name: str, path: str) -> Iterator[None]:
    """Convert Spark's errors for a missing or empty path into ``InputError``."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise InputError(
                f"The input {name} is missing: there are no files at {path}"
            ) from None
        raise
