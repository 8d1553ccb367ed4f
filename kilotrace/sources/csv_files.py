"""Readers for travel survey CSV files: participants, the trip diary and one GPS file per person."""

import csv
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, lit, replace, url_decode, when
from pyspark.sql.types import StringType, StructField, StructType

from kilotrace.errors import InputError
from kilotrace.sources.files import Folder, listing_without_locations
from kilotrace.sources.logger_text import (
    LOGGER_HEADERS,
    header_layout,
    with_logger_fields,
)
from kilotrace.sources.tables import (
    GPS_COLUMNS,
    INDIVIDUAL_COLUMNS,
    REQUIRED_COLUMNS,
    TRIP_COLUMNS,
    expecting_input,
    require_columns,
)

# Quotes inside a field are escaped by doubling, and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark maps CSV columns by position across files; enforceSchema=false makes it fail on a mismatched header.
# Unquoted empty fields are always null. Using a Unicode noncharacter as nullValue preserves quoted empty strings.
_READ_OPTIONS = {**CSV_DIALECT, "enforceSchema": "false", "nullValue": "\ufffe"}
_GPS_FILES = {"pathGlobFilter": "*.csv", "recursiveFileLookup": "true"}

_HEADER_TO_COLUMN = {
    **{name: name for name in (*INDIVIDUAL_COLUMNS, *TRIP_COLUMNS)},
    **{header.lower(): name for name, header in LOGGER_HEADERS.items()},
    "key": "tripkey",
}

log = logging.getLogger(__name__)


def with_file_name(df: DataFrame) -> DataFrame:
    """Prepend a ``file_name`` column to a file-based DataFrame."""
    name = col("_metadata.file_name")
    # Spark returns the name URI-encoded, where "+" is literal and must not become a space. Most names need no decoding.
    decoded = when(
        name.contains("%"), url_decode(replace(name, lit("+"), lit("%2B")))
    ).otherwise(name)
    return df.select(decoded.alias("file_name"), "*")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename known headers to their canonical column names, ignoring case. Other headers are unchanged."""
    return df.toDF(
        *(_HEADER_TO_COLUMN.get(header.lower(), header) for header in df.columns)
    )


def read_survey_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read participants or trips from a file or directory, with all columns as strings.

    Schema inference is not used because it would parse ``08:00:00`` as a timestamp with today's date. Fields may
    contain newlines, so files are not splittable; pass ``multiLine="false"`` for a large file without multiline fields.
    """
    options = {**_READ_OPTIONS, "multiLine": "true", **options}
    if options["multiLine"] == "true" and "lineSep" not in options:
        # Set lineSep explicitly: Spark's auto-detection also normalizes newlines inside quoted fields.
        header = spark.read.text(path, lineSep="\n").first()
        options["lineSep"] = "\r\n" if header and header.value.endswith("\r") else "\n"
    return normalize_column_names(spark.read.options(**options).csv(path))


def list_hidden_gps_files(spark: SparkSession, path: str) -> list[str]:
    """Recursively list the names of CSV files that Spark skips because they start with ``_`` or ``.``."""
    folder = Folder(spark, path)
    glob_prefix = ""
    names = []
    while folder.last_name(f"{glob_prefix}*"):
        names += folder.names(f"{glob_prefix}[_.]*.csv")
        glob_prefix += "*/"
    return names


def read_gps_traces(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read all ``*.csv`` files under a directory into one DataFrame with a ``file_name`` column.

    Any column order is accepted, but all files must have the same header. A mismatch fails the read.
    """
    # Spark's header detection and default per-file buffer size are slow with many small files.
    reader = spark.read.options(
        **{**_READ_OPTIONS, **_GPS_FILES, "inputBufferSize": "65536", **options}
    )
    with listing_without_locations(spark):
        df = reader.schema(_read_gps_header(spark, path, options)).csv(path)
    return normalize_column_names(with_file_name(df))


def _read_gps_header(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> StructType:
    """Build an all-string schema from the header of one GPS file, without a full file listing."""
    first_line = Folder(spark, path).first_line(".csv")
    if first_line is None:
        raise InputError(
            f"The input gps_points is missing: there are no CSV files with a header at {path}"
        )
    (headers,) = csv.reader([first_line], delimiter=options.get("sep", ","))
    return StructType([StructField(header, StringType()) for header in headers])


def read_mixed_gps_traces(spark: SparkSession, path: str) -> DataFrame:
    """Read GPS traces like :func:`read_gps_traces`, but from unquoted files whose headers may differ.

    Requires a second scan to find the headers. Lines whose field count differs from the header get null fields.
    """
    text_df = with_file_name(spark.read.options(**_GPS_FILES).text(path))
    lines = text_df.selectExpr(
        "file_name", "_metadata.file_path AS file_path", "value AS line"
    ).filter("line <> ''")
    is_header = col("line").contains(LOGGER_HEADERS["local_datetime"])
    headers = (
        lines.filter(is_header).groupBy("file_path").agg(first("line").alias("header"))
    )
    layouts = headers.select("file_path", header_layout("header").alias("layout"))
    parsed_df = with_logger_fields(
        lines.filter(~is_header).join(layouts, "file_path", "left")
    )
    return parsed_df.select("file_name", *LOGGER_HEADERS)


@dataclass(frozen=True)
class CsvSource:
    """CSV source for a study's raw tables.

    ``options`` (e.g. ``sep``) are passed to Spark's CSV reader. Set ``mixed_gps_headers`` if
    the loggers write different columns. Non-splittable survey files are rebalanced immediately after reading.
    """

    spark: SparkSession
    individuals: str | None = None
    trips: str | None = None
    gps_points: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    mixed_gps_headers: bool = False

    def location(self, table: str) -> str:
        path = getattr(self, table, None)
        if path is None:
            raise InputError(
                f"The input {table} is missing: no CSV path was given for it"
            )
        return path

    def settings(self) -> dict:
        return {
            "options": dict(self.options),
            "mixed_gps_headers": self.mixed_gps_headers,
        }

    def skipped_files(self) -> list[str]:
        names = list_hidden_gps_files(self.spark, self.location("gps_points"))
        if names:
            log.warning(
                "%d GPS files are not read; rename them: %s",
                len(names),
                ", ".join(names),
            )
        return names

    def check(self, table: str) -> None:
        if table != "gps_points":
            self.read(table)
            return
        path = self.location(table)
        schema = _read_gps_header(self.spark, path, self.options)
        if not self.mixed_gps_headers:
            require_columns(
                normalize_column_names(self.spark.createDataFrame([], schema)),
                GPS_COLUMNS,
                path,
            )

    def read(self, table: str) -> DataFrame:
        path = self.location(table)
        with expecting_input(table, path):
            if table != "gps_points":
                df = read_survey_csv(self.spark, path, **self.options)
                if self.options.get("multiLine") != "false":
                    df = df.hint("rebalance")
            elif self.mixed_gps_headers:
                df = read_mixed_gps_traces(self.spark, path)
            else:
                df = read_gps_traces(self.spark, path, **self.options)
        return require_columns(df, REQUIRED_COLUMNS[table], path)
