"""Parse and validate CSV files uploaded from returned GPS loggers. Column order and count vary by file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    posexplode,
    regexp_replace,
    split,
    substring_index,
    when,
)

from kilotrace.functions.columns import with_column_once
from kilotrace.functions.parsing import parse_participant_id
from kilotrace.plans.points import cast_gps, reject_reason, valid_points
from kilotrace.sources.logger_text import header_layout, with_logger_fields


def _validate_uploads(uploads: DataFrame) -> DataFrame:
    """Add each upload's header ``layout`` and rejection ``reason``, which is null for valid files."""
    header = regexp_replace(substring_index("csv_text", "\n", 1), r"\r\z", "")
    has_missing_column = expr(
        "least(layout.local_datetime, layout.latitude, layout.longitude, layout.speed) = 0"
    )
    reason = (
        when(parse_participant_id("file_name").isNull(), "file_name")
        .when(expr("csv_text IS NULL OR csv_text = ''"), "empty_file")
        .when(has_missing_column, "missing_column")
    )
    return with_column_once(uploads, "layout", header_layout(header)).withColumn(
        "reason", reason
    )


def _parse_data_lines(files: DataFrame) -> DataFrame:
    """Parse each valid file into raw GPS rows, skipping the header and empty lines."""
    lines = posexplode(split("csv_text", r"\r?\n")).alias("line_index", "line")
    file_lines = files.filter("reason IS NULL").select(
        "upload_id", "file_name", "received_at", "layout", lines
    )
    return with_logger_fields(file_lines.filter("line_index > 0 AND line <> ''"))


def uploaded_points(uploads: DataFrame) -> DataFrame:
    """Return the valid points from all uploads, with ``upload_id`` and ``received_at``. Duplicates are preserved."""
    return valid_points(
        _parse_data_lines(_validate_uploads(uploads)), "upload_id", "received_at"
    )


def rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Return the files and lines rejected by :func:`uploaded_points`, with the rejection ``reason``.

    Rejected lines include their line number and text. Both are null for file-level rejections.
    """
    files = _validate_uploads(uploads)
    reason = when(~col("fits_header"), "field_count").otherwise(reject_reason())
    line_results = cast_gps(_parse_data_lines(files)).select(
        "upload_id",
        "file_name",
        reason.alias("reason"),
        expr("line_index + 1 AS line_no"),
        "line",
    )
    file_results = files.select("upload_id", "file_name", "reason")
    return line_results.unionByName(file_results, allowMissingColumns=True).filter(
        "reason IS NOT NULL"
    )
