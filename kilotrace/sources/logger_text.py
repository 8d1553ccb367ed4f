"""Parse GPS logger output: a header followed by one unquoted, comma-separated GPS fix per line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    expr,
    regexp_replace,
    size,
    split,
    struct,
)

from kilotrace.functions.columns import ColumnOrName

# Maps each raw GPS column name to its header in logger files.
LOGGER_HEADERS = {
    "local_datetime": "LOCAL DATETIME",
    "latitude": "LATITUDE",
    "longitude": "LONGITUDE",
    "speed": "SPEED",
    "valid": "VALID",
}
_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def header_layout(header: ColumnOrName) -> Column:
    """Parse a header into a struct of its field count (``width``) and each column's 1-based position (0 if missing)."""
    names = split(regexp_replace(header, _BYTE_ORDER_MARK, ""), ",")
    positions = [
        array_position(names, label).cast("int").alias(name)
        for name, label in LOGGER_HEADERS.items()
    ]
    return struct(size(names).alias("width"), *positions)


def with_logger_fields(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into the raw GPS columns using its file's ``layout``.

    ``fits_header`` indicates whether the line has the same field count as the header. If not, all GPS columns
    are null, since the values may be misaligned. Missing columns and empty fields are also null.
    """
    field_exprs = {
        name: expr(
            f"nullif(IF(fits_header, get(_fields, layout.{name} - 1), NULL), '')"
        )
        for name in LOGGER_HEADERS
    }
    return (
        lines.withColumn("_fields", split("line", ","))
        .withColumn("fits_header", expr("size(_fields) <=> layout.width"))
        .withColumns(field_exprs)
        .drop("_fields", "layout")
    )
