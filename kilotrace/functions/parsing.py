"""Strict parsers for string columns. Malformed values become null and never raise an error.

Each parser takes a column name or a SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cast validates the syntax; this pattern rejects other forms it would accept, such as NaN, 1d and 0x1p3.
_DECIMAL_CHARACTERS = r"\A[0-9.eE+\s-]*+\z"
# The cast validates the date; this pattern rejects short, padded and time-zone-qualified formats, and year 0.
_TIMESTAMP_SHAPE = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_double(expr: str) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding whitespace."""
    # Fast path: unpadded, non-hexadecimal strings that end in a digit can skip the expensive regex.
    can_skip_regex = f"""
        {expr} >= '+' AND contains('0123456789', substring({expr}, -1))
        AND NOT contains({expr}, 'x') AND NOT contains({expr}, 'X')
    """
    parsed = f"try_cast(IF(({can_skip_regex}) OR {expr} RLIKE r'{_DECIMAL_CHARACTERS}', {expr}, NULL) AS double)"
    return F.expr(f"nullif(nullif({parsed}, double('inf')), double('-inf'))")


def parse_int(expr: str) -> Column:
    """Parse a number and truncate it toward zero (``51.7`` becomes 51), returning null on 32-bit overflow."""
    return parse_double(expr).try_cast("int")


def parse_local_timestamp(expr: str) -> Column:
    """Parse exactly ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, with no time zone conversion."""
    return F.expr(
        f"try_cast(IF({expr} RLIKE r'{_TIMESTAMP_SHAPE}', {expr}, NULL) AS timestamp_ntz)"
    )


def parse_participant_id(expr: str) -> Column:
    """Extract the id from a GPS logger file name ``<id>.csv``; null for any other extension or an empty id."""
    return F.expr(
        f"IF(endswith({expr}, '.csv') AND {expr} <> '.csv', left({expr}, length({expr}) - 4), NULL)"
    )
