"""Arithmetic on wall-clock (``timestamp_ntz``) timestamps.

``timestampdiff``, ``date_trunc`` and ``unix_timestamp`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. Subtraction and interval arithmetic do not.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, to_date, trunc

from kilotrace.functions.columns import ColumnOrName, as_column

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400

# Midnight on a Monday before all valid timestamps, so offsets from it are never negative.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("long")


def add_seconds(timestamp: ColumnOrName, seconds: Column | int) -> Column:
    return as_column(timestamp) + expr("INTERVAL 1 SECOND") * seconds


def to_second_index(timestamp: ColumnOrName) -> Column:
    """Convert ``timestamp`` to whole seconds since ``_ORIGIN``."""
    return seconds_between(expr(_ORIGIN), timestamp)


def to_period_index(timestamp: ColumnOrName, period_s: int) -> Column:
    """Return the index of the period containing ``timestamp``. Periods align with hours, days and weeks."""
    return floor(to_second_index(timestamp) / period_s)


def period_start(period_index: ColumnOrName, period_s: int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return add_seconds(expr(_ORIGIN), as_column(period_index) * period_s)


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the date of the Monday on or before ``timestamp``."""
    return trunc(to_date(timestamp), "week")
