"""Shared helpers for building column expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    lit,
    try_divide,
    try_element_at,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def nulls_last(*col_names: str) -> list[Column]:
    """Return ascending sort expressions for the given columns, with nulls last."""
    return [asc_nulls_last(name) for name in col_names]


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return try_divide(as_column(part) * 100.0, total)


def sum_or_zero(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 if there are no non-null values."""
    filtered_value = value if where is None else when(where, as_column(value))
    return coalesce(F.sum(filtered_value), lit(0))


def sum_columns(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [expr(f"sum(`{name}`) AS `{name}`") for name in col_names]


def sql_literal(value: str | float) -> str:
    """Format a string or number as a SQL literal, preserving full precision."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"{float(value)!r}D"


def sql_array(values: Iterable[str | float]) -> str:
    return f"array({', '.join(map(sql_literal, values))})"


def lookup(key: ColumnOrName, mapping: Mapping[str, str | float]) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    return try_element_at(
        expr(f"map_from_arrays({sql_array(mapping)}, {sql_array(mapping.values())})"),
        key,
    )


def with_column_once(df: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into the filter, re-evaluating it for every
    comparison. Filters on the output of a generator such as ``explode`` are not pushed down.
    """
    return df.withColumn(col_name, explode(array(value)))
