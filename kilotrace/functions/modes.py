"""Transport modes, their emission categories and factors."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    greatest,
    least,
    lit,
    when,
)

from kilotrace.assumptions import EMISSION_FACTORS, MODE_CATEGORIES
from kilotrace.functions.columns import ColumnOrName, lookup

LEG_MODES = ("mode_1", "mode_2", "mode_3", "mode_4", "mode_5")
MODE_COLUMNS = ("main_mode", *LEG_MODES)
LEG_CATEGORIES = tuple(f"{name}_std" for name in LEG_MODES)


def mode_category(
    mode: ColumnOrName, categories: Mapping[str, str] = MODE_CATEGORIES
) -> Column:
    """Map a mode code to its emission category by exact match, returning null for unknown codes."""
    return lookup(mode, categories)


def emission_factor(
    category: ColumnOrName, factors: Mapping[str, float] = EMISSION_FACTORS
) -> Column:
    """Return the emission factor in grams of CO2 per km, or 0 for a null or unknown category."""
    return coalesce(lookup(category, factors), lit(0.0))


def non_null_modes(mode_cols: Sequence[str] = LEG_MODES) -> Column:
    """Return an array of a trip's non-null modes, in column order."""
    return array_compact(array(*mode_cols))


def trip_complexity(mode_cols: Sequence[str] = LEG_CATEGORIES) -> Column:
    """Return ``Multi`` if the columns contain more than one distinct non-null value, otherwise ``Single``."""
    return when(least(*mode_cols) != greatest(*mode_cols), "Multi").otherwise("Single")
