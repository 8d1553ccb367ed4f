"""Trips, distance and CO2 by transport mode."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from kilotrace.functions.columns import percent
from kilotrace.functions.modes import MODE_COLUMNS, non_null_modes
from kilotrace.operators.ranking import top_n
from kilotrace.plans.trips import TRIP_LABELS

LENGTH_BANDS_KM = (0, 1, 2, 5, 10, 20, 50, 100)

_TRIP_COUNT_EXPR = "count(*) AS trip_count"
_DISTINCT_PEOPLE_EXPR = "count(DISTINCT id) AS people"
_TOTAL_EXPRS = (
    "sum(trip_distance_km) AS distance_km",
    "sum(trip_co2_g) / 1000 AS co2_kg",
)


def mode_distribution(standardized_trips: DataFrame) -> DataFrame:
    """Count trips per mode column and raw code. A null ``category`` marks an unmapped code with no emission factor."""
    values = ", ".join(f"'{name}', {name}, {name}_std" for name in MODE_COLUMNS)
    return (
        standardized_trips.selectExpr(
            f"stack({len(MODE_COLUMNS)}, {values}) AS (mode_column, raw_mode, category)"
        )
        .filter("raw_mode IS NOT NULL")
        .groupBy("mode_column", "raw_mode", "category")
        .agg(expr(_TRIP_COUNT_EXPR))
    )


def top_modes(trips: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most frequent raw main modes, with their rank as ``place``. Ties are broken by ascending code."""
    return top_n(
        trips.groupBy("main_mode").agg(expr(_TRIP_COUNT_EXPR)),
        [desc("trip_count"), "main_mode"],
        limit,
    )


def emissions_by_mode(trip_emissions: DataFrame) -> DataFrame:
    """Aggregate distance and CO2 by mode category and trip complexity, with each group's share of the total."""
    totals = trip_emissions.groupBy(*TRIP_LABELS).agg(
        *map(expr, (_TRIP_COUNT_EXPR, _DISTINCT_PEOPLE_EXPR, *_TOTAL_EXPRS))
    )
    # An unpartitioned window is safe here: the input has at most two rows per category.
    global_window = Window.partitionBy()
    return totals.withColumns(
        {
            "distance_pct": percent(
                "distance_km", F.sum("distance_km").over(global_window)
            ),
            "co2_pct": percent("co2_kg", F.sum("co2_kg").over(global_window)),
        }
    )


def emissions_by_trip_length(trip_emissions: DataFrame) -> DataFrame:
    """Sum CO2 by category and length band. The running total is the saving from shifting trips up to that length."""
    when_clauses = " ".join(
        f"WHEN trip_distance_km >= {km} THEN {km}" for km in reversed(LENGTH_BANDS_KM)
    )
    category_window = Window.partitionBy("main_mode_std")
    return (
        trip_emissions.groupBy(
            "main_mode_std", expr(f"CASE {when_clauses} END AS band_from_km")
        )
        .agg(*map(expr, (_TRIP_COUNT_EXPR, *_TOTAL_EXPRS)))
        .withColumn(
            "cumulative_co2_kg",
            F.sum("co2_kg").over(category_window.orderBy("band_from_km")),
        )
        .withColumn(
            "cumulative_pct",
            percent("cumulative_co2_kg", F.sum("co2_kg").over(category_window)),
        )
    )


def weighted_modal_split(standardized_trips: DataFrame) -> DataFrame:
    """Compute each mode category's share of the population's trips per purpose, weighted by ``weight_day``."""
    purpose_total = F.sum("weighted_trips").over(Window.partitionBy("purpose_d"))
    return (
        standardized_trips.filter("weight_day > 0")
        .groupBy("purpose_d", "main_mode_std")
        .agg(expr(_TRIP_COUNT_EXPR), expr("sum(weight_day) AS weighted_trips"))
        .withColumn("share_pct", percent("weighted_trips", purpose_total))
    )


def mode_transfers(trips: DataFrame) -> DataFrame:
    """Count transfers between the raw modes of consecutive legs within a trip, skipping null legs."""
    from_mode_total = F.sum("transfer_count").over(Window.partitionBy("from_mode"))
    return (
        trips.select("id", non_null_modes().alias("legs"))
        .selectExpr("id", "legs", "posexplode(legs) AS (slot, to_mode)")
        .filter("slot > 0")
        .groupBy(expr("legs[slot - 1] AS from_mode"), "to_mode")
        .agg(expr("count(*) AS transfer_count"), expr(_DISTINCT_PEOPLE_EXPR))
        .withColumn("share_pct", percent("transfer_count", from_mode_total))
    )
