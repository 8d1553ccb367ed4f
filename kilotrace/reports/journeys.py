"""Reports on origin-destination flows and trip chains."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    lit,
    median,
    sort_array,
    struct,
    when,
)

from kilotrace.functions.clock import HOUR_S, MINUTE_S, to_period_index, seconds_between
from kilotrace.functions.columns import lookup, sum_or_zero, sum_columns
from kilotrace.operators.joins import semi_join, lookup_join
from kilotrace.operators.ranking import with_running_total
from kilotrace.plans.emissions import MAX_GROUND_SPEED_KMH
from kilotrace.sources.scratch import checkpoint

# Maximum plausible mean door-to-door speed for slower modes. Other modes default to MAX_GROUND_SPEED_KMH.
TOP_SPEEDS_KMH = {
    "BIKE": 30,
    "BUS": 80,
    "ELECT_BIKE": 35,
    "ELECT_SCOOTER": 30,
    "TRAMWAY": 60,
    "WALKING": 8,
}


def od_matrix(facts: DataFrame) -> DataFrame:
    """Compute raw and weighted trip counts, distance, CO2 and most frequent mode per declared origin-destination."""
    mode_stats = facts.groupBy("area_o", "area_d", "main_mode").agg(
        count("*").alias("trip_count"),
        count("distance_km").alias("measured_trips"),
        sum_or_zero("weight_day", where=expr("weight_day > 0")).alias("weighted_trips"),
        sum_or_zero("distance_km").alias("distance_km"),
        sum_or_zero("co2_g").alias("co2_g"),
    )
    return mode_stats.groupBy("area_o", "area_d").agg(
        *sum_columns(
            "trip_count", "measured_trips", "weighted_trips", "distance_km", "co2_g"
        ),
        expr("min(struct(-trip_count, main_mode)).main_mode AS leading_mode"),
    )


def home_based_tours(facts: DataFrame) -> DataFrame:
    """Chain each person's trips into tours. A tour ends at home, or with the person's last trip."""
    order_by = ("start_ts", "end_ts", "tripkey")
    trips = checkpoint(
        facts.selectExpr(
            "id",
            *order_by,
            "coalesce(purpose_d, 'UNKNOWN') AS purpose",
            "distance_km",
            "co2_g",
        )
    )
    with_home_arrival_count = with_running_total(
        trips,
        ["id"],
        order_by,
        to_period_index("start_ts", HOUR_S),
        expr("int(purpose = 'HOME')"),
    )
    return (
        with_home_arrival_count.groupBy("id", expr("int(before + 1) AS tour_no"))
        .agg(
            sort_array(collect_list(struct(*order_by, "purpose"))).alias("stops"),
            sum_or_zero("distance_km").alias("distance_km"),
            sum_or_zero("co2_g").alias("co2_g"),
        )
        .selectExpr(
            "id",
            "tour_no",
            "stops[0].start_ts AS start_ts",
            "element_at(stops, -1).end_ts AS end_ts",
            "bigint(size(stops)) AS trip_count",
            "stops.purpose AS purposes",
            "element_at(stops, -1).purpose = 'HOME' AS ends_home",
            "distance_km",
            "co2_g",
        )
    )


def publishable_flows(
    facts: DataFrame, areas: DataFrame, min_people: int = 3
) -> DataFrame:
    """Aggregate origin-destination flows at the finest granularity that meets the anonymity threshold.

    An area pair is published if it has at least ``min_people`` distinct people. Other trips are rolled up to
    district pairs under the same threshold, and the remainder forms one ``rest`` row with null locations. Every
    trip is counted in exactly one row, so rows are additive and suppressed flows cannot be recovered by
    differencing. If ``rest`` is below the threshold, the smallest other row is merged into it; if there is no
    other row, the result is empty.
    """
    trips = facts.groupBy("id", "area_o", "area_d").agg(
        count("*").alias("trip_count"),
        *(sum_or_zero(name).alias(name) for name in ("distance_km", "co2_g")),
    )
    for suffix in "od":
        districts = areas.selectExpr(
            f"area_code AS area_{suffix}", f"district AS district_{suffix}"
        )
        trips = lookup_join(trips, districts, [f"area_{suffix}"], "left")

    flow_template = "struct({} AS level, {} AS origin, {} AS destination)"
    rest_expr = flow_template.format("'rest'", "string(NULL)", "string(NULL)")
    flows = trips.withColumn("flow", expr(rest_expr))
    for level in ("area", "district"):
        od_keys = [f"{level}_o", f"{level}_d"]
        flows = checkpoint(flows)
        unassigned = flows.filter(
            "flow.level = 'rest' AND district_o IS NOT NULL AND district_d IS NOT NULL"
        )
        threshold_flags = unassigned.groupBy(*od_keys).agg(
            expr(f"count(DISTINCT id) >= {min_people} AS safe")
        )
        flow_expr = f"IF(safe AND flow.level = 'rest', {flow_template.format(repr(level), *od_keys)}, flow)"
        flows = (
            lookup_join(flows, threshold_flags, od_keys, "left")
            .withColumn("flow", expr(flow_expr))
            .drop("safe")
        )

    agg_exprs = [
        expr("count(DISTINCT id) AS people"),
        *sum_columns("trip_count", "distance_km", "co2_g"),
    ]
    totals = checkpoint(flows.groupBy("flow").agg(*agg_exprs))
    if not totals.filter(f"people < {min_people}").isEmpty():
        smallest = (
            totals.filter(f"people >= {min_people}")
            .selectExpr("min(struct(trip_count, flow)).flow")
            .scalar()
        )
        merged_flow = when(col("flow") == smallest, expr(rest_expr)).otherwise(
            col("flow")
        )
        totals = flows.withColumn("flow", merged_flow).groupBy("flow").agg(*agg_exprs)
    return totals.filter(f"people >= {min_people}").select(
        "flow.*", *totals.columns[1:]
    )


def mode_shift_potential(
    facts: DataFrame, areas: DataFrame, max_slowdown: float = 1.5, min_people: int = 2
) -> DataFrame:
    """Find the lowest-emission observed alternative for each origin-destination pair travelled by car.

    Trips with an implausible speed for their mode are excluded. A category is eligible if at least ``min_people``
    use it for that pair, it emits less per km, and its median declared duration is at most ``max_slowdown`` times
    the car's. ``avoidable_co2_kg`` is the saving from shifting the car distance to that category.
    """
    duration_s = seconds_between("start_ts", "end_ts")
    max_speed_kmh = coalesce(
        lookup("main_mode", TOP_SPEEDS_KMH), lit(MAX_GROUND_SPEED_KMH)
    )
    trips = facts.filter("area_o <> area_d").filter(
        col("distance_km") * HOUR_S <= max_speed_kmh * duration_s
    )
    for area_column in ("area_o", "area_d"):
        trips = semi_join(
            trips, areas.selectExpr(f"area_code AS {area_column}"), [area_column]
        )
    category_stats = trips.groupBy(
        "area_o", "area_d", expr("main_mode_std AS category")
    ).agg(
        count("*").alias("trips"),
        count_distinct("id").alias("people"),
        (median(duration_s) / MINUTE_S).alias("minutes"),
        *sum_columns("distance_km", "co2_g"),
    )
    option_expr = "struct(co2_g / distance_km AS g_per_km, category, trips, people, minutes, distance_km)"
    is_eligible = (
        f"o.category IS NOT NULL AND o.people >= {min_people} "
        f"AND o.g_per_km < car.g_per_km AND o.minutes <= {max_slowdown} * car.minutes"
    )
    return (
        category_stats.groupBy("area_o", "area_d")
        .agg(expr(f"collect_list({option_expr}) AS options"))
        .withColumn("car", expr("explode(filter(options, o -> o.category = 'Car'))"))
        .withColumn("best", expr(f"array_min(filter(options, o -> {is_eligible}))"))
        .selectExpr(
            "area_o",
            "area_d",
            "car.trips AS car_trips",
            "car.minutes AS car_minutes",
            "car.distance_km * car.g_per_km / 1000 AS car_co2_kg",
            "best.category AS alternative",
            "best.trips AS alternative_trips",
            "best.people AS alternative_people",
            "best.minutes AS alternative_minutes",
            "coalesce(car.distance_km * (car.g_per_km - best.g_per_km) / 1000, 0) AS avoidable_co2_kg",
        )
    )
