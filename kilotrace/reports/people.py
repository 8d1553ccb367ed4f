"""Emission reports by demographic group.

All reports take profiles as input, including zero emitters and duplicate survey responses.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, grouping_id, lit, try_divide

from kilotrace.functions.columns import nulls_last, percent
from kilotrace.operators.joins import lookup_join
from kilotrace.operators.ranking import split_into_ntiles, top_n, value_ranks
from kilotrace.sources.scratch import checkpoint

_PERSON_COUNT_EXPR = "count(*) AS person_count"
_MEAN_CO2_EXPR = "avg(co2_kg_per_week) AS avg_co2_kg_week"


def population_emissions(profiles: DataFrame) -> DataFrame:
    """Return one row with the person count and the unweighted mean and total weekly CO2."""
    return profiles.selectExpr(
        _PERSON_COUNT_EXPR,
        _MEAN_CO2_EXPR,
        "sum(co2_kg_per_week) AS total_co2_kg_population_week",
    )


def mean_emissions_by(profiles: DataFrame, column: str) -> DataFrame:
    """Return mean weekly CO2 and person count grouped by ``column``. Nulls form their own group."""
    return profiles.groupBy(column).agg(expr(_MEAN_CO2_EXPR), expr(_PERSON_COUNT_EXPR))


def emissions_by_car_ownership(profiles: DataFrame) -> DataFrame:
    return mean_emissions_by(profiles, "nb_car").orderBy("nb_car")


def emissions_by_sex(profiles: DataFrame) -> DataFrame:
    return mean_emissions_by(profiles, "sex")


def top_emitters(profiles: DataFrame, limit: int = 10) -> DataFrame:
    """Return the highest emitters with their rank in ``place``. Ties are broken by ascending id."""
    person_columns = ("id", "age", "sex", "nb_car")
    order_by = [desc("co2_kg_per_week"), *nulls_last(*person_columns)]
    return top_n(profiles.select(*person_columns, "co2_kg_per_week"), order_by, limit)


def demographic_cube(profiles: DataFrame) -> DataFrame:
    """Compute mean CO2 and distance by sex, age decade, car count and transit pass, with all subtotals.

    ``rolled_up`` is the grouping ID: a bitmask of the rolled-up dimensions in that order, most significant bit first.
    """
    return (
        profiles.withColumn(
            "age_decade", expr("IF(age BETWEEN 0 AND 119, age - age % 10, NULL)")
        )
        .cube("sex", "age_decade", "nb_car", "navigo_sub")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *map(
                expr,
                (
                    _PERSON_COUNT_EXPR,
                    _MEAN_CO2_EXPR,
                    "avg(total_distance_km_week) AS avg_distance_km_week",
                ),
            ),
        )
        .selectExpr("rolled_up", "* EXCEPT (rolled_up)")
    )


def weighted_emissions_by_district(profiles: DataFrame, areas: DataFrame) -> DataFrame:
    """Estimate population-level CO2 per home district using the person survey weights.

    ``effective_sample`` is Kish's effective sample size: the size of an unweighted sample with equal precision.
    """
    district_lookup = areas.selectExpr("area_code AS home_area", "district")
    agg_exprs = (
        _PERSON_COUNT_EXPR,
        "sum(weight_indiv) AS population",
        "sum(weight_indiv * co2_kg_per_week) AS total_co2_kg_week",
        "sum(weight_indiv * co2_kg_per_week) / sum(weight_indiv) AS avg_co2_kg_week",
        "try_divide(pow(sum(weight_indiv), 2), sum(weight_indiv * weight_indiv)) AS effective_sample",
    )
    weighted_profiles = lookup_join(
        profiles.filter("weight_indiv > 0"), district_lookup, ["home_area"], "left"
    )
    return weighted_profiles.groupBy("district").agg(*map(expr, agg_exprs))


def emission_deciles(profiles: DataFrame) -> DataFrame:
    """Compute each decile's share of total CO2 and the Gini coefficient, using exact ranks."""
    ranks = value_ranks(
        checkpoint(profiles.selectExpr("co2_kg_per_week AS kg")), [], "kg"
    )
    agg_exprs = (
        "sum(copies) AS person_count",
        "min(kg) AS min_kg",
        "max(kg) AS max_kg",
        "sum(kg * copies) AS total_kg",
        # 2 * before + copies - total is the mean Gini weight (2r - n - 1) over the ranks r of the tied rows.
        "sum(kg * copies * (2 * before + copies - total) / total) AS spread_kg",
    )
    deciles = (
        split_into_ntiles(ranks, lit(10))
        .groupBy(expr("int(part) AS decile"))
        .agg(*map(expr, agg_exprs))
    )
    global_window = Window.partitionBy()
    overall_kg = F.sum("total_kg").over(global_window)
    return deciles.withColumns(
        {
            "share_pct": percent("total_kg", overall_kg),
            "gini": try_divide(F.sum("spread_kg").over(global_window), overall_kg),
        }
    ).drop("spread_kg")
