"""Reweight the GPS cohort to match all respondents (iterative proportional fitting)."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, lit

from kilotrace.functions.columns import sql_array
from kilotrace.operators.joins import lookup_join
from kilotrace.plans.individuals import (
    cast_individuals,
    fill_individual_defaults,
    in_gps_cohort,
)
from kilotrace.sources.scratch import checkpoint

AGE_GROUPS = {
    "unknown": "age IS NULL",
    "under_30": "age < 30",
    "30_to_59": "age < 60",
    "60_plus": "age >= 60",
}

# The contingency table of age group by car ownership has eight cells, indexed in row-major order.
_SHAPE = (len(AGE_GROUPS), 2)
_CELLS = range(_SHAPE[0] * _SHAPE[1])


def raked_cohort_weights(individuals: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute a ``raked_weight`` for each weighted cohort record, matching the sex, age and car ownership margins.

    A raked weight is the original weight times a sex factor and an age/car cell factor, so records are
    aggregated once and the iterations use only those sums. Sex is free text with unbounded cardinality,
    so it stays in Spark; each iteration collects only the eight cell totals to the driver.
    """
    respondents = _categorize_respondents(individuals)
    by_sex = checkpoint(
        respondents.groupBy("sex").agg(
            F.sum("weight_indiv").alias("target"),
            _cell_array_expr("sum(IF(cell = {cell}, weight_indiv, 0))").alias(
                "everyone"
            ),
            _cell_array_expr(
                "sum(IF(cell = {cell} AND in_cohort, weight_indiv, 0))"
            ).alias("cohort"),
        )
    )
    targets = _collect_cell_sums(by_sex, "everyone[{cell}]")

    def with_sex_factor(cell_factors: np.ndarray) -> DataFrame:
        weighted_total = f"aggregate(zip_with(cohort, {sql_array(cell_factors.flat)}, (w, f) -> w * f), 0D, (a, b) -> a + b)"
        return by_sex.withColumn(
            "sex_factor", expr(f"try_divide(target, {weighted_total})")
        )

    factors, sex_factors = np.ones(_SHAPE), by_sex.withColumn("sex_factor", lit(1.0))
    for _ in range(iterations):
        sex_factors = with_sex_factor(factors)
        weights = _collect_cell_sums(sex_factors, "cohort[{cell}] * sex_factor")
        for axis in (1, 0):
            target_margin, current_margin = (
                table.sum(axis, keepdims=True) for table in (targets, weights * factors)
            )
            factors = factors * np.divide(
                target_margin,
                current_margin,
                out=np.ones_like(target_margin),
                where=current_margin > 0,
            )

    return lookup_join(
        respondents.filter("in_cohort"),
        sex_factors.select("sex", "sex_factor"),
        ["sex"],
    ).selectExpr(
        "id",
        "sex",
        "age_group",
        "has_car",
        "weight_indiv",
        f"weight_indiv * sex_factor * {sql_array(factors.flat)}[cell] AS raked_weight",
    )


def _categorize_respondents(individuals: DataFrame) -> DataFrame:
    age_cases = " ".join(
        f"WHEN {predicate} THEN {index}"
        for index, predicate in enumerate(AGE_GROUPS.values())
    )
    return (
        fill_individual_defaults(cast_individuals(individuals))
        .filter("id IS NOT NULL AND weight_indiv > 0")
        .withColumn("in_cohort", in_gps_cohort())
        .selectExpr("*", f"CASE {age_cases} END AS age_index", "nb_car > 0 AS has_car")
        .withColumn("age_group", get(lit(list(AGE_GROUPS)), "age_index"))
        .withColumn("cell", expr("2 * age_index + int(has_car)"))
    )


def _cell_array_expr(template: str) -> Column:
    return expr(f"array({', '.join(template.format(cell=cell) for cell in _CELLS)})")


def _collect_cell_sums(by_sex: DataFrame, template: str) -> np.ndarray:
    return np.reshape(
        by_sex.agg(_cell_array_expr(f"coalesce(sum({template}), 0)")).first()[0], _SHAPE
    )
