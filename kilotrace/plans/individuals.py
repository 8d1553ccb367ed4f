"""Select the GPS cohort and clean its survey records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from kilotrace.functions.parsing import parse_double, parse_int

# Default values for unanswered questions.
DEFAULT_ANSWERS = {"driving_licence": "Unknown", "navigo_sub": "No", "nb_car": 0}


def in_gps_cohort() -> Column:
    """Return a predicate for participants who have a non-null id and were issued a GPS logger."""
    return expr("id IS NOT NULL AND lower(string(gps_record)) = 'true'")


def select_gps_cohort(individuals: DataFrame) -> DataFrame:
    """Return the survey records of participants who carried a GPS logger."""
    return individuals.filter(in_gps_cohort())


def cast_individuals(individuals: DataFrame) -> DataFrame:
    """Cast the numeric columns. Unparseable values become null; implausible values are kept."""
    int_cols = {name: parse_int(name) for name in ("age", "nb_car", "nbpers_house")}
    return individuals.withColumns(
        {**int_cols, "weight_indiv": parse_double("weight_indiv")}
    )


def fill_individual_defaults(individuals: DataFrame) -> DataFrame:
    """Fill null answers from ``DEFAULT_ANSWERS``."""
    return individuals.withColumns(
        {
            name: coalesce(name, lit(default))
            for name, default in DEFAULT_ANSWERS.items()
        }
    )


def clean_individuals(individuals: DataFrame) -> DataFrame:
    """Return the GPS cohort's typed survey records. Duplicates are kept and unknown columns pass through."""
    return fill_individual_defaults(cast_individuals(select_gps_cohort(individuals)))


def cohort_ids(cohort: DataFrame) -> DataFrame:
    return cohort.select("id").distinct()
