"""Entry points that run the emission reports on the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from kilotrace.plans.study import Study
from kilotrace.reports import journeys, modes, people, periods, sensitivity


def population_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's mean and total weekly CO2."""
    return people.population_emissions(Study.from_tables(spark, data_dir).profiles)


def emissions_by_car_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean weekly CO2 by household car count, in ascending order of car count."""
    return people.emissions_by_car_ownership(
        Study.from_tables(spark, data_dir).profiles
    )


def emissions_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean weekly CO2 by sex, using the raw survey values."""
    return people.emissions_by_sex(Study.from_tables(spark, data_dir).profiles)


def top_emitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten participants with the highest weekly CO2."""
    return people.top_emitters(Study.from_tables(spark, data_dir).profiles)


def demographic_emissions_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly CO2 for every combination of sex, age decade, car count and transit pass, with subtotals."""
    return people.demographic_cube(Study.from_tables(spark, data_dir).profiles)


def weighted_emissions_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate population-level weekly CO2 per home district using survey weights."""
    study = Study.from_tables(spark, data_dir)
    return people.weighted_emissions_by_district(study.profiles, study.table("areas"))


def emission_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure CO2 inequality across participants with decile shares and the Gini coefficient."""
    return people.emission_deciles(Study.from_tables(spark, data_dir).profiles)


def mode_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by raw mode code and category, to help identify codes without an emission factor."""
    return modes.mode_distribution(
        Study.from_tables(spark, data_dir).standardized_trips
    )


def top_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently reported main modes."""
    return modes.top_modes(Study.from_tables(spark, data_dir).clean_trips)


def emissions_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance and CO2 by mode category and trip complexity."""
    return modes.emissions_by_mode(Study.from_tables(spark, data_dir).trip_emissions)


def emissions_by_trip_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's CO2 by trip length, to show the share from trips short enough to walk or cycle."""
    return modes.emissions_by_trip_length(
        Study.from_tables(spark, data_dir).trip_emissions
    )


def weighted_modal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survey-weighted modal split for each trip purpose."""
    return modes.weighted_modal_split(
        Study.from_tables(spark, data_dir).standardized_trips
    )


def mode_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfers between consecutive modes within trips."""
    return modes.mode_transfers(Study.from_tables(spark, data_dir).clean_trips)


def hourly_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance and CO2 by weekday, hour and mode category."""
    return periods.hourly_emissions(Study.from_tables(spark, data_dir).stretches)


def calendar_week_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-person CO2 for each calendar week, normalized by the person-days with GPS data."""
    study = Study.from_tables(spark, data_dir)
    return periods.calendar_week_emissions(
        study.points, study.cohort_ids, study.stretches
    )


def od_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix with weighted trip counts, measured CO2 and the dominant mode."""
    return journeys.od_matrix(Study.from_tables(spark, data_dir).facts)


def publishable_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flows between areas. Flows with fewer than three people are rolled up to districts or pooled."""
    study = Study.from_tables(spark, data_dir)
    return journeys.publishable_flows(study.facts, study.table("areas"))


def mode_shift_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate avoidable car CO2 for each origin-destination pair.

    The alternative must be a lower-emission mode observed on the same pair with a similar trip duration.
    """
    study = Study.from_tables(spark, data_dir)
    return journeys.mode_shift_potential(study.facts, study.table("areas"))


def home_based_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each person's consecutive trips into tours that end at home, with their purposes and CO2."""
    return journeys.home_based_tours(Study.from_tables(spark, data_dir).facts)


def factor_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each participant's CO2 under each emission factor scenario."""
    study = Study.from_tables(spark, data_dir)
    return sensitivity.factor_scenarios(
        study.trip_emissions, study.cohort_ids, study.table("factor_sets")
    )


def multimodal_emission_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error bounds for applying the main mode's emission factor to an entire multi-modal trip."""
    study = Study.from_tables(spark, data_dir)
    return sensitivity.multimodal_emission_range(study.facts, study.timed_trips)


def filtered_trip_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip distance and CO2 excluding GPS jumps and long signal gaps, along with the excluded amounts."""
    return sensitivity.filtered_trip_emissions(
        Study.from_tables(spark, data_dir).segments
    )
