"""Entry points that run the spatial analyses on the raw tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from kilotrace.plans.study import Study
from kilotrace.spatial import basins, corridors, flows, grids, places, rides, territory


def emission_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CO2 emissions by grid cell at three resolutions."""
    return grids.emission_grid(Study.from_tables(spark, data_dir).segments)


def approx_cell_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct people in each grid cell, per month and overall."""
    return grids.cell_visitors(Study.from_tables(spark, data_dir).points)


def approx_busy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent transitions between grid cells."""
    return grids.busy_links(Study.from_tables(spark, data_dir).segments)


def area_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a territorial inventory of distance and CO2 by area and mode category."""
    study = Study.from_tables(spark, data_dir)
    return territory.area_emissions(study.segments, study.table("areas"))


def declared_area_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each track starts and ends in the areas declared in the diary."""
    study = Study.from_tables(spark, data_dir)
    return territory.declared_area_check(
        study.tracks, study.diary, study.table("areas")
    )


def home_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each person's home cell from their night-time GPS points."""
    return places.home_cells(Study.from_tables(spark, data_dir).points)


def radius_of_gyration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the size of each participant's activity space."""
    study = Study.from_tables(spark, data_dir)
    return places.radius_of_gyration(study.fixes, study.timed_trips)


def personal_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the places that each person visits, with the CO2 emitted travelling to them."""
    return places.personal_places(Study.from_tables(spark, data_dir).tracks)


def shared_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of participants' trips that start and end at the same places and times."""
    return rides.shared_rides(Study.from_tables(spark, data_dir).tracks)


def occupancy_adjusted_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each car trip's CO2 among the participants who rode together."""
    study = Study.from_tables(spark, data_dir)
    return rides.occupancy_adjusted_emissions(study.tracks, study.diary)


def destination_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous zones where many people end their trips."""
    return flows.destination_hotspots(Study.from_tables(spark, data_dir).tracks)


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grid cells by their PageRank centrality in the trip network."""
    return flows.cell_flow_rank(Study.from_tables(spark, data_dir).tracks)


def mobility_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide the region into basins that contain most of their own trips, for use as planning units."""
    return basins.mobility_basins(Study.from_tables(spark, data_dir).tracks)


def route_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign car trips to shared corridors, ranked by CO2 as candidates for transit or carpooling."""
    return corridors.route_corridors(Study.from_tables(spark, data_dir).segments)
