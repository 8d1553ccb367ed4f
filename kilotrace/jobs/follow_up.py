"""Follow-up analyses computed from the stage outputs of a weekly run, without reading its raw inputs."""

from collections.abc import Callable
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from kilotrace.errors import InputError
from kilotrace.jobs.stages import EXPORT_DATASET, TRIP_EMISSIONS_DATASET, Workspace
from kilotrace.jobs.weekly import WeeklyRun
from kilotrace.operators.crowds import rebalance_skewed_slices
from kilotrace.plans import emissions
from kilotrace.plans.individuals import cohort_ids
from kilotrace.plans.points import FIX_COLUMNS
from kilotrace.plans.study import Study
from kilotrace.reports import journeys, modes, people
from kilotrace.sources.files import Journal
from kilotrace.sources.tables import REQUIRED_COLUMNS
from kilotrace.spatial.territory import area_emissions


class SavedStudy(Study):
    """A study backed by the outputs of a completed weekly run, using that run's assumptions.

    The workspace's source supplies only auxiliary tables such as ``areas``. ``trip_facts`` is materialized on first
    use, as is ``trip_emissions`` if the run did not save it. Both are reused until the next weekly run writes to
    the same output directory.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._run = WeeklyRun(workspace)
        self._run_id, assumptions = self._run.finished()
        super().__init__(workspace.source, assumptions)

    def table(self, name: str) -> DataFrame:
        if name in REQUIRED_COLUMNS:
            raise InputError(
                f"This analysis needs the raw table {name}, which a weekly run does not keep"
            )
        return super().table(name)

    @cached_property
    def cohort(self) -> DataFrame:
        return self._workspace.load("individuals_clean")

    @cached_property
    def cohort_ids(self) -> DataFrame:
        return cohort_ids(self.cohort)

    @cached_property
    def clean_trips(self) -> DataFrame:
        return self._workspace.load("trips_clean")

    @cached_property
    def classified_trips(self) -> DataFrame:
        return self._workspace.load("trips_complexity")

    @cached_property
    def matched_points(self) -> DataFrame:
        return self._workspace.load("gps_with_trip")

    @cached_property
    def fixes(self) -> DataFrame:
        return rebalance_skewed_slices(
            self.matched_points.select(*FIX_COLUMNS), self._workspace.load("gps_sample")
        )

    @cached_property
    def fixes_with_speed(self) -> DataFrame:
        return rebalance_skewed_slices(
            self.matched_points.select(*FIX_COLUMNS, "speed"),
            self._workspace.load("gps_sample"),
        )

    @cached_property
    def trip_fixes(self) -> DataFrame:
        return emissions.matched_to_fixes(*self._workspace.load_matched())

    @cached_property
    def profiles(self) -> DataFrame:
        return self._workspace.load(EXPORT_DATASET)

    @cached_property
    def trip_emissions(self) -> DataFrame:
        if self._run.report("measure").get(
            "trips_saved"
        ) and self._workspace.is_complete(TRIP_EMISSIONS_DATASET):
            return self._workspace.load(TRIP_EMISSIONS_DATASET)
        return self._saved(
            TRIP_EMISSIONS_DATASET, lambda: emissions.summarize_trips(self.stretches)
        )

    @cached_property
    def facts(self) -> DataFrame:
        metrics_df = self.trip_emissions.withColumnsRenamed(
            {"trip_distance_km": "distance_km", "trip_co2_g": "co2_g"}
        )
        return self._saved(
            "trip_facts", lambda: emissions.trip_facts(self.diary, metrics_df)
        )

    def _saved(self, dataset: str, build: Callable[[], DataFrame]) -> DataFrame:
        lineage = Journal(self.source.spark, f"{self._workspace.output_dir}/_derived")
        if lineage.latest.get(
            dataset
        ) != self._run_id or not self._workspace.is_complete(dataset):
            self._workspace.save(dataset, build())
            lineage.append({**lineage.latest, dataset: self._run_id})
        return self._workspace.load(dataset)


class Analysis(NamedTuple):
    """A report builder, with SQL expressions for the summary's two grouping columns and CO2 in kilograms."""

    build: Callable[[Study], DataFrame]
    group_a: str
    group_b: str
    co2_kg: str = "co2_g / 1000"


ANALYSES = {
    "emissions_by_mode": Analysis(
        lambda study: modes.emissions_by_mode(study.trip_emissions),
        "main_mode_std",
        "trip_complexity",
        "co2_kg",
    ),
    "od_matrix": Analysis(
        lambda study: journeys.od_matrix(study.facts), "area_o", "area_d"
    ),
    "area_emissions": Analysis(
        lambda study: area_emissions(study.segments, study.table("areas")),
        "area_code",
        "main_mode_std",
    ),
    "home_based_tours": Analysis(
        lambda study: journeys.home_based_tours(study.facts), "id", "tour_no"
    ),
    "weighted_emissions_by_district": Analysis(
        lambda study: people.weighted_emissions_by_district(
            study.profiles, study.table("areas")
        ),
        "district",
        "NULL",
        "total_co2_kg_week",
    ),
}


def run_analyses(workspace: Workspace, analysis_name: str | None = None) -> DataFrame:
    """Write all analyses, or only ``analysis_name``, under ``analyses/`` and return a summary of the saved rows."""
    if analysis_name is not None and analysis_name not in ANALYSES:
        raise InputError(
            f"There is no analysis {analysis_name}; choose one of {', '.join(ANALYSES)}"
        )
    study, summary_dfs = SavedStudy(workspace), []
    for name in [analysis_name] if analysis_name else ANALYSES:
        build, group_a, group_b, co2_kg = ANALYSES[name]
        workspace.save(f"analyses/{name}", build(study))
        columns = (
            f"string({group_a}) AS group_a",
            f"string({group_b}) AS group_b",
            f"{co2_kg} AS co2_kg",
        )
        summary_dfs.append(
            workspace.load(f"analyses/{name}").selectExpr(
                f"'{name}' AS analysis", *columns
            )
        )
    return reduce(DataFrame.union, summary_dfs)
