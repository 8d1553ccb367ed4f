"""The five stages of the weekly run. Each reads its input datasets, writes its outputs and returns a report."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema

from kilotrace.assumptions import Assumptions
from kilotrace.errors import InputError
from kilotrace.functions.columns import sum_or_zero
from kilotrace.functions.modes import LEG_CATEGORIES, MODE_COLUMNS
from kilotrace.operators.crowds import draw_sample
from kilotrace.plans import emissions, individuals, matching, points, trips
from kilotrace.quality import funnels
from kilotrace.reporting import Report, preview, publish_report
from kilotrace.reports import modes, people
from kilotrace.sources.datasets import (
    export_csv,
    export_parquet,
    read_stage,
    write_csv,
    write_stage,
)
from kilotrace.sources.files import Folder
from kilotrace.sources.scratch import checkpoint
from kilotrace.sources.tables import Source, require_columns

EXPORT_DATASET = "individuals_with_co2"
TRIP_EMISSIONS_DATASET = "trip_emissions"
# Maximum number of groups per breakdown in the stage report. The full breakdown is saved separately.
_MAX_REPORTED_GROUPS = 20


@dataclass(frozen=True)
class Workspace:
    """The inputs, output folder and settings of a run.

    ``pool_unmatched`` reproduces legacy results that included distance between points outside trips.
    ``export_files`` is the number of files per export; raise it if the cohort is too large for one.
    """

    source: Source
    output_dir: str
    assumptions: Assumptions = Assumptions()
    pool_unmatched: bool = False
    export_files: int = 1

    def settings(self) -> dict:
        return {
            **asdict(self.assumptions),
            "source": self.source.settings(),
            "pool_unmatched": self.pool_unmatched,
            "export_files": self.export_files,
        }

    def path(self, dataset: str, extension: str = "parquet") -> str:
        return f"{self.output_dir}/{dataset}.{extension}"

    def is_complete(self, dataset: str, extension: str = "parquet") -> bool:
        return Folder(self.source.spark, self.path(dataset, extension)).has("_SUCCESS")

    def save(self, dataset: str, frame: DataFrame) -> int:
        return write_stage(frame, self.path(dataset))

    def load(self, dataset: str, required: Sequence[str] = ()) -> DataFrame:
        path = self.path(dataset)
        if not self.is_complete(dataset):
            raise InputError(
                f"{path} is missing or half-written; run the stage that saves {dataset} first"
            )
        return require_columns(read_stage(self.source.spark, path), required, path)

    def save_matched(self, matched_df: DataFrame) -> int:
        """Save ``gps_with_trip`` along with a small sample that downstream jobs use to detect data skew.

        Any existing sample is truncated first, so an interrupted run never leaves a stale sample with new points.
        """
        if self.is_complete("gps_sample"):
            self.save(
                "gps_sample",
                matched_df.sparkSession.createDataFrame([], matched_df.schema).limit(0),
            )
        return write_stage(
            matched_df, self.path("gps_with_trip"), first_read=self._save_sample
        )

    def _save_sample(self, matched_df: DataFrame) -> int:
        """Save ``gps_sample`` and return the row count before sampling."""
        observation = Observation()
        self.save("gps_sample", draw_sample(matched_df, observation).hint("rebalance"))
        return observation.get["rows"]

    def load_matched(self) -> tuple[DataFrame, DataFrame]:
        return self.load("gps_with_trip", matching.MATCHED_COLUMNS), self.load(
            "gps_sample"
        )

    def publish(self, title: str, report: Report) -> None:
        publish_report(self.source.spark, self.output_dir, title, report)


def clean_people(workspace: Workspace) -> Report:
    """Save the type-cast survey records of the GPS cohort (the first half of stage one)."""
    observation = Observation()
    raw_df = workspace.source.read("individuals").observe(
        observation, F.count("*").alias("rows")
    )
    clean_count = workspace.save(
        "individuals_clean", individuals.clean_individuals(raw_df)
    )
    raw_count = observation.get["rows"]
    retention_stats = {
        "original_rows": raw_count,
        "kept_rows": clean_count,
        "cohort_ids": individuals.cohort_ids(
            workspace.load("individuals_clean")
        ).count(),
        "removed_rows": raw_count - clean_count,
        "removed_pct": _percent(raw_count - clean_count, raw_count),
    }
    return {"rows": {"individuals_clean": clean_count}, "people": retention_stats}


def _percent(count: int, total: int) -> float | None:
    return 100 * count / total if total else None


def clean(workspace: Workspace) -> Report:
    """Stage one: save the GPS cohort and its complete trips. Each file is read and counted in a single pass."""
    raw_trips_df = workspace.source.read("trips")
    observation = Observation()
    report = clean_people(workspace)
    cohort_df = workspace.load("individuals_clean")
    flagged_df = funnels.with_cohort_flag(raw_trips_df, cohort_df).observe(
        observation, funnels.funnel_counts()
    )
    complete_df = trips.drop_incomplete_trips(
        trips.drop_placeholder_trips(flagged_df.where(funnels.IN_COHORT))
    )
    row_count = workspace.save(
        "trips_clean", trips.normalize_trips(complete_df.drop(funnels.IN_COHORT))
    )
    clean_df = workspace.load("trips_clean")
    counts_df = clean_df.sparkSession.range(1).select(
        lit(list(observation.get["counts"])).alias("counts")
    )
    return {
        **report,
        "rows": {**report["rows"], "trips_clean": row_count},
        "funnel": preview(funnels.funnel_steps(counts_df), len(funnels.FUNNEL_STEPS)),
        "sample_individuals": preview(cohort_df, 5),
        "sample_trips": preview(clean_df, 5),
        "top_modes": preview(modes.top_modes(clean_df), 10),
    }


def standardize(workspace: Workspace) -> Report:
    """Stage two: add the emission category of every mode."""
    df = workspace.load("trips_clean", MODE_COLUMNS)
    row_count = workspace.save(
        "trips_std",
        trips.standardize_mode_columns(df, workspace.assumptions.mode_categories),
    )
    preview_cols = [column for mode in MODE_COLUMNS for column in (mode, f"{mode}_std")]
    return {
        "rows": {"trips_std": row_count},
        "sample_modes": preview(workspace.load("trips_std"), 10, preview_cols),
    }


def classify(workspace: Workspace) -> Report:
    """Stage three: label trips as single-mode or multi-modal."""
    classified_df = trips.classify_trip_complexity(
        workspace.load("trips_std", LEG_CATEGORIES)
    )
    return {
        "rows": {"trips_complexity": workspace.save("trips_complexity", classified_df)}
    }


def match(workspace: Workspace) -> Report:
    """Stage four: validate the GPS rows and join them to trips. The raw files are read only once."""
    input_observation = Observation()
    match_observation = Observation()
    parsed_df = points.cast_gps(workspace.source.read("gps_points")).select(
        "parsed", "valid"
    )
    observed_df = parsed_df.observe(
        input_observation,
        F.count("*").alias("raw_points"),
        count_if(points.reject_reason().isNull()).alias("valid_points"),
    )
    trips_df = trips.parse_trip_times(
        workspace.load(
            "trips_complexity", (*trips.TRIP_KEY_COLUMNS, *trips.TRIP_LABELS)
        )
    )
    matched_df = matching.build_matched_points(
        points.filter_valid_gps(observed_df), trips_df
    )
    row_count = workspace.save_matched(
        matched_df.observe(match_observation, F.count("tripkey").alias("assigned_rows"))
    )
    return {
        "rows": {"gps_with_trip": row_count},
        **input_observation.get,
        **match_observation.get,
        "assigned_pct": _percent(match_observation.get["assigned_rows"], row_count),
        "skipped_files": workspace.source.skipped_files(),
    }


def measure(workspace: Workspace) -> Report:
    """Stage five: compute distance and CO2, export the profiles and report on them."""
    assumptions = workspace.assumptions
    cohort_df = workspace.load("individuals_clean", ("id", "age", "sex", "nb_car"))
    matched_df, sample_df = workspace.load_matched()
    stretches_df = emissions.matched_to_stretches(
        matched_df, sample_df, assumptions.emission_factors, workspace.pool_unmatched
    )
    trip_emissions_df, trips_report = _measure_trips(workspace, stretches_df)
    metrics_df = emissions.person_metrics(trip_emissions_df, assumptions.diary_days)

    row_count = export_parquet(
        emissions.attach_person_metrics(cohort_df, metrics_df),
        workspace.path(EXPORT_DATASET),
        workspace.export_files,
    )
    profiles_df = workspace.load(EXPORT_DATASET)
    export_csv(
        profiles_df, workspace.path(EXPORT_DATASET, "csv"), workspace.export_files
    )

    return {
        "rows": {EXPORT_DATASET: row_count},
        **trips_report,
        **trip_emissions_df.selectExpr("count(DISTINCT id) AS people").first().asDict(),
        "overall": people.population_emissions(profiles_df).first().asDict(),
        **_save_breakdown(
            workspace,
            "by_car_ownership",
            people.emissions_by_car_ownership(profiles_df),
        ),
        **_save_breakdown(workspace, "by_sex", people.emissions_by_sex(profiles_df)),
        "top_emitters": preview(people.top_emitters(profiles_df), 10),
    }


def _measure_trips(
    workspace: Workspace, stretches_df: DataFrame
) -> tuple[DataFrame, Report]:
    """Aggregate trips once and save them for follow-up analyses, unless ``pool_unmatched`` would alter the results."""
    observation = Observation()
    trip_emissions_df = (
        emissions.summarize_trips(stretches_df, expr("sum(segment_count) AS segments"))
        .observe(
            observation,
            sum_or_zero("segments").alias("segments"),
            F.count("*").alias("trips"),
        )
        .drop("segments")
    )
    if workspace.pool_unmatched:
        materialized_df = checkpoint(trip_emissions_df)
    else:
        workspace.save(TRIP_EMISSIONS_DATASET, trip_emissions_df)
        materialized_df = workspace.load(TRIP_EMISSIONS_DATASET)
    return materialized_df, {
        **observation.get,
        "trips_saved": not workspace.pool_unmatched,
    }


def _save_breakdown(workspace: Workspace, name: str, breakdown_df: DataFrame) -> Report:
    """Write all groups to CSV and return a preview. If it holds every group, reuse it to avoid recomputation."""
    path = workspace.path(f"emissions_{name}", "csv")
    rows = preview(breakdown_df, _MAX_REPORTED_GROUPS + 1)
    if len(rows) <= _MAX_REPORTED_GROUPS:
        table = pa.Table.from_pylist(rows, to_arrow_schema(breakdown_df.schema))
        write_csv(breakdown_df.sparkSession.createDataFrame(table).coalesce(1), path)
        return {name: rows}
    write_csv(breakdown_df, path)
    return {
        name: rows[:-1],
        f"{name}_note": f"These are the first {_MAX_REPORTED_GROUPS} groups; all are in {path}",
    }
