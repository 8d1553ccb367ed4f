"""Run the pipeline stages in order, resuming from where a previous run stopped."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields

from kilotrace.assumptions import Assumptions
from kilotrace.errors import InputError
from kilotrace.jobs import stages
from kilotrace.jobs.stages import EXPORT_DATASET, Workspace
from kilotrace.reporting import Report, log_report
from kilotrace.sources.datasets import fingerprint
from kilotrace.sources.files import Journal

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Stage:
    """A pipeline stage and its dependencies: raw ``tables``, upstream stages (``after``) and ``settings``."""

    run: Callable[[Workspace], Report]
    datasets: Sequence[str]
    csv_exports: Sequence[str] = ()
    tables: Sequence[str] = ()
    after: Sequence[str] = ()
    settings: Sequence[str] = ()


STAGES = {
    "clean": Stage(
        stages.clean,
        ["individuals_clean", "trips_clean"],
        tables=["individuals", "trips"],
        settings=["source"],
    ),
    "standardize": Stage(
        stages.standardize, ["trips_std"], after=["clean"], settings=["mode_categories"]
    ),
    "classify": Stage(stages.classify, ["trips_complexity"], after=["standardize"]),
    "match": Stage(
        stages.match,
        ["gps_with_trip", "gps_sample"],
        tables=["gps_points"],
        after=["classify"],
        settings=["source"],
    ),
    "measure": Stage(
        stages.measure,
        [EXPORT_DATASET],
        csv_exports=[EXPORT_DATASET],
        after=["clean", "match"],
        settings=["emission_factors", "diary_days", "pool_unmatched", "export_files"],
    ),
}


class WeeklyRun:
    """A resumable pipeline that computes and exports weekly CO2 per participant from the raw files.

    The ``_stages`` journal in the output folder records each completed stage with its inputs and report.
    A stage's entry is removed before it starts writing and added back on completion, so output is reused
    only if it is complete and was produced from the same files and settings.
    """

    def __init__(self, workspace: Workspace):
        self._workspace = workspace
        self._journal = Journal(
            workspace.source.spark, f"{workspace.output_dir}/_stages"
        )

    def run(self, only: str | None = None) -> dict[str, Report]:
        """Run all out-of-date stages, or force a rerun of the stage named by ``only``. Return the reports by stage."""
        if only is not None and only not in STAGES:
            raise InputError(
                f"There is no stage {only}; choose one of {', '.join(STAGES)}"
            )
        stage_names = [only] if only else list(STAGES)
        fingerprints = {
            table: self._check_input(table)
            for name in stage_names
            for table in STAGES[name].tables
        }
        for name in stage_names:
            inputs = self._describe_inputs(STAGES[name], fingerprints)
            if only or not self._is_current(name, inputs):
                self._run_stage(name, inputs)
            else:
                log.info("Stage %s is up to date", name)
        return {name: self.report(name) for name in stage_names}

    def report(self, stage_name: str) -> Report:
        """Return the report of a completed stage."""
        return self._journal.latest[stage_name]["report"]

    def finished(self) -> tuple[str, Assumptions]:
        """Return the run ID and assumptions of the last complete run without reading raw input.

        Raises ``InputError`` if a stage is unfinished, partially written or older than an upstream stage.
        """
        entries, settings = self._journal.latest, {}
        for name, stage in STAGES.items():
            if name not in entries or not all(
                map(self._workspace.is_complete, stage.datasets)
            ):
                raise InputError(
                    f"The stage {name} is missing or half-written in {self._workspace.output_dir}"
                )
            inputs = json.loads(entries[name]["inputs"])
            if any(
                entries[upstream]["run_id"] != run_id
                for upstream, run_id in inputs["stages"].items()
            ):
                raise InputError(
                    f"The stage {name} is out of date in {self._workspace.output_dir}; finish the run"
                )
            settings |= inputs["settings"]
        assumption_values = {
            field.name: settings[field.name] for field in fields(Assumptions)
        }
        return entries["measure"]["run_id"], Assumptions(**assumption_values)

    def _check_input(self, table: str) -> str:
        """Return a raw table's fingerprint, failing fast if the table or one of its columns is missing."""
        source = self._workspace.source
        source.check(table)
        return fingerprint(source.spark, source.location(table))

    def _describe_inputs(self, stage: Stage, fingerprints: dict[str, str]) -> str:
        completed_stages = self._journal.latest
        for upstream in stage.after:
            if upstream not in completed_stages:
                raise InputError(
                    f"The stage {upstream} has not finished in {self._workspace.output_dir}; run it first"
                )
        settings = self._workspace.settings()
        inputs = {
            "tables": {table: fingerprints[table] for table in stage.tables},
            "stages": {
                upstream: completed_stages[upstream]["run_id"]
                for upstream in stage.after
            },
            "settings": {name: settings[name] for name in stage.settings},
        }
        return json.dumps(inputs, sort_keys=True)

    def _is_current(self, name: str, inputs: str) -> bool:
        stage = STAGES[name]
        return (
            self._journal.latest.get(name, {}).get("inputs") == inputs
            and all(self._workspace.is_complete(dataset) for dataset in stage.datasets)
            and all(
                self._workspace.is_complete(export, "csv")
                for export in stage.csv_exports
            )
        )

    def _run_stage(self, name: str, inputs: str) -> None:
        if name in self._journal.latest:
            self._journal.append(
                {
                    other: entry
                    for other, entry in self._journal.latest.items()
                    if other != name
                }
            )
        start_time = time.monotonic()
        report = STAGES[name].run(self._workspace)
        report["seconds"] = round(time.monotonic() - start_time, 1)
        entry = {"run_id": uuid.uuid4().hex, "inputs": inputs, "report": report}
        self._journal.append({**self._journal.latest, name: entry})
        log_report(f"Stage {name}", report)
