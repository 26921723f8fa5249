"""Build a list of interdependent tables in dependency order, with support for resuming a run."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import DataFrame

from tarnhouse.functions.logic import any_of
from tarnhouse.plans.deliveries import deliveries
from tarnhouse.plans.load import LoadSpec, load
from tarnhouse.session import run_concurrently
from tarnhouse.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)

RUN_LOG = "run_log"
RUN_LOG_SCHEMA = (
    "run_date date, table_name string, outcome string, seconds double, message string"
)


class RunFailedError(RuntimeError):
    """Raised when some tables were not built. Rerunning with the same run date builds only those tables."""


@dataclass(frozen=True)
class TableJob:
    """Build definition for one table. ``build`` receives one DataFrame per upstream table in ``needs``, in order.

    If ``extracts`` supplies a raw table, the first argument to ``build`` holds the extracts not yet loaded into the target.
    """

    spec: LoadSpec
    build: Callable[..., DataFrame]
    needs: Sequence[str] = ()
    extracts: Callable[[], DataFrame] | None = None


class _JobOutcome(NamedTuple):
    table_name: str
    outcome: str
    seconds: float
    message: str


def group_by_dependency_level(jobs: Sequence[TableJob]) -> list[list[TableJob]]:
    """Group jobs into levels that depend only on earlier levels. Raise on duplicates, unknown tables and cycles."""
    jobs_by_table = {job.spec.table: job for job in jobs}
    if len(jobs_by_table) < len(jobs):
        raise ValueError("The job list builds a table more than once.")
    if (
        unknown_tables := {name for job in jobs for name in job.needs}
        - jobs_by_table.keys()
    ):
        raise ValueError(
            f"The job list needs tables that it doesn't build: {sorted(unknown_tables)}"
        )
    sorter = TopologicalSorter({name: job.needs for name, job in jobs_by_table.items()})
    sorter.prepare()
    levels = []
    while ready_tables := sorter.get_ready():
        levels.append([jobs_by_table[name] for name in ready_tables])
        sorter.done(*ready_tables)
    return levels


def run_job_list(
    warehouse: Warehouse, jobs: Sequence[TableJob], run_date: date
) -> None:
    """Build every table that is not up to date for the run date, and log each outcome to ``run_log``.

    If a job fails, its downstream tables are skipped and the remaining tables are still built.
    Each table records the run date in its own history, so even a killed run can be resumed.
    """
    outcomes: list[_JobOutcome] = []
    unbuilt_tables: set[str] = set()
    errors: list[Exception] = []

    def try_run_job(job: TableJob) -> _JobOutcome:
        start_time = time.monotonic()
        unmet_deps = unbuilt_tables.intersection(job.needs)
        try:
            outcome, message = (
                ("skipped", f"needs {sorted(unmet_deps)}")
                if unmet_deps
                else _run_job(warehouse, job, run_date)
            )
        except Exception as error:
            logger.exception("Building %s failed.", job.spec.table)
            errors.append(error)
            outcome, message = "failed", str(error)
        return _JobOutcome(
            job.spec.table, outcome, time.monotonic() - start_time, message
        )

    for level in group_by_dependency_level(jobs):
        outcomes += run_concurrently(warehouse.spark, try_run_job, level)
        unbuilt_tables |= {
            entry.table_name
            for entry in outcomes
            if entry.outcome in ("skipped", "failed")
        }
    warehouse.log(RUN_LOG, [(run_date, *entry) for entry in outcomes], RUN_LOG_SCHEMA)
    if errors:
        raise RunFailedError(
            f"Not built for {run_date}: {sorted(unbuilt_tables)}"
        ) from errors[0]


def _run_job(warehouse: Warehouse, job: TableJob, run_date: date) -> tuple[str, str]:
    table = job.spec.open(warehouse)
    if table.last_noted("run_date") == str(run_date):
        return "up to date", f"version {table.current().number}"
    input_dfs = [warehouse.table(name).read() for name in job.needs]
    metadata = {}
    if job.extracts:
        raw_df = job.extracts()
        new_extracts = list(
            deliveries(raw_df, "extract_no", new_to=table, merge_late=True)
        )
        input_dfs.insert(
            0, raw_df.filter(any_of(extract.rows for extract in new_extracts))
        )
        metadata = new_extracts[-1].notes if new_extracts else {}
    return (
        "built",
        f"{load(warehouse, job.spec, job.build(*input_dfs), table, run_date=run_date, **metadata).rows} rows",
    )
