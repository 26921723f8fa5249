"""Discovery of the library's jobs and their reference SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("tarnhouse.jobs", "tarnhouse.streaming", "tarnhouse.plans")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                name: member for name, member in members.items() if _is_job(member)
            }
    return jobs


def _is_job(member: object) -> bool:
    return inspect.isfunction(member) and getattr(member, "is_job", False)


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def get_reference_sql(job: Job) -> str | None:
    """Return the DuckDB SQL, if any, that computes the job's result from the raw tables for its default arguments."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
