"""Job discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from galebook import models, plans, streaming

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions taking ``spark`` and ``data_dir``, excluding shared readers."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(import_module(module.name), _is_job)
            jobs |= {
                name: job for name, job in members if job.__module__ == module.name
            }
    return dict(sorted(jobs.items()))


def get_job_summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).partition("\n")[0]


def writes_output(job: Job) -> bool:
    """Return whether the job writes its own tables or models to ``out_dir``."""
    return "out_dir" in inspect.signature(job).parameters


def _is_job(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith(("_", "read_"))
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
