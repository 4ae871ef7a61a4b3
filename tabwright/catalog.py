"""Discovery and introspection of built-in jobs."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tabwright import plans, streaming


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``JOBS`` of every module under ``plans`` and ``streaming``, keyed by function name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            jobs |= {
                job.__name__: job
                for job in getattr(importlib.import_module(module.name), "JOBS", ())
            }
    return dict(sorted(jobs.items()))


def get_job_summary(job: Callable[..., DataFrame]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def has_parameter(job: Callable[..., DataFrame], parameter: str) -> bool:
    """Return whether a job declares ``parameter``. Jobs that write their own outputs take ``out_dir``."""
    return parameter in inspect.signature(job).parameters
