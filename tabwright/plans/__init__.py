"""Predefined jobs, with one package per domain.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write outputs take ``out_dir``;
see ``sources.storage.OutputFolder``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def load_reference_sql(job: Callable) -> str:
    """Load the DuckDB reference query that independently defines a job's expected result."""
    package = job.__module__.rpartition(".")[0]
    return (resources.files(package) / "sql" / f"{job.__name__}.sql").read_text(
        encoding="utf-8"
    )
