"""Discover this package's jobs and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from chronomart import plans, streaming

Job = Callable[..., DataFrame]


def discover_all_jobs() -> dict[str, Job]:
    """Return the warehouse's batch and streaming jobs, keyed by name."""
    return discover_jobs(
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )


def discover_jobs(modules: Iterable[ModuleType]) -> dict[str, Job]:
    """Find the public functions that require exactly ``(spark, source_dir)`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB SQL equivalent of the job with its default parameters, if there is one."""
    return read_job_sql(job, job.__name__)


def read_job_sql(job: Job, name: str) -> str | None:
    """Read ``<name>.sql`` from the directory of the job's module, or return None if it does not exist."""
    sql_file = resources.files(job.__module__) / f"{name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "source_dir"]
        and signature.return_annotation == "DataFrame"
    )
