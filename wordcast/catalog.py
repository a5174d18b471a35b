"""Table job registry. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "corpus",
    "maintenance",
    "models",
    "prediction",
    "evaluation",
    "sketches",
    "learning",
)


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `jobs` module, keyed by name."""
    modules = [import_module(f"wordcast.{package}.jobs") for package in JOB_PACKAGES]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_job_defaults(job: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a job's configurable parameters, such as thresholds and sizes, with their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        p.name: p.default
        for p in parameters
        if p.name not in ("spark", "data_dir", "output")
    }
