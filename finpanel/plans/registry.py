"""The catalog of jobs."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from finpanel.session import apply_planner_defaults

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a job under its name, and plan it with the recommended planner settings."""

    @wraps(function)
    def run(spark: SparkSession, *arguments, **options) -> DataFrame:
        apply_planner_defaults(spark)
        return function(spark, *arguments, **options)

    _JOBS[function.__name__] = run
    return run


def get_all_jobs() -> dict[str, Job]:
    """Every job of this package, by name."""
    package = importlib.import_module(__package__)
    for module in pkgutil.iter_modules(package.__path__):
        importlib.import_module(f"{__package__}.{module.name}")
    return dict(_JOBS)
