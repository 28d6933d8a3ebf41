"""Job registry.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write files
accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("fundatlas.plans", "fundatlas.streaming")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register ``function`` as a CLI job under its function name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package_name in _JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package_name).__path__, f"{package_name}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


def equivalent_sql(function: Job) -> str | None:
    """Return the job's equivalent DuckDB query, or None if its package has no matching ``.sql`` file."""
    package = function.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = resources.files(package) / f"{function.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
