"""Job registry that maps names to job functions for the CLI."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from edgewise.jobs import (
    communities,
    degrees,
    graphs,
    learning,
    neighbors,
    paths,
    reports,
    similarity,
    streams,
    text,
    triangles,
)

_MODULES = (
    graphs,
    degrees,
    neighbors,
    triangles,
    communities,
    paths,
    similarity,
    text,
    streams,
    learning,
    reports,
)


def all_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` that take ``spark``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs that require only a SparkSession and a ``data_dir``."""
    jobs = all_jobs().items()
    return {
        name: job
        for name, job in jobs
        if "data_dir" in inspect.signature(job).parameters
    }
