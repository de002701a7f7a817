"""Registry of all predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from rookery.plans import (
    games,
    health,
    loading,
    modelling,
    openings,
    parsing,
    pinned,
    ratings,
    results,
    storage,
    streams,
)


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = _discover_jobs(
    parsing,
    loading,
    storage,
    games,
    results,
    openings,
    ratings,
    health,
    modelling,
    streams,
)

# The same jobs, with run times and filters pinned wherever they affect the result.
PINNED_JOBS = JOBS | _discover_jobs(pinned)
