"""Job registry, built from the public functions in the job modules that take (spark, data_dir)."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame

from civiclake.plans import (
    cubes,
    imports,
    indicators,
    legal,
    procedures,
    provenance,
    quality,
    refresh,
    registry,
    registry_changes,
    territories,
)
from civiclake.streaming import jobs as streams

Jobs = dict[str, Callable[..., DataFrame]]

_MODULES = (
    refresh,
    provenance,
    imports,
    registry,
    registry_changes,
    territories,
    cubes,
    indicators,
    legal,
    procedures,
    quality,
    streams,
)


def discover_jobs(modules: Iterable[ModuleType]) -> Jobs:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith(("_", "load_"))
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(_MODULES)
