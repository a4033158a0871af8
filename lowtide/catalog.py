"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from lowtide import plans, streaming

Job = Callable[..., DataFrame]


@cache
def jobs(source: str = "data_dir") -> dict[str, Job]:
    """Return the jobs defined under ``plans`` and ``streaming``, keyed by name."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            registry |= discover_jobs(importlib.import_module(module.name), source)
    return registry


def get_file_jobs() -> dict[str, Job]:
    """Return the jobs that read a ``folder`` of files instead of the input tables."""
    return jobs("folder")


def discover_jobs(module: ModuleType, source: str = "data_dir") -> dict[str, Job]:
    """Return the module's public functions whose first two parameters are ``spark`` and the one named by ``source``."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", source]
    }
