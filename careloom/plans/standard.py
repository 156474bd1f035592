"""Discover the standard runs across all ``plans`` subpackages."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from careloom import plans

StandardRun = Callable[[SparkSession, str], DataFrame]


def discover_standard_runs() -> dict[str, StandardRun]:
    """Return the public functions of each subpackage's ``queries`` module, keyed by name."""
    subpackages = (
        info.name for info in pkgutil.iter_modules(plans.__path__) if info.ispkg
    )
    modules = [
        import_module(f"{plans.__name__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
