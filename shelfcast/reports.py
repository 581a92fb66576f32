"""Registry of the built-in reports on an archive, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "plans",
    "features",
    "quality",
    "analytics",
    "models",
    "forecasting",
    "monitoring",
)


def reports_in(module: ModuleType) -> dict[str, Report]:
    """Return the public functions defined in a `queries` module, keyed by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def all_reports() -> dict[str, Report]:
    """Return the reports from every package's `queries` module."""
    modules = [import_module(f"shelfcast.{package}.queries") for package in _PACKAGES]
    return {
        name: report
        for module in modules
        for name, report in reports_in(module).items()
    }
