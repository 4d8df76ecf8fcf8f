"""Discovery of the jobs and reports that can be run by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "marts",
    "sources",
    "performance",
    "bookings",
    "customers",
    "products",
    "marketing",
    "reviews",
    "diagnostics",
    "graph",
    "streaming",
)


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``queries`` modules. Each takes a SparkSession first."""
    modules = [import_module(f"vergence.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
