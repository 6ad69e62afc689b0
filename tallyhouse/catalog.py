"""Registry of built-in queries. Each takes a session and a directory of Parquet tables, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "reports",
    "sources",
    "quality",
    "changes",
    "analytics",
    "streaming",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Discover the public DataFrame-returning functions in each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"tallyhouse.{package}.queries") for package in _PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
