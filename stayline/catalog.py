"""Registry of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "ingest",
    "publishing",
    "quality",
    "analytics",
    "monitoring",
    "mining",
    "learning",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"stayline.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
