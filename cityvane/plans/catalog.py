"""Registry of named queries for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cityvane.plans import (
    dashboard,
    feeds,
    history,
    learning,
    maps,
    news,
    quality,
    readings,
    summaries,
    warehouse,
    weekly,
)

QUERY_MODULES = (
    dashboard,
    feeds,
    history,
    learning,
    maps,
    news,
    quality,
    readings,
    summaries,
    warehouse,
    weekly,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
