"""Discovery of named queries for the command-line interface."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastemill.plans import (
    evaluation,
    loading,
    models,
    prediction,
    recommendation,
    reports,
    similarity,
    statistics,
    streams,
)

QUERY_MODULES = (
    reports,
    loading,
    statistics,
    similarity,
    prediction,
    evaluation,
    recommendation,
    models,
    streams,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
