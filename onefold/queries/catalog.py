"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from onefold.queries import (
    cleansing,
    deliveries,
    duplicates,
    loading,
    masters,
    migrations,
    models,
    quality,
    reporting,
    streams,
)

_QUERY_MODULES = (
    migrations,
    deliveries,
    cleansing,
    quality,
    duplicates,
    masters,
    loading,
    reporting,
    streams,
    models,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
