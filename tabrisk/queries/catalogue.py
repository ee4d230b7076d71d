"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tabrisk.queries import (
    classifiers,
    deliveries,
    evaluation,
    neighbours,
    preparation,
    profiling,
    streams,
    studies,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            deliveries,
            preparation,
            profiling,
            classifiers,
            neighbours,
            studies,
            evaluation,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
