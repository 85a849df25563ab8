"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airlattice.queries import (
    archive,
    estimates,
    ingest,
    learning,
    loading,
    places,
    planning,
    publishing,
    quality,
    rankings,
    streams,
    time_series,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    archive,
    loading,
    planning,
    quality,
    publishing,
    rankings,
    time_series,
    places,
    streams,
    estimates,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
