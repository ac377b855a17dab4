"""Registry of predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from visitcast.queries import (
    deliveries,
    encoding,
    features,
    geography,
    ingest,
    profiles,
    revenue,
    scoring,
    sketches,
    splits,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    deliveries,
    profiles,
    revenue,
    features,
    encoding,
    splits,
    geography,
    training,
    scoring,
    streams,
    sketches,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
