"""Query discovery and reference SQL lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playlytics.queries import (
    audience,
    catalog,
    charts,
    estimates,
    live,
    logs,
    playlists,
    ratings,
    recommendations,
    serving,
    similarity,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    logs,
    catalog,
    charts,
    audience,
    ratings,
    recommendations,
    similarity,
    estimates,
    playlists,
    live,
    serving,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent SQL statement, or None if it is not defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
