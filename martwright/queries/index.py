"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.queries import (
    changes,
    cubes,
    dashboard,
    insights,
    inspection,
    loads,
    maintenance,
    model,
    operations,
    quality,
    refreshes,
    streams,
)

QUERY_MODULES = (
    refreshes,
    loads,
    changes,
    maintenance,
    inspection,
    quality,
    model,
    dashboard,
    cubes,
    insights,
    operations,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
