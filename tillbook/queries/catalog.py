"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries import (
    analytics,
    audits,
    cleaning,
    dashboard,
    estimates,
    loads,
    models,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    cleaning,
    loads,
    reports,
    dashboard,
    audits,
    analytics,
    estimates,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in module order."""
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
