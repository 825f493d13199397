"""Predefined queries. Each takes a SparkSession and the data directory of a `Catalog`, and returns a DataFrame.

Queries that write tables put them in a new directory in shared scratch space and return the written data. To keep the
tables, or to change a threshold or date, call the underlying job or report directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shorelens.plans import (
    alerts,
    dashboard,
    detection,
    feeds,
    health,
    images,
    learning,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every query that takes only a session and a data directory, keyed by function name."""
    return {
        name: function
        for module in (detection, images, feeds, dashboard, health, alerts, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if len(inspect.signature(function).parameters) == 2
    }
