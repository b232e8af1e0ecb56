"""Registry of named queries: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedwell.models import queries as models
from feedwell.operators import queries as operators
from feedwell.plans import queries as plans
from feedwell.reports import queries as reports
from feedwell.sources import queries as sources
from feedwell.streaming import queries as streaming


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name. Each takes a session and a data folder and returns a DataFrame."""
    return {
        name: function
        for module in (plans, streaming, reports, models, sources, operators)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
