"""Discover built-in queries: functions that take a session and data path and return a DataFrame."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "tradetape.ingest.queries",
    "tradetape.reports.queries",
    "tradetape.upkeep.queries",
    "tradetape.network.queries",
    "tradetape.models.queries",
    "tradetape.streaming.queries",
    "tradetape.plans.queries",
    "tradetape.plans.steps",
)


def discover_queries(modules: Sequence[str] = QUERY_MODULES) -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }
