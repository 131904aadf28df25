"""Registry of queries by name, used by the CLI and by tools that run them in bulk."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.queries",
    "plans.steps",
    "quality.queries",
    "maintenance.queries",
    "analytics.queries",
    "sketches.queries",
    "learning.queries",
    "streaming.queries",
)


def discover_queries() -> dict[str, Query]:
    """Return the query functions whose first two parameters are ``spark`` and ``sf_dir``, keyed by name."""
    modules = [import_module(f"orderlake.{name}") for name in _QUERY_MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "sf_dir"]
    }
