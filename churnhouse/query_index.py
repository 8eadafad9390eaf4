"""All ready-made queries by name: the public functions of the query modules."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "plans.queries",
    "sources.queries",
    "cleaning.queries",
    "gold.queries",
    "gold.ad_hoc",
    "quality.queries",
    "history.queries",
    "analytics.queries",
    "streaming.queries",
    "ml.queries",
)


def all_queries() -> dict[str, Query]:
    """Each query as a function of a session and the folder of the input tables."""
    return {
        name: function
        for module in (import_module(f"churnhouse.{path}") for path in _QUERY_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
