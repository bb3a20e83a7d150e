"""Registry of built-in queries by name. Each takes a SparkSession and a folder of exports."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "plans.queries",
    "sources.queries",
    "warehouse.queries",
    "streaming.queries",
    "quality.queries",
    "analytics.queries",
    "models.queries",
    "steps.extracting",
    "steps.parsing",
    "steps.storing",
    "steps.joining",
)


def all_queries() -> dict[str, Query]:
    return {
        name: function
        for module in _MODULES
        for name, function in vars(import_module(f"daybook.{module}")).items()
        if inspect.isfunction(function)
        and function.__module__ == f"daybook.{module}"
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
