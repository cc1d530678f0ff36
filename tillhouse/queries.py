"""Discovery of named queries: jobs whose only required arguments are ``(spark, data_dir)``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse import plans, streaming

NamedQuery = Callable[[SparkSession, str], DataFrame]


def discover_named_queries() -> dict[str, NamedQuery]:
    """Return all named queries in the batch and streaming packages, keyed by name in module order."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and _get_required_arguments(function) == ["spark", "data_dir"]
    }


def _get_required_arguments(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
