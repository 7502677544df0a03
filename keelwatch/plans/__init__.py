"""Built-in queries over a directory of monitoring tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Each ``*_sql`` module holds
DuckDB SQL equivalents of its sibling module's queries, which the tests use as reference implementations.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module.name}")
        for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
