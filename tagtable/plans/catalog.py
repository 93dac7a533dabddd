"""Discover the predefined queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagtable import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every function in this package that takes ``(spark, data_dir)``, keyed by name, in module order."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return queries
