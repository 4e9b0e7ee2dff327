"""Registry of named queries: jobs that read tables from a data directory and return a DataFrame."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a ``(spark, data_dir)`` function by name so that the CLI can run it."""
    _QUERIES[function.__name__] = function
    return function


def get_named_queries() -> dict[str, Query]:
    """Import the batch and streaming modules and return all registered queries, sorted by name."""
    for package_name in ("signalbox.plans", "signalbox.streaming"):
        package = importlib.import_module(package_name)
        for module in pkgutil.iter_modules(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))
