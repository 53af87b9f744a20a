"""Predefined queries over a directory of input tables stored as ``<name>.parquet``.

Each query is a function of ``(spark, data_dir)``. Queries that write output use a new directory
under ``spark.checkpoint.dir``. Where a result can be expressed in plain SQL, an adjacent ``*_SQL``
constant holds the DuckDB reference query, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return this package's queries by name: all public functions that return a DataFrame."""
    modules = [
        importlib.import_module(module.name)
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function, eval_str=True).return_annotation is DataFrame
    }
