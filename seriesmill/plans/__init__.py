"""Named queries. Each takes a SparkSession and a dataset directory and returns a DataFrame.

Queries expressible in plain SQL have a matching ``*_SQL`` constant in the DuckDB dialect, using
views named after the dataset's tables. Tests compare each query against this reference SQL.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("inputs", "shared_sql")


def discover_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(__path__)
        if info.name not in _HELPER_MODULES
    ]
    return {
        name: function
        for module in [
            importlib.import_module(f"{__name__}.{module_name}")
            for module_name in module_names
        ]
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
