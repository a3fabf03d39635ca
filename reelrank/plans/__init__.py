"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

Queries connect the directory's tables to the operators and jobs. Tables are exported to files for jobs that
read files. Output models and tables are written to scratch space unless a ``keep_in`` directory is given.
When rerun with the same directory, a stream or an interrupted job resumes, and a completed job refuses to
overwrite its output. Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query holds
the DuckDB equivalent, and the tests compare the two.

Unless stated otherwise, queries use the valid rows of the rating log: those with both ids and a rating
from one to five. Duplicates are included. Time-based queries also require ``rated_at``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
