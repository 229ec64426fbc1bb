"""Predefined plans that run the jobs and reports on a directory of Parquet tables.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write
output use an isolated workspace and return the data read back from it. A ``*_SQL`` constant next
to a plan is the equivalent DuckDB query, and the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def find_plans() -> dict[str, Plan]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    plans = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_candidate = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_candidate and list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                plans[name] = function
    return plans
