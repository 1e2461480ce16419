"""Predefined queries. Each takes ``(spark, data_dir)``, reads the input tables in that directory and returns a DataFrame.

Queries that write data use a temporary warehouse and return what they read back from it; to persist
the results, call the job in ``calltally.jobs`` or ``calltally.streaming`` with your own warehouse.
Most queries have an accompanying ``.sql`` file with an independent reference implementation; see ``cross_check``.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "exports",
    "warehouse",
    "reports",
    "reconciliation",
    "measures",
    "lineage",
    "streams",
    "insights",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
