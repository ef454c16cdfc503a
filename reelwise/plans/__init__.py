"""Predefined plans that run against a data folder.

A plan is a function of ``(spark, data_dir)`` that returns a DataFrame. It only wires the folder's tables to the
operators, jobs and streams, which implement the logic. A plan that writes data takes an ``output`` folder, which
defaults to a new one under the shared folder.

Where a plan's result can be expressed in SQL, an adjacent ``*_SQL`` constant holds a DuckDB reference query,
written for clarity rather than performance. The tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
