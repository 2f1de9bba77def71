"""Discover the jobs and reports that run on a data directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("legwork.plans", "legwork.models", "legwork.streaming")


def find_queries() -> dict[str, Query]:
    """Return all public functions in the job packages with the signature ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for package in map(importlib.import_module, _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_query = list(inspect.signature(function).parameters) == [
                    "spark",
                    "data_dir",
                ]
                if (
                    is_query
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    queries[name] = function
    return dict(sorted(queries.items()))
