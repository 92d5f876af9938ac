"""Discovery of named queries: public functions that take ``(spark, tables)`` and return a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "tables"]
        and signature.return_annotation == "DataFrame"
    )


def discover_queries() -> dict[str, Query]:
    """Return all queries in the plans and streaming packages, sorted by name."""
    queries = {}
    for package in map(
        importlib.import_module, ("monthwise.plans", "monthwise.streaming")
    ):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            )
            queries |= {
                name: function for name, function in functions if _is_query(function)
            }
    return dict(sorted(queries.items()))
