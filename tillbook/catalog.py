"""Discovery of named queries: public functions taking ``(spark, data_dir)`` in the job and report packages."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("plans", "streaming", "reports", "audits", "models")


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


def discover_queries() -> dict[str, Query]:
    queries = {}
    for package in (import_module(f"tillbook.{name}") for name in _QUERY_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(inspect.getmembers(import_module(module.name), _is_query))
    return queries


def summary(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
