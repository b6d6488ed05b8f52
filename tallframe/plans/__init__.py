"""Named queries over a directory of tables; each is a function ``(spark, data_dir) -> DataFrame``.

Queries that can be expressed in plain SQL have a matching ``<NAME>_SQL`` constant in DuckDB's
dialect. The tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class NamedQuery(NamedTuple):
    """A query function and its equivalent reference SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def catalog() -> dict[str, NamedQuery]:
    """Discover all queries in this package and return them keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and list(
                inspect.signature(function).parameters
            ) == ["spark", "data_dir"]:
                queries[name] = NamedQuery(
                    function, getattr(module, f"{name.upper()}_SQL", None)
                )
    return queries
