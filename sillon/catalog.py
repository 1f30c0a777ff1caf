"""Discovery of named queries, which are the public functions of the ``queries`` modules."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from sillon import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all farm, market and field queries by name. Each takes a session and a snapshot directory."""
    module_names = (
        module_info.name
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module_name in module_names
        if module_name.endswith(".queries")
        for name, function in inspect.getmembers(
            import_module(module_name), inspect.isfunction
        )
        if function.__module__ == module_name and not name.startswith("_")
    }
