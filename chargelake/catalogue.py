"""Catalogue of named queries: jobs and reports that take a SparkSession and a data directory."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = ("plans", "quality", "reports", "geo", "streaming", "models")


def discover_queries() -> dict[str, Query]:
    """Return all public functions with the signature `(spark, data_dir)`, keyed by name. No registration is needed."""
    packages = (import_module(f"{__package__}.{name}") for name in _QUERY_PACKAGES)
    modules = (
        import_module(module_info.name)
        for package in packages
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
