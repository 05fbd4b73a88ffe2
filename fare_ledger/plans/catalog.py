"""Discover the predefined queries and index them by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from fare_ledger import plans


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all ``(spark, data_dir)`` functions in the ``queries`` modules, keyed by name."""
    subpackages = (
        module.name for module in pkgutil.iter_modules(plans.__path__) if module.ispkg
    )
    return {
        name: function
        for package in subpackages
        for name, function in vars(
            import_module(f"{plans.__name__}.{package}.queries")
        ).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
