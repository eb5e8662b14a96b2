"""Discovery of one-off queries by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from starsift import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of all `queries` modules. Each takes a session and a directory of input tables."""
    packages = [
        info.name
        for info in iter_modules(plans.__path__, f"{plans.__name__}.")
        if info.ispkg
    ]
    modules = [
        import_module(f"{package}.queries")
        for package in [*packages, streaming.__name__]
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
