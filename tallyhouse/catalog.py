"""Query registry. Each query takes a SparkSession and a directory of raw tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse import plans, streaming


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    subpackages = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    registry = {}
    for package in [
        *(subpackage.name for subpackage in subpackages),
        streaming.__name__,
    ]:
        module = importlib.import_module(f"{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                registry[name] = function
    return registry
