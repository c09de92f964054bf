"""Discovery of the built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from geoevents import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function in this package whose first parameters are `spark` and `data_dir`."""
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
