"""Discovery of warehouse queries: public functions whose first parameters are ``spark`` and ``source_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from crewledger import loads, marts, plans, quality, reports, streaming

Query = Callable[..., DataFrame]

QUERY_PACKAGES = (loads, marts, plans, quality, reports, streaming)


@cache
def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order."""
    modules = [
        importlib.import_module(module.name)
        for package in QUERY_PACKAGES
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if _is_query(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _is_query(value: object) -> bool:
    if not inspect.isfunction(value):
        return False
    signature = inspect.signature(value)
    return (
        list(signature.parameters)[:2] == ["spark", "source_dir"]
        and signature.return_annotation is DataFrame
    )
