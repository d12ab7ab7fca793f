"""Query discovery for the CLI and tests."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "wordtide.plans.ingest",
    "wordtide.plans.text",
    "wordtide.plans.history",
    "wordtide.plans.quality",
    "wordtide.plans.trends",
    "wordtide.plans.communities",
    "wordtide.plans.cooccurrence",
    "wordtide.plans.sketches",
    "wordtide.plans.models",
    "wordtide.streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = (import_module(f"{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: function
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
