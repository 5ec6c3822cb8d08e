"""Registry of queries by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tiffin.queries import customers, layers, quality, restaurants, reviews, streams
from tiffin.sources.dataset import Source

Query = Callable[[SparkSession, Source], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(layers, quality, restaurants, customers, reviews, streams)
