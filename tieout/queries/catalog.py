"""Catalog for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tieout.queries import (
    budget,
    insights,
    ledger,
    loading,
    matching,
    merges,
    pricing,
    reporting,
    streams,
)

_QUERY_MODULES = (
    reporting,
    loading,
    pricing,
    ledger,
    matching,
    budget,
    merges,
    streams,
    insights,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
