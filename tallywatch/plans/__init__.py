"""Predefined queries. Each takes a SparkSession and the directory of the standard input tables.

Queries run the operators, jobs and streams with default settings and never modify their input.
Jobs write to a new workspace in the session's shared checkpoint directory. Each module is tested
against a sibling module containing the equivalent queries in plain DuckDB SQL.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallywatch.plans import bank, crypto, feeds, reports, scores


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in (bank, crypto, feeds, reports, scores)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
