"""Predefined queries: each takes a SparkSession and a data directory and returns a DataFrame.

The tables are defined in `hailgrid.sources.dataset`. Queries that write output use a new path in
the shared scratch directory; to choose the path, call the underlying job directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hailgrid.plans import archive, feeds, fleet, learning, live, reports, totals


def get_query_catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: query
        for module in (live, totals, archive, feeds, fleet, reports, learning)
        for name, query in vars(module).items()
        if inspect.isfunction(query) and query.__module__ == module.__name__
        if not name.startswith("_")
    }
