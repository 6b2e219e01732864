"""Registry of the named queries and their SQL equivalents."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postloom.queries import (
    collection,
    history,
    learned,
    market,
    merge,
    sites,
    skills,
    streams,
    vacancies,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        sites,
        collection,
        merge,
        history,
        market,
        skills,
        vacancies,
        learned,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
