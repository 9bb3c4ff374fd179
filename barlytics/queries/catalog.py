"""Look up built-in queries and their equivalent SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from barlytics.queries import (
    analytics,
    checks,
    extraction,
    features,
    loading,
    reporting,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (extraction, checks, features, loading, reporting, analytics, streams)
_SQL = files(__package__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by function name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether a query has a SQL equivalent."""
    return (_SQL / f"{name}.sql").is_file()


def sql_for(name: str) -> str:
    """Return a query's equivalent DuckDB SQL, which expects views named after the input tables."""
    return expand_steps((_SQL / f"{name}.sql").read_text(encoding="utf-8"))


def expand_steps(sql: str) -> str:
    """Replace each `$name` with the common table expressions in `sql/steps/<name>.sql`."""
    return re.sub(r"\$(\w+)", lambda match: sql_for(f"steps/{match[1]}"), sql).strip()
