"""Registry of named queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]
"""Takes a session and an input folder. Queries that write tables use a scratch warehouse."""

_ROOT = Path(__file__).parent
_QUERY_PACKAGES = ("jobs", "plans", "streaming", "learning")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register `function` as a CLI query under its own name."""
    _queries[function.__name__] = function
    return function


def get_all_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, keyed by name."""
    for name in _QUERY_PACKAGES:
        package = importlib.import_module(f"bookwatch.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for query `name`, or None if it has no SQL equivalent.

    Statements are stored in the `sql` folder next to each query's module. They compute expected
    results from the inputs and are not designed to scale; the tests validate the Spark jobs
    against them. A `-- uses: a, b` directive includes other SQL files as CTEs.
    """
    statement = _read_sql(name)
    if statement is None:
        return None
    ctes = [
        f"{cte_name} as materialized (\n{sql})"
        for cte_name, sql in _resolve_sql_dependencies(statement).items()
    ]
    if not ctes:
        return statement
    return "with " + ",\n".join(ctes) + f"\nselect * from (\n{statement})"


def _read_sql(name: str) -> str | None:
    path = next(_ROOT.glob(f"*/sql/{name}.sql"), None)
    return path.read_text(encoding="utf-8") if path else None


def _resolve_sql_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for names in _USES_PATTERN.findall(statement):
        for name in names.split(", "):
            sql = _read_sql(name)
            dependencies |= {**_resolve_sql_dependencies(sql), name: sql}
    return dependencies
