"""Registry of the library's named queries, with equivalent SQL for most of them."""

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame

PACKAGES = (
    "jobs",
    "plans",
    "quality",
    "reports",
    "trajectories",
    "spatial",
    "models",
    "streaming",
)

_TABLE_USE = re.compile(r"\b(?:FROM|JOIN) (\w+)")


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of all ``queries`` modules by name. Each takes a session and a data directory."""
    registry = {}
    for package in PACKAGES:
        module = importlib.import_module(f"kilotrace.{package}.queries")
        for name, function in vars(module).items():
            if (
                inspect.isfunction(function)
                and function.__module__ == module.__name__
                and not name.startswith("_")
            ):
                registry[name] = function
    return registry


@cache
def _load_sql_statements() -> dict[str, str]:
    sql_dirs = [resources.files(f"kilotrace.{package}") / "sql" for package in PACKAGES]
    files = [
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    ]
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def has_sql(name: str) -> bool:
    """Return whether :func:`equivalent_sql` is available for the named query."""
    return name in _load_sql_statements()


def equivalent_sql(name: str) -> str:
    """Return a query as one DuckDB statement over the raw tables, for validating results on a single machine.

    A ``.sql`` file may reference other files' results by name; these dependencies are prepended as CTEs.
    """
    statements, ctes = _load_sql_statements(), {}

    def add_cte(cte_name: str) -> None:
        for dependency in _TABLE_USE.findall(statements[cte_name]):
            if dependency in statements and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{statements[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
