"""Registry of queries and the reference SQL that defines their expected results.

A query is a public function taking (spark, folder) in a package's ``queries`` module. Its
reference SQL lives in the adjacent ``sql`` folder and runs in DuckDB against the source tables.
The SQL is written for clarity, not speed, and the tests compare the Spark results against it.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame

PACKAGES = (
    "star",
    "quality",
    "analysis",
    "forecasting",
    "replenishment",
    "basket",
    "insights",
    "operations",
    "assistant",
    "streaming",
    "plans",
)
_USES_DIRECTIVE = "-- uses:"


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in package order."""
    modules = (import_module(f"shelfcast.{package}.queries") for package in PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return name in _load_sql_files()


def sql(name: str) -> str:
    """Build a runnable SQL statement for ``name``, with its ``uses`` dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in _resolve_dependencies(name, [])
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    paths = Path(__file__).parent.glob("*/sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(name: str, resolved: list[str]) -> list[str]:
    if name not in resolved:
        for line in _load_sql_files()[name].splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    _resolve_dependencies(dependency.strip(), resolved)
        resolved.append(name)
    return resolved
