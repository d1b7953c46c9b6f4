"""Look up queries and their reference SQL by name.

A query is a public function ``(spark, source_dir) -> DataFrame`` in one of the ``queries`` modules.
Each deterministic query has a DuckDB reference implementation in ``sql/<name>.sql`` next to its
module, written for clarity rather than scale. The tests compare each query with its reference.
"""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "apron.plans",
    "apron.quality",
    "apron.reports",
    "apron.streaming",
    "apron.models",
)


def queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = [import_module(f"{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_definitions() -> dict[str, str]:
    """Return executable reference SQL over the source tables for each query that has it."""
    sql_dirs = (resources.files(package) / "sql" for package in _PACKAGES)
    return {
        file.name.removesuffix(".sql"): prepend_shared_views(
            file.read_text(encoding="utf-8")
        )
        for sql_dir in sql_dirs
        if sql_dir.is_dir()
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
    }


def prepend_shared_views(sql: str) -> str:
    """Prepend the shared view definitions to a SQL statement."""
    views = (resources.files("apron") / "shared_views.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{sql})"
