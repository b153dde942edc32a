"""Registry of named queries and their DuckDB SQL equivalents."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from atalaya.plans.incidents import queries as incident_queries
from atalaya.plans.monitoring import queries as monitoring_queries
from atalaya.plans.sensors import queries as sensor_queries

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (incident_queries, sensor_queries, monitoring_queries)


def named_queries() -> dict[str, Query]:
    """Return all queries by name. Each maps a SparkSession and a data directory to a DataFrame."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def equivalent_sql() -> dict[str, str]:
    """Return the available SQL equivalents, which read views named after the input tables."""
    return {name: with_shared_ctes(sql) for name, sql in _read_sql_files("sql").items()}


def with_shared_ctes(statement: str) -> str:
    """Prepend the CTEs from the ``sql/shared`` directories that the statement references."""
    ctes = [
        f"{name} AS (\n{with_shared_ctes(sql)})"
        for name, sql in _read_sql_files("sql/shared").items()
        if re.search(rf"\b(FROM|JOIN) {name}\b", statement)
    ]
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})" if ctes else statement
    )


def _read_sql_files(subdirectory: str) -> dict[str, str]:
    directories = (
        files(module.__package__).joinpath(subdirectory) for module in _QUERY_MODULES
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for directory in directories
        if directory.is_dir()
        for file in directory.iterdir()
        if file.name.endswith(".sql")
    }
