"""Registry of named queries and the reference SQL for their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from marketlake.plans import (
    gold,
    ingestion,
    maintenance,
    markets,
    models,
    prices,
    quality,
    serving,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    gold,
    serving,
    maintenance,
    quality,
    prices,
    markets,
    streams,
    models,
)
_SQL = files("marketlake.plans") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def named_queries() -> dict[str, Query]:
    """Return all functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }


def expected_sql() -> dict[str, str]:
    """Return the reference DuckDB SQL for each query with an exact result, keyed by name."""
    return {
        name: read_sql(name)
        for name in named_queries()
        if (_SQL / f"{name}.sql").is_file()
    }


def read_sql(name: str) -> str:
    """Load the DuckDB statement in `sql/<name>.sql`, which references the input tables by name.

    A file's `-- uses:` line lists its dependencies in `sql/shared`. These are resolved recursively
    and prepended as common table expressions (CTEs).
    """
    ctes: dict[str, str] = {}

    def read_and_collect_ctes(path: str) -> str:
        text = (_SQL / f"{path}.sql").read_text()
        for cte_name in (
            cte_name
            for line in _USES_PATTERN.findall(text)
            for cte_name in line.split(", ")
        ):
            ctes.setdefault(cte_name, read_and_collect_ctes(f"shared/{cte_name}"))
        return text

    statement = read_and_collect_ctes(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})" if ctes else statement
