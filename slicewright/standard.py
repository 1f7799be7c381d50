"""Discover the standard queries and load the reference DuckDB SQL that tests compare them against."""

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from slicewright import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_SHARED_SQL_DIR = Path(plans.__file__).with_name("sql")


def discover_standard_queries() -> dict[str, Query]:
    """Return all public ``(spark, tables)`` functions in ``plans`` and ``streaming``, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "tables"]
        and name[0] != "_"
    }


def get_query_sql(query: Query) -> str | None:
    """Load ``sql/<name>.sql`` next to the query's module, or return ``None`` if it doesn't exist."""
    path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return read_sql(path) if path.exists() else None


def read_sql(path: Path) -> str:
    """Read a SQL file, replacing each ``{{name}}`` placeholder with the CTEs in ``plans/sql/name.sql``."""

    def load_shared_ctes(match: re.Match) -> str:
        return (_SHARED_SQL_DIR / f"{match[1]}.sql").read_text(encoding="utf-8").strip()

    return re.sub(r"\{\{(\w+)\}\}", load_shared_ctes, path.read_text(encoding="utf-8"))
