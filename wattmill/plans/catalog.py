"""Discover the named queries and load the reference SQL for their expected results."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources
from string import Template

from pyspark.sql import DataFrame, SparkSession

from wattmill.plans import analysis, checks, kpis, learning, live, loading, star

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (loading, checks, star, kpis, analysis, live, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_expected_sql() -> dict[str, str]:
    """Load DuckDB SQL keyed by query name, recursively expanding ``$part`` placeholders from ``sql/parts/<part>.sql``."""
    sql_dir = resources.files(__package__) / "sql"
    parts, statements = (
        {
            file.name.removesuffix(".sql"): file.read_text("utf-8")
            for file in directory.iterdir()
            if file.is_file()
        }
        for directory in (sql_dir / "parts", sql_dir)
    )

    def expand(sql: str) -> str:
        template = Template(sql)
        return template.substitute(
            {name: expand(parts[name]).strip() for name in template.get_identifiers()}
        )

    return {name: expand(statements[name]) for name in sorted(statements)}
