"""Discover the named queries and their equivalent DuckDB SQL."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lossledger import plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return job functions whose first parameters are ``spark`` and ``data_dir``, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for info in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            module = importlib.import_module(info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if function.__module__ == info.name and parameters[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    queries[name] = function
    return queries


def equivalent_sql() -> dict[str, str]:
    """Return each ``.sql`` file's text by name, expanding ``{{other}}`` includes as subqueries."""
    sources = {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }

    def render_sql(name: str) -> str:
        return re.sub(
            r"\{\{(\w+)}}", lambda match: f"(\n{render_sql(match[1])})", sources[name]
        )

    return {name: render_sql(name) for name in sources}
