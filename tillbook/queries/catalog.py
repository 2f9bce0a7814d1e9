"""Discovery of named queries and lookup of their SQL definitions."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from tillbook.queries import (
    changes,
    estimates,
    learning,
    loading,
    quality,
    reports,
    storage,
    streams,
)

QUERY_MODULES = (
    loading,
    quality,
    changes,
    storage,
    reports,
    streams,
    estimates,
    learning,
)
_SQL_DIR = files("tillbook.queries") / "sql"


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load the DuckDB SQL for a query or `sql/shared` fragment. The SQL expects views named after the tables."""
    folder = _SQL_DIR if has_sql(name) else _SQL_DIR / "shared"
    return expand_sql((folder / f"{name}.sql").read_text(encoding="utf-8"))


def expand_sql(template: str) -> str:
    """Expand each `{{name}}` to its SQL definition. `{{name old=new}}` also replaces `old` with `new` in that SQL."""

    def expand_placeholder(match: re.Match) -> str:
        name, *renames = match.group(1).split()
        included_sql = load_sql(name)
        for old, new in (rename.split("=") for rename in renames):
            included_sql = re.sub(rf"\b{old}\b", new, included_sql)
        return included_sql

    return re.sub(r"\{\{(.+?)}}", expand_placeholder, template.strip())
