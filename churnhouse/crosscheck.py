"""DuckDB reference SQL for independently validating query results.

Each package stores its statements in its ``sql`` directory, one file per result. A ``${name}`` placeholder expands to
the contents of ``name.sql``, so shared steps such as cleaning are defined once. Statements reference the input tables
by name. A statement that excludes non-deterministic columns, such as load timestamps, lists them in a comment
starting with ``-- Leaves out:``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")
_EXCLUDED_COLUMNS_PATTERN = re.compile(r"^-- Leaves out: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def has_duckdb_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _load_statements()


def duckdb_sql(name: str) -> str:
    """Return the named SQL statement with its includes expanded recursively."""
    return _INCLUDE_PATTERN.sub(
        lambda match: duckdb_sql(match[1]), _load_statements()[name]
    )


def excluded_columns(name: str) -> list[str]:
    """Return the query result columns that the named statement excludes."""
    match = _EXCLUDED_COLUMNS_PATTERN.search(_load_statements()[name])
    return match[1].split(", ") if match else []
