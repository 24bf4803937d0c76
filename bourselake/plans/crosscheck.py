"""DuckDB reference statements used to cross-check the named queries in tests.

Each is stored in the `sql` directory next to its query. A `-- uses: a, b` line declares the other statements that it
reads as tables. Two dependencies, `closing_archives` and `closing_lines`, hold unzipped content that SQL cannot
produce; the caller must supply them when running a statement that uses them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

UNZIPPED_TABLES = ("closing_archives", "closing_lines")


@cache
def _read_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parents[1].rglob("*.sql")
    }


def _resolve_dependencies(sql: str) -> list[str]:
    """Return the names of a statement's direct and transitive dependencies in topological order."""
    names: list[str] = []
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for name in line.split(", "):
            names += [
                *_resolve_dependencies(_read_sql_statements().get(name, "")),
                name,
            ]
    return list(dict.fromkeys(names))


def prepend_dependencies(sql: str) -> str:
    """Make a statement runnable by prepending its dependencies as CTEs."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{_read_sql_statements()[name]})"
        for name in _resolve_dependencies(sql)
        if name not in UNZIPPED_TABLES
    ]
    return (
        "WITH " + ",\n".join([*ctes, f"result AS (\n{sql})"]) + "\nSELECT * FROM result"
    )


def statement(name: str) -> str:
    """Return the complete SQL for a named query; it expects views named after the source tables."""
    return prepend_dependencies(_read_sql_statements()[name])


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _read_sql_statements()


def needs_unzipping(name: str) -> bool:
    """Return whether a statement depends on any of the `UNZIPPED_TABLES`."""
    return any(
        dependency in UNZIPPED_TABLES
        for dependency in _resolve_dependencies(_read_sql_statements()[name])
    )
