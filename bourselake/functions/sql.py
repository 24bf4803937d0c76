"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def literal(value: str | int | date | datetime) -> str:
    """Render a Python value as a SQL literal, escaped to prevent SQL injection and `${variable}` substitution."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"
    return str(int(value))


def comma_join(expressions: Iterable[str]) -> str:
    """Join expressions with commas."""
    return ", ".join(expressions)


def null_safe_isin(column: str, values: Collection[str | int | date | None]) -> str:
    """Build an IN predicate in which a None value matches null."""
    non_null_literals = comma_join(
        literal(value) for value in values if value is not None
    )
    predicate = f"{column} IN ({non_null_literals})" if non_null_literals else "false"
    return f"({predicate} OR {column} IS NULL)" if None in values else predicate


def over(partition_by: Iterable[str], order_by: str, frame: str = "") -> str:
    """Build an OVER clause from partition keys, an ordering and an optional window frame."""
    return f"OVER (PARTITION BY {comma_join(partition_by)} ORDER BY {order_by} {frame})"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to Columns for use in `groupBy` and `agg`."""
    return [F.expr(expression) for expression in expressions]
