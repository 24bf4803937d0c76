"""Helpers for adding columns and aligning schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from bourselake.functions.sql import comma_join, literal

AUDIT_COLUMNS = {
    "added_date": "date",
    "added_by": "int",
    "modified_date": "date",
    "modified_by": "int",
}

# The user id recorded by automated loads.
BATCH_USER_ID = 1000


@dataclass(frozen=True)
class AuditInfo:
    """The load date and user id recorded in the audit columns."""

    load_date: date
    user: int = BATCH_USER_ID

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Add the four audit columns for newly inserted rows."""
        values = {"date": literal(self.load_date), "int": literal(self.user)}
        return rows.selectExpr(
            "*",
            *(
                f"{values[data_type]} AS {name}"
                for name, data_type in AUDIT_COLUMNS.items()
            ),
        )


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return comma_join(f"`{name}` {data_type}" for name, data_type in columns.items())


def no_rows(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return a typed DataFrame that the optimizer recognizes as an empty relation."""
    nulls = comma_join(
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {nulls} WHERE false")


def conform_to_schema(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select columns by name in the given order and cast them to the given types; a missing column is an error."""
    return rows.selectExpr(
        *(
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in columns.items()
        )
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_parsed(rows: DataFrame, **columns: str) -> DataFrame:
    """Add columns that are expensive to compute, evaluating each once per row.

    Spark inlines a projected expression into every filter on it, so parsing and then dropping the failures would
    parse twice. A generator blocks this predicate pushdown, and `stack(1, ...)` yields exactly one row per input row.
    """
    return rows.selectExpr(
        "*", f"stack(1, {comma_join(columns.values())}) AS ({comma_join(columns)})"
    )
