"""Load client types and sectors from manually maintained CSV lists into the flow dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bourselake.functions.cells import cell_under, transform_cells
from bourselake.functions.sql import exprs, comma_join, literal
from bourselake.functions.text import (
    split_csv_line,
    null_if_empty,
    split_lines,
    trimmed,
)
from bourselake.operators.columns import AuditInfo, with_parsed
from bourselake.plans.flows.star import LOOKUP_LABELS, FlowDimensions, add_lookups
from bourselake.storage.warehouse import Load, Table

# CSV headers for each lookup kind's key column and for the sector name column.
KEY_HEADERS = {"client_type": "client_type_name", "sector": "SEC CODE"}
SECTOR_NAME_HEADER = "SECTOR NAME"

INVALID_LOOKUP_LISTS = Table(
    "unusable_lookup_lists",
    {"list_id": "bigint", "file_name": "string", "header": "array<string>"},
    key=("list_id",),
)


def _fields(line: str) -> str:
    return transform_cells(split_csv_line(line), trimmed)


def _with_header(lists: DataFrame) -> DataFrame:
    lines = split_lines(r"regexp_replace(coalesce(file_text, ''), r'^\uFEFF', '')")
    return with_parsed(with_parsed(lists, lines=lines), header=_fields("lines[0]"))


def parse_lookup_lists(lists: DataFrame) -> DataFrame:
    """Parse the lists and deduplicate by `lookup_kind` and `lookup_key`, keeping each sector's latest `description`."""
    stack_expr = f"""stack(2, 'client_type', {cell_under(KEY_HEADERS['client_type'])}, NULL,
                           'sector', {cell_under(KEY_HEADERS['sector'])}, {null_if_empty(cell_under(SECTOR_NAME_HEADER))})"""
    return (
        _with_header(lists)
        .selectExpr(
            "arrived_at", "list_id", "header", "posexplode(lines) AS (position, line)"
        )
        .where("position > 0")
        .transform(with_parsed, cells=_fields("line"))
        .selectExpr(
            "arrived_at",
            "list_id",
            "position",
            f"{stack_expr} AS (lookup_kind, lookup_key, description)",
        )
        .where("lookup_key != ''")
        .groupBy("lookup_kind", "lookup_key")
        .agg(
            *exprs(
                "max(struct(arrived_at, list_id, position, description)).description AS description"
            )
        )
    )


def load_lists(
    load: Load, lists: DataFrame, initial: FlowDimensions, audit: AuditInfo
) -> None:
    """Insert new keys from the lists into the dimensions, and record lists with no key column as invalid."""
    add_lookups(load, parse_lookup_lists(lists), initial, audit)
    has_key_column = f"arrays_overlap(header, array({comma_join(map(literal, KEY_HEADERS.values()))}))"
    load.upsert(
        INVALID_LOOKUP_LISTS, _with_header(lists).where(f"NOT {has_key_column}")
    )


def with_quarantined_row_counts(new_lookups: DataFrame, flows: DataFrame) -> DataFrame:
    """Add the number of flow rows matching each new lookup; these rows were quarantined while it was missing."""
    stack_args = comma_join(
        f"'{kind}', {trimmed(LOOKUP_LABELS[kind])}" for kind in KEY_HEADERS
    )
    join_keys = ["lookup_kind", "lookup_key"]
    counts = (
        flows.selectExpr(
            f"stack({len(KEY_HEADERS)}, {stack_args}) AS ({comma_join(join_keys)})"
        )
        .groupBy(*join_keys)
        .count()
    )
    return new_lookups.join(counts, join_keys, "left").selectExpr(
        *join_keys,
        "lookup_id",
        "description",
        "added_date",
        "coalesce(count, 0) AS waiting_rows",
    )
