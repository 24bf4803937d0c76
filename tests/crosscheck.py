"""Helpers for running DuckDB reference queries and comparing their results with Spark's."""

from __future__ import annotations

import io
import math
import re
import zipfile
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa

from bourselake.sources.tables import SOURCE_TABLES

_ARCHIVES_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "member_names": pa.list_(pa.string()),
        "closing_bytes": pa.int64(),
    }
)
_LINES_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "line_no": pa.int32(), "line": pa.string()}
)


def _register_unzipped_tables(conn: duckdb.DuckDBPyConnection) -> None:
    """Unzip the landing files and register the `closing_archives` and `closing_lines` tables."""
    archives, lines = [], []
    for file_id, content in conn.sql(
        "SELECT file_id, file_bytes FROM landing_files"
    ).fetchall():
        try:
            archive = zipfile.ZipFile(io.BytesIO(content or b""))
            closing_content = (
                archive.read("closing11.lis")
                if "closing11.lis" in archive.namelist()
                else None
            )
        except (zipfile.BadZipFile, zlib.error):
            continue
        size = None if closing_content is None else len(closing_content)
        archives.append(
            {
                "file_id": file_id,
                "member_names": archive.namelist(),
                "closing_bytes": size,
            }
        )
        for line_no, line in enumerate(
            re.split("\r?\n", (closing_content or b"").decode(errors="replace")),
            start=1,
        ):
            lines.append({"file_id": file_id, "line_no": line_no, "line": line})
    conn.register("closing_archives", pa.Table.from_pylist(archives, _ARCHIVES_SCHEMA))
    conn.register("closing_lines", pa.Table.from_pylist(lines, _LINES_SCHEMA))


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each source table in `data_dir`."""
    conn = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(data_dir, f"{name}.parquet")
        conn.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{path / '*.parquet' if path.is_dir() else path}')"
        )
    _register_unzipped_tables(conn)
    return conn


def _sort_rows(table: pa.Table, columns: list[str]) -> list[tuple]:
    non_float_indices = [
        index
        for index, name in enumerate(columns)
        if not pa.types.is_floating(table[name].type)
    ]
    rows = zip(*(table[name].to_pylist() for name in columns))
    return sorted(
        rows, key=lambda row: [str(row[index]) for index in non_float_indices]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the tables match on the columns of `expected`, ignoring row order. Only floats use a tolerance."""
    columns = expected.column_names
    assert [name for name in actual.column_names if name in columns] == columns
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sort_rows(actual, columns), _sort_rows(expected, columns)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}\n   found {actual_row}\nexpected {expected_row}"
