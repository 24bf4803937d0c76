"""Builders for small source tables. All names, numbers and corrupt files in the tests are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote, urlparse
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bourselake.operators.columns import to_ddl
from bourselake.sources.tables import FLOW_FIELDS, PRICE_FIELDS, SOURCE_TABLES
from bourselake.storage.warehouse import Warehouse

EARLY_ARRIVAL = datetime(2024, 10, 1, 18)
LATE_ARRIVAL = datetime(2025, 1, 20, 18)

OFF_MARKET_HEADER = (
    "Date ,SETTLEMENT DATE ,MEMBER CODE,SYMBOL CODE,COMPANY ,TURNOVER ,RATE ,VALUES "
)


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given expressions (all columns by default) as sorted tuples, nulls first."""
    collected = [tuple(row) for row in rows.selectExpr(*(columns or ["*"])).collect()]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def write_source_tables(data_dir: str | Path, **tables: Sequence[Mapping]) -> str:
    """Append one Parquet file to each given source table, and create any missing source tables as empty."""
    for name, columns in SOURCE_TABLES.items():
        folder = Path(data_dir, f"{name}.parquet")
        if name in tables or not folder.exists():
            folder.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
            pq.write_table(
                pa.Table.from_pylist(list(tables.get(name, [])), schema),
                folder / f"{uuid4().hex}.parquet",
            )
    return str(data_dir)


@contextmanager
def out_of_reach(stored: DataFrame, chosen: Callable[[str], bool]) -> Iterator[None]:
    """Temporarily corrupt the table files whose URI matches `chosen`, so that reading any of them fails."""
    paths = [
        Path(unquote(urlparse(uri).path)) for uri in stored.inputFiles() if chosen(uri)
    ]
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def count_written_rows(warehouse: Warehouse) -> int:
    """Count all rows ever written to a warehouse."""
    files = Path(warehouse.path.removeprefix("file:")).rglob("*.parquet")
    return sum(pq.read_metadata(path).num_rows for path in files)


def write_files(root: Path, contents: Mapping[str, str | bytes]) -> str:
    """Write files under `root` and return its path."""
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def make_flow_line(
    client: str | None, sector: str | None, market: str | None, net: str | None = "10"
) -> tuple:
    """Return a flow detail line with 3 shares bought, 1 sold and the given net value."""
    return (
        client,
        sector,
        "Some Sector",
        market,
        "3",
        "30",
        "(1)",
        "(20)",
        "2",
        net,
        net,
    )


def make_flow_file(
    path: str,
    lines: Sequence[Sequence],
    exchange_id: int = 1,
    arrived_at: datetime = EARLY_ARRIVAL,
) -> list[dict]:
    """Return the `flow_rows` records for one file."""
    metadata = {"file_path": path, "exchange_id": exchange_id, "arrived_at": arrived_at}
    return [
        {**metadata, "line_no": line_no, **dict(zip(FLOW_FIELDS, line))}
        for line_no, line in enumerate(lines, start=2)
    ]


def make_price_bar(
    symbol: str | None, day: str | None, close: object, volume: object = 100
) -> tuple:
    """Return a price line with identical open, high, low and close prices."""
    return (
        symbol,
        day,
        *[None if close is None else str(close)] * 4,
        None if volume is None else str(volume),
    )


def make_price_file(
    name: str, lines: Sequence[Sequence], arrived_at: datetime = EARLY_ARRIVAL
) -> list[dict]:
    """Return the `price_rows` records for one file."""
    metadata = {"file_name": name, "arrived_at": arrived_at}
    return [
        {**metadata, "line_no": line_no, **dict(zip(PRICE_FIELDS, line))}
        for line_no, line in enumerate(lines, start=2)
    ]


def make_landing_file(
    file_id: int,
    name: str,
    content: bytes | None = None,
    arrived_at: datetime = EARLY_ARRIVAL,
    exchange_id: int = 1,
    created: str | None = None,
) -> dict:
    """Return a `landing_files` record."""
    values = (
        file_id,
        exchange_id,
        name,
        arrived_at,
        len(content or b""),
        created,
        content,
    )
    return dict(zip(SOURCE_TABLES["landing_files"], values))


def make_zip_archive(members: Mapping[str, str]) -> bytes:
    """Build a ZIP archive from a mapping of member names to text."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_quote_line(
    day: str,
    symbol: str,
    close: object,
    ldcp: object = 10,
    sector: object = 601,
    volume: object = 100,
) -> str:
    """Return a pipe-delimited quote line for a closing list."""
    return f"{day}|{symbol}|{sector}|{symbol} Ltd.|{close}|{close}|{close}|{close}|{volume}|{ldcp}||"


def make_summary_archive(*lines: str) -> bytes:
    """Return a market-summary archive."""
    return make_zip_archive({"closing11.lis": "".join(f"{line}\n" for line in lines)})


def make_off_market_file(
    broker_lines: Sequence[str], cross_lines: Sequence[str] = ()
) -> bytes:
    """Return an off-market file with broker-to-broker and cross-deal sections."""
    lines = [
        "Deals",
        "",
        "BROKER , TO , BROKER",
        "",
        OFF_MARKET_HEADER,
        "",
        *broker_lines,
    ]
    lines += ["", "CROSS ,DEALS", "", OFF_MARKET_HEADER, "", *cross_lines, ""]
    return "\n".join(lines).encode()


def grid(
    file_id: int,
    page_no: int,
    rows: Sequence[Sequence],
    table_no: int = 0,
    is_main: bool = True,
) -> list[dict]:
    """Return the `doc_grid` records for one table."""
    metadata = {
        "file_id": file_id,
        "page_no": page_no,
        "table_no": table_no,
        "is_main": is_main,
    }
    return [
        {**metadata, "row_no": row_no, "cells": list(cells)}
        for row_no, cells in enumerate(rows)
    ]


def pages(file_id: int, *texts: str | None) -> list[dict]:
    """Return the `doc_pages` records for one report."""
    return [
        {"file_id": file_id, "page_no": page_no, "page_text": text}
        for page_no, text in enumerate(texts, start=1)
    ]
