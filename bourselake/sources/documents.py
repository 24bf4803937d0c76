"""Decode workbooks and PDF reports into metadata, page text and table cells."""

from __future__ import annotations

import io
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from bourselake.functions.sql import exprs
from bourselake.operators.columns import no_rows, union_by_name
from bourselake.sources.binary import flat_map_files
from bourselake.sources.tables import SOURCE_TABLES
from bourselake.storage.warehouse import Load, Snapshot, Table

_FILE_COLUMNS = {"file_id": "bigint", "file_date": "date"}
_DATE_PARTITIONING = {"partition_by": ("file_date",), "cluster_by": ("file_date",)}

DOC_META = Table(
    "doc_meta",
    {**_FILE_COLUMNS, "creation_date_raw": "string", "error": "string"},
    **_DATE_PARTITIONING,
)
DOC_PAGES = Table(
    "doc_pages", {**_FILE_COLUMNS, **SOURCE_TABLES["doc_pages"]}, **_DATE_PARTITIONING
)
DOC_GRID = Table(
    "doc_grid", {**_FILE_COLUMNS, **SOURCE_TABLES["doc_grid"]}, **_DATE_PARTITIONING
)
DOCUMENT_TABLES = (DOC_META, DOC_PAGES, DOC_GRID)


class Page(NamedTuple):
    """The extracted text of a page; page numbers are 1-based."""

    page_no: int
    page_text: str | None


class GridRow(NamedTuple):
    """A table row from a page or sheet; table and row numbers are 0-based, and null cells differ from empty ones."""

    page_no: int
    table_no: int
    is_main: bool
    row_no: int
    cells: Sequence[str | None]


class Document(NamedTuple):
    """The decoded contents of one file."""

    creation_date_raw: str | None = None
    pages: Sequence[Page] = ()
    rows: Sequence[GridRow] = ()


# Takes a file's name and content, and raises if the file cannot be decoded.
Decoder = Callable[[str, bytes], Document]


def decode_by_extension(file_name: str, content: bytes) -> Document:
    """Decode a PDF with `pdfplumber` or a workbook with `xlrd`; these packages must be installed on the executors."""
    return (
        _decode_pdf(content)
        if file_name.lower().endswith(".pdf")
        else _decode_workbook(content)
    )


def _decode_pdf(content: bytes) -> Document:
    import pdfplumber

    pages, rows = [], []
    with pdfplumber.open(io.BytesIO(content)) as pdf:
        for page in pdf.pages:
            pages.append(Page(page.page_number, page.extract_text()))
            tables = page.find_tables()
            main_table = max(tables, key=lambda table: len(table.cells), default=None)
            rows += [
                GridRow(page.page_number, table_no, table is main_table, row_no, cells)
                for table_no, table in enumerate(tables)
                for row_no, cells in enumerate(table.extract())
            ]
        return Document(pdf.metadata.get("CreationDate"), pages, rows)


def _decode_workbook(content: bytes) -> Document:
    import xlrd

    sheets = xlrd.open_workbook(file_contents=content).sheets()
    rows = [
        GridRow(
            sheet_no,
            0,
            True,
            row_no,
            [_format_cell(value) for value in sheet.row_values(row_no)],
        )
        for sheet_no, sheet in enumerate(sheets, start=1)
        for row_no in range(sheet.nrows)
    ]
    return Document(rows=rows)


def _format_cell(value: object) -> str | None:
    """Format a workbook cell as a string; numbers have no exponent or trailing decimal zeros, and blanks become null."""
    if isinstance(value, float):
        return f"{value:.10f}".rstrip("0").rstrip(".")
    return None if value == "" else str(value)


def _sanitize_text(value: object) -> str | None:
    """Convert a value to UTF-8-safe text; extracted text can contain lone surrogates, which UTF-8 cannot encode."""
    return None if value is None else str(value).encode(errors="replace").decode()


def _decode_to_records(decoder: Decoder, file_name: str, content: bytes) -> list[dict]:
    """Decode a whole file before emitting any records, so that a failure produces only an error record."""
    try:
        creation_date, pages, rows = decoder(file_name, content)
        return [
            {
                "table_name": DOC_META.name,
                "creation_date_raw": _sanitize_text(creation_date),
            },
            *(
                {
                    **page._asdict(),
                    "table_name": DOC_PAGES.name,
                    "page_text": _sanitize_text(page.page_text),
                }
                for page in pages
            ),
            *(
                {
                    **row._asdict(),
                    "table_name": DOC_GRID.name,
                    "cells": list(map(_sanitize_text, row.cells)),
                }
                for row in rows
            ),
        ]
    except ImportError:
        # A missing parser indicates a broken installation, not a bad file.
        raise
    except Exception as error:
        return [
            {
                "table_name": DOC_META.name,
                "error": _sanitize_text(f"{type(error).__name__}: {error}"),
            }
        ]


def store_documents(
    load: Load,
    files: DataFrame,
    decoder: Decoder,
    replaced_files: DataFrame | None = None,
) -> None:
    """Decode each of `files(file_id, file_name, file_bytes)` once and replace its rows in the three document tables.

    Rows are written to the file's `file_date` partition, if it has one, and replacing them touches no other partition.
    A file that fails to decode gets a metadata row with the error, and no pages or cells. Callers that know which
    files are already stored can pass them as `replaced_files` to limit the delete to those files.
    """
    columns = {
        name: dtype
        for table in DOCUMENT_TABLES
        for name, dtype in table.columns.items()
        if name not in _FILE_COLUMNS
    }
    files = union_by_name(files, no_rows(load.spark, _FILE_COLUMNS))
    records = flat_map_files(
        files.select(*_FILE_COLUMNS, "file_name", "file_bytes"),
        ["file_name", "file_bytes"],
        lambda file_name, content: _decode_to_records(decoder, file_name, content),
        {"table_name": "string", **columns},
    )
    load.delete_from(
        DOCUMENT_TABLES,
        (files if replaced_files is None else replaced_files).select(*_FILE_COLUMNS),
    )
    load.distribute(records, DOCUMENT_TABLES)


def summarize_decoding(snapshot: Snapshot) -> DataFrame:
    """Return a `failed` flag, the text length, and page, row and cell counts for each stored document."""
    page_metrics = {"page_count": "1", "text_length": "length(page_text)"}
    grid_metrics = {
        "row_count": "1",
        "cell_count": "size(cells)",
        "null_cells": "size(cells) - size(array_compact(cells))",
        "empty_cells": "size(cells) - size(array_remove(cells, ''))",
    }
    combined = union_by_name(
        snapshot.read(DOC_META),
        snapshot.read(DOC_PAGES).selectExpr(
            "file_id", *(f"{expr} AS {name}" for name, expr in page_metrics.items())
        ),
        snapshot.read(DOC_GRID).selectExpr(
            "file_id", *(f"{expr} AS {name}" for name, expr in grid_metrics.items())
        ),
    )
    return combined.groupBy("file_id").agg(
        *exprs(
            "count(error) > 0 AS failed",
            "max(creation_date_raw) AS creation_date_raw",
            *(
                f"coalesce(sum({name}), 0) AS {name}"
                for name in (*page_metrics, *grid_metrics)
            ),
        )
    )
