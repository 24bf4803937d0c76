"""Read folders of investor-flow and price CSV files as the source tables `flow_rows` and `price_rows`.

No line is dropped. Both readers return malformed lines with null fields. Loads use `ingest_csv_lines`, which
quarantines each malformed line with its raw bytes and the failure reason, and reports the affected file.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from bourselake.functions.sql import exprs, literal
from bourselake.operators.columns import conform_to_schema
from bourselake.session import run_concurrently
from bourselake.sources.binary import flat_map_files
from bourselake.sources.csv_records import LOADED, read_csv_records, read_header_names
from bourselake.sources.listing import (
    list_exchange_folders,
    list_folder_files,
    create_root_folder_df,
    repartition_by_size,
    list_subfolders,
)
from bourselake.sources.tables import FLOW_FIELDS, PRICE_FIELDS, SOURCE_TABLES
from bourselake.storage.scratch import materialize
from bourselake.storage.warehouse import Table, Warehouse

logger = logging.getLogger(__name__)

# Expected header names for each file type, in their standard order.
FLOW_HEADERS = (
    "CLIENT TYPE",
    "SEC CODE",
    "SECTOR NAME",
    "MARKET TYPE",
    "BUY VOLUME",
    "BUY VALUE",
    "SELL VOLUME",
    "SELL VALUE",
    "NET VOLUME",
    "NET VALUE",
    "USD",
)
PRICE_HEADERS = ("Symbol", "Date", "Open", "High", "Low", "Close", "Volume")

_FILE_COLUMNS = {"source": "string", "source_file": "string"}
HEADER_ERRORS = Table(
    "csv_header_faults", {"location": "string", "missing_titles": "array<string>"}
)
MALFORMED_LINES = Table(
    "broken_csv_lines",
    {**_FILE_COLUMNS, "line_no": "int", "reason": "string", "raw_line": "binary"},
)
MALFORMED_FILES = Table(
    "malformed_csv_files",
    {**_FILE_COLUMNS, "loaded_lines": "bigint", "broken_lines": "bigint"},
)


class CsvSource(NamedTuple):
    """A CSV source definition: name, source table, column-to-header mapping and SQL expression for the file name."""

    name: str
    table: str
    titles: Mapping[str, str]
    file_name: str

    def records(self, files: DataFrame, multiline: bool) -> DataFrame:
        """Parse the listed files with `read_csv_records`, including all columns of the source table."""
        metadata_columns = (
            name for name in files.columns if name in SOURCE_TABLES[self.table]
        )
        return read_csv_records(
            files.select("location", "size_bytes", *metadata_columns),
            self.titles,
            multiline,
        )

    def named(self, df: DataFrame) -> DataFrame:
        """Add the `source` and `source_file` columns to a file listing or its parsed records."""
        return df.selectExpr(
            "*", f"{literal(self.name)} AS source", f"{self.file_name} AS source_file"
        )


FLOW_CSV = CsvSource(
    "flow",
    "flow_rows",
    dict(zip(FLOW_FIELDS, FLOW_HEADERS)),
    "concat(exchange_id, '/', file_path)",
)
PRICE_CSV = CsvSource(
    "price", "price_rows", dict(zip(PRICE_FIELDS, PRICE_HEADERS)), "file_name"
)


def list_flow_files(
    spark: SparkSession, root: str, exchange_id: int | None = None
) -> DataFrame:
    """List the `.csv` files exactly one folder below an exchange's `fipi` or `lipi` folder.

    `root` contains one folder per exchange, named by its id, or is itself the folder for `exchange_id`.
    """
    kind_folders = list_subfolders(
        list_exchange_folders(spark, root, exchange_id), "kind"
    ).where("kind IN ('fipi', 'lipi')")
    files = list_folder_files(list_subfolders(kind_folders, "year")).where(
        "endswith(file_name, '.csv')"
    )
    return materialize(
        files.selectExpr("*", "concat_ws('/', kind, year, file_name) AS file_path")
    )


def list_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `.csv` files in a folder, non-recursively."""
    return materialize(
        list_folder_files(create_root_folder_df(spark, folder)).where(
            "endswith(file_name, '.csv')"
        )
    )


def read_flow_folders(
    spark: SparkSession, root: str, exchange_id: int | None = None
) -> DataFrame:
    """Read all files from `list_flow_files` in multiline mode; a missing root yields no rows."""
    return conform_to_schema(
        FLOW_CSV.records(list_flow_files(spark, root, exchange_id), multiline=True),
        SOURCE_TABLES["flow_rows"],
    )


def read_price_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files from `list_price_files` in multiline mode; an empty or missing folder yields no rows."""
    return conform_to_schema(
        PRICE_CSV.records(list_price_files(spark, folder), multiline=True),
        SOURCE_TABLES["price_rows"],
    )


def validate_headers(
    warehouse: Warehouse, files: DataFrame, expected_headers: Sequence[str]
) -> None:
    """Record and warn about files that are missing any expected header; also warn if the listing is empty."""

    def find_missing_headers(location: str) -> Iterator[dict]:
        actual_headers = read_header_names(location)
        if missing := [name for name in expected_headers if name not in actual_headers]:
            yield {"location": location, "missing_titles": missing}

    if files.isEmpty():
        logger.warning("The folder has no CSV files to read.")
        return
    errors = flat_map_files(
        repartition_by_size(files).select("location"),
        ["location"],
        find_missing_headers,
        HEADER_ERRORS.columns,
    )
    with warehouse.load() as load:
        load.delete(HEADER_ERRORS, files.select("location"))
        load.append(HEADER_ERRORS, errors)
    if count := load.offered(HEADER_ERRORS).count():
        logger.warning(
            "%d files lack columns, which are null in their lines; see %s.",
            count,
            HEADER_ERRORS.name,
        )


def quarantine_malformed_lines(
    warehouse: Warehouse, source: CsvSource, files: DataFrame, multiline: bool = False
) -> DataFrame:
    """Parse the files once, store malformed lines and line counts for the affected files, and return all records.

    Existing rows for each file are replaced, so a corrected file is removed from both tables.
    """
    records = source.named(materialize(source.records(files, multiline)))
    is_malformed = f"status != '{LOADED}'"
    line_counts = records.groupBy(*_FILE_COLUMNS).agg(
        *exprs(
            f"count_if(NOT {is_malformed}) AS loaded_lines",
            f"count_if({is_malformed}) AS broken_lines",
        )
    )
    with warehouse.load() as load:
        load.delete_from(
            (MALFORMED_LINES, MALFORMED_FILES),
            source.named(files).select(*_FILE_COLUMNS),
        )
        load.append_each(
            {
                MALFORMED_LINES: records.where(is_malformed).withColumnRenamed(
                    "status", "reason"
                ),
                MALFORMED_FILES: line_counts.where("broken_lines > 0"),
            }
        )
    if count := load.offered(MALFORMED_FILES).count():
        logger.warning(
            "%d files have broken lines; see %s and %s.",
            count,
            MALFORMED_FILES.name,
            MALFORMED_LINES.name,
        )
    return records


def ingest_csv_lines(
    warehouse: Warehouse, source: CsvSource, files: DataFrame, multiline: bool = False
) -> DataFrame:
    """Quarantine malformed lines, validate headers, and return the valid lines as a materialized source table."""
    records, _ = run_concurrently(
        warehouse.spark,
        lambda: quarantine_malformed_lines(warehouse, source, files, multiline),
        lambda: validate_headers(warehouse, files, list(source.titles.values())),
    )
    return conform_to_schema(
        records.where(f"status = '{LOADED}'"), SOURCE_TABLES[source.table]
    )
