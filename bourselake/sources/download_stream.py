"""Structured Streaming source for the exchanges' download folders.

Spark's built-in file source tracks files by path alone, so it never detects overwrites. It also skips empty files and
files much older than the rest. This source's offset instead holds one digest per folder, computed from file names,
sizes and modification times. Any new, backdated or overwritten file changes the digest. Listing and hashing run on the
executors, so the driver holds one number per exchange and never collects the file listing.

A micro-batch is the current listing of each folder whose digest differs between two offsets, with one task per folder.
The consumer selects the file versions it has not yet stored, so replaying a batch after a restart neither ingests a
file twice nor requests one that has since been deleted.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from bourselake.functions.sql import exprs
from bourselake.operators.columns import to_ddl
from bourselake.sources.downloads import with_file_ids
from bourselake.sources.listing import (
    list_exchange_folders,
    list_folder_files,
    folder_entries,
)
from bourselake.storage.folder import Folder

_FILE_COLUMNS = {
    "file_name": "string",
    "arrived_at": "timestamp_ntz",
    "size_bytes": "bigint",
    "location": "string",
}


def _files(folder: str) -> Iterator[tuple]:
    return (
        tuple(entry[name] for name in _FILE_COLUMNS)
        for entry in folder_entries(folder)
        if entry["is_file"]
    )


def compute_folder_digests(
    spark: SparkSession, root: str, exchange_id: int | None = None
) -> dict[str, str]:
    """Sum the file metadata hashes for each exchange, producing a digest that is independent of listing order."""
    exchange_expr = (
        "substring_index(folder, '/', -1)"
        if exchange_id is None
        else "string(exchange_id)"
    )
    files = list_folder_files(
        list_exchange_folders(spark, root, exchange_id).selectExpr(
            "folder", f"{exchange_expr} AS exchange"
        )
    )
    digest_expr = "string(sum(CAST(xxhash64(file_name, arrived_at, size_bytes) AS decimal(28,0))))"
    return dict(sorted(files.groupBy("exchange").agg(*exprs(digest_expr)).collect()))


class _FolderReader(DataSourceStreamReader):
    def __init__(self, root: str, exchange: str | None, latest_digests: dict[str, str]):
        self._root = root
        self._exchange = exchange
        self._arrived = latest_digests

    def _folder(self, exchange: str) -> str:
        return self._root if self._exchange else f"{self._root}/{exchange}"

    def initialOffset(self) -> dict[str, str]:
        return {}

    def latestOffset(self) -> dict[str, str]:
        return self._arrived

    def partitions(
        self, start: Mapping[str, str], end: Mapping[str, str]
    ) -> list[InputPartition]:
        return [
            InputPartition(exchange)
            for exchange, digest in end.items()
            if start.get(exchange) != digest
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return (
            (partition.value, *file) for file in _files(self._folder(partition.value))
        )


class DownloadFolders(DataSource):
    """Streaming data source with the options `root`, `digests` and, if the root is one exchange's folder, `exchange`."""

    def schema(self) -> str:
        return to_ddl({"exchange": "string", **_FILE_COLUMNS})

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _FolderReader(
            self.options["root"],
            self.options.get("exchange"),
            json.loads(self.options["digests"]),
        )


def stream_downloads(
    spark: SparkSession, root: str, exchange_id: int | None = None
) -> DataFrame:
    """Stream the listings of changed folders with the schema of `list_downloads`, without opening any files.

    The end offset is fixed at call time, so a run terminates even while new files keep arriving.
    """
    spark.dataSource.register(DownloadFolders)
    options = {
        "root": Folder(spark, root).path,
        "exchange": "" if exchange_id is None else exchange_id,
        "digests": json.dumps(compute_folder_digests(spark, root, exchange_id)),
    }
    files = spark.readStream.format(DownloadFolders.name()).load(**options)
    exchange_files = files.selectExpr(
        "*", "try_cast(exchange AS bigint) AS exchange_id"
    )
    return with_file_ids(exchange_files.where("exchange_id IS NOT NULL"))
