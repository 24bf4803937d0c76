"""List folders and open files from within Spark tasks.

Spark's built-in file sources skip empty files and names that start with `_` or `.`, and fail on names with a colon.
Download names come from ticker symbols and third parties, and no file may be skipped, so tasks list folders directly.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from bourselake.functions.sql import literal
from bourselake.sources.binary import flat_map_files
from bourselake.storage.folder import Folder

# Target input size per task, and the overhead added to each file's size to account for the cost of opening it.
TASK_BYTES, OPENING_BYTES = 128 << 20, 64 << 10

_ENTRY_COLUMNS = {
    "location": "string",
    "file_name": "string",
    "is_file": "boolean",
    "arrived_at": "timestamp_ntz",
    "size_bytes": "bigint",
}


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(location, safe=":/@").replace("s3a://", "s3://", 1)
    )


def open_ranges(location: str) -> pa.NativeFile:
    """Open a file for random access within a task; each read fetches only the requested byte range."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def open_file(location: str) -> io.BufferedReader:
    """Open a file within a task as a buffered stream that also supports line-based reads."""
    return io.BufferedReader(open_ranges(location))


def folder_entries(folder: str) -> Iterator[dict]:
    """Yield metadata for each file and subfolder in a folder; a missing folder yields nothing."""
    filesystem, path = _resolve_filesystem(folder)
    for entry in filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True)):
        yield {
            "location": f"{folder}/{entry.base_name}",
            "file_name": entry.base_name,
            "is_file": entry.is_file,
            "arrived_at": entry.mtime and entry.mtime.replace(tzinfo=None),
            "size_bytes": entry.size,
        }


def _read_content(location: str) -> Iterator[dict]:
    with open_file(location) as stream:
        yield {"file_bytes": stream.read()}


def create_root_folder_df(spark: SparkSession, root: str) -> DataFrame:
    """Return a single-row DataFrame with the root path in `folder`; a missing folder is treated as empty."""
    return spark.sql(f"SELECT {literal(Folder(spark, root).path)} AS folder")


def list_subfolders(folders: DataFrame, name_column: str) -> DataFrame:
    """Expand each `folder` into its subfolders and their names, repartitioned so they can be listed in parallel."""
    return (
        flat_map_files(folders, ["folder"], folder_entries, _ENTRY_COLUMNS)
        .where("NOT is_file")
        .selectExpr(
            *folders.drop("folder").columns,
            "location AS folder",
            f"file_name AS {name_column}",
        )
        .repartition(folders.sparkSession.sparkContext.defaultParallelism, "folder")
    )


def list_exchange_folders(
    spark: SparkSession, root: str, exchange_id: int | None
) -> DataFrame:
    """Return `folder` and `exchange_id` for the root if an id is given, otherwise for each subfolder named by an id."""
    if exchange_id is not None:
        return create_root_folder_df(spark, root).selectExpr(
            "folder", f"bigint({literal(exchange_id)}) AS exchange_id"
        )
    subfolders = list_subfolders(create_root_folder_df(spark, root), "name")
    return subfolders.selectExpr(
        "folder", "try_cast(name AS bigint) AS exchange_id"
    ).where("exchange_id IS NOT NULL")


def list_folder_files(folders: DataFrame) -> DataFrame:
    """Expand each `folder` into one row per file, with `location`, `file_name`, `size_bytes` and `arrived_at` (UTC)."""
    return (
        flat_map_files(folders, ["folder"], folder_entries, _ENTRY_COLUMNS)
        .where("is_file")
        .drop("is_file")
    )


def estimate_task_count(files: DataFrame) -> int:
    """Estimate the number of tasks from the total file size, with a minimum of one per core."""
    total_bytes = files.selectExpr(f"sum(size_bytes + {OPENING_BYTES})").first()[0] or 0
    return max(
        total_bytes // TASK_BYTES + 1,
        files.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_size(files: DataFrame) -> DataFrame:
    """Repartition a file listing into `estimate_task_count` partitions, without splitting files."""
    return files.repartition(estimate_task_count(files), "location")


def with_content(files: DataFrame) -> DataFrame:
    """Read each listed file, replacing its `location` with its content in `file_bytes`."""
    return flat_map_files(
        repartition_by_size(files),
        ["location"],
        _read_content,
        {"file_bytes": "binary"},
    )
