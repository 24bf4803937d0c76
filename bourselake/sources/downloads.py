"""List the exchanges' download folders and detect new or changed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.sources.listing import list_exchange_folders, list_folder_files

# A re-downloaded file keeps its id, but its arrival time or size changes.
FILE_VERSION_KEY = ("file_id", "arrived_at", "size_bytes")


def list_downloads(
    spark: SparkSession, root: str, exchange_id: int | None = None
) -> DataFrame:
    """List the files in the download folders, without opening them or recursing into subfolders.

    `root` contains one folder per exchange, named by its id, or is itself the folder for `exchange_id`. The result
    has `location` plus the `landing_files` columns that do not depend on file content. `arrived_at` is the
    modification time in UTC, and `file_id` is a hash of the exchange id and file name.
    """
    return with_file_ids(
        list_folder_files(list_exchange_folders(spark, root, exchange_id))
    )


def with_file_ids(files: DataFrame) -> DataFrame:
    """Add `file_id` to a file listing and select the output columns of `list_downloads`."""
    return files.selectExpr(
        "xxhash64(exchange_id, file_name) AS file_id",
        "exchange_id",
        "file_name",
        "arrived_at",
        "size_bytes",
        "location",
    )


def filter_new_or_changed(files: DataFrame, seen_files: DataFrame) -> DataFrame:
    """Return the files that are new or have changed compared with `seen_files`."""
    join_condition = " AND ".join(
        f"{name} <=> seen_{name}" for name in FILE_VERSION_KEY
    )
    return files.join(
        seen_files.selectExpr(*(f"{name} AS seen_{name}" for name in FILE_VERSION_KEY)),
        F.expr(join_condition),
        "left_anti",
    )
