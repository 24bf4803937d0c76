"""Utilities for materializing and caching intermediate results that tolerate executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from bourselake.storage.folder import Folder, escape_glob

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_TASKS = 2**31 - 1


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder below `spark.checkpoint.dir` that lasts until the application ends.

    Only a local session may leave that setting out; it then works in the machine's temporary folder.
    """
    return Folder(spark, _get_scratch_root(spark)).make_temporary(
        f"bourselake-{purpose}"
    )


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it can be reused without recomputation."""
    return _write_and_reload(
        rows, f"{create_scratch_folder(rows.sparkSession, 'step')}/rows"
    )


class StepMaterializer:
    """Materializes a multi-step job's intermediate tables, limiting shuffle disk usage to one step at a time."""

    def __init__(self, folder: str, most_files: int):
        self.folder = folder
        self._most_files = most_files

    def table(self, rows: DataFrame, name: str | None = None) -> DataFrame:
        """Materialize a DataFrame as an intermediate table that is deleted when the job ends."""
        with releasing_shuffles(rows.sparkSession):
            return _write_and_reload(
                rows.coalesce(self._most_files), f"{self.folder}/{name or uuid4().hex}"
            )

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame as a scratch table that remains available after the job ends."""
        with releasing_shuffles(rows.sparkSession):
            return materialize(rows.coalesce(self._most_files))


@contextmanager
def job_steps(
    spark: SparkSession, purpose: str, most_files: int = _MAX_TASKS
) -> Iterator[StepMaterializer]:
    """Yield a `StepMaterializer` backed by a temporary folder that is deleted on exit.

    If the data size is known, pass `most_files` to cap the file count per step. This avoids writing and reading
    many small files when the session has a large number of shuffle partitions.
    """
    with Folder(spark, _get_scratch_root(spark)).temporary(
        f"bourselake-{purpose}"
    ) as folder:
        yield StepMaterializer(folder, min(most_files, _MAX_TASKS))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in executor memory or on disk within the block; lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
