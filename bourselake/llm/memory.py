"""Limit executor memory usage outside the JVM heap: Arrow buffers and Python workers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Slightly less than four chunks, because a batch includes the row that pushes it over the limit.
BATCH_BYTES = 8_000_000


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    By default, a batch of text is tens of megabytes, buffered twice in the JVM and once more in the worker. The
    setting is not restored afterwards, because Spark only reads it when an action runs.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def iter_with_memory_release[Item](results: Iterable[Item]) -> Iterator[Item]:
    """Yield a task's lazy results with Arrow and NumPy sharing one allocator, then release unused memory to the OS.

    Python workers are reused, so each allocator would otherwise retain its peak memory usage.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield from results
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        system_pool.release_unused()
