"""Tests for the limits on task memory usage outside the JVM heap."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bourselake.llm.frames import with_computed_columns
from bourselake.llm.memory import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
    iter_with_memory_release,
)


@pytest.fixture
def unlimited(spark):
    """Yield the Spark session with its Arrow batch byte limit unset."""
    spark.conf.unset(BATCH_BYTES_SETTING)
    yield spark
    spark.conf.unset(BATCH_BYTES_SETTING)


def test_limits_batch_size_without_truncating_texts(unlimited):
    def measure_batch(batch):
        return {
            "length": [len(text) for text in batch["text"].to_pylist()],
            "batch_rows": [len(batch)] * len(batch),
        }

    size_sql = f"if(id = 0, {2 * BATCH_BYTES}, {BATCH_BYTES // 4})"
    docs_df = unlimited.range(13, numPartitions=1).selectExpr(
        f"{size_sql} AS size", f"repeat('a', {size_sql}) AS text"
    )
    result_df = with_computed_columns(
        docs_df,
        {"text": F.col("text")},
        measure_batch,
        "length bigint, batch_rows bigint",
        iter,
    )
    rows = result_df.drop("text").collect()
    assert len(rows) == 13 and all(
        row.length == row.size and row.batch_rows <= 5 for row in rows
    )


def test_preserves_existing_session_batch_limit(unlimited):
    unlimited.conf.set(BATCH_BYTES_SETTING, "32m")
    limit_arrow_batch_size(unlimited)
    assert unlimited.conf.get(BATCH_BYTES_SETTING) == "32m"


def test_restores_default_memory_pool_after_task_failure():
    original_backend = pa.default_memory_pool().backend_name
    results = iter_with_memory_release(
        (pa.default_memory_pool().backend_name, 1 / divisor) for divisor in (1, 0)
    )
    assert next(results) == ("system", 1)
    with pytest.raises(ZeroDivisionError):
        next(results)
    assert pa.default_memory_pool().backend_name == original_backend
