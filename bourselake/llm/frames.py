"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bourselake.llm.arrays import find_runs
from bourselake.llm.memory import limit_arrow_batch_size, iter_with_memory_release
from bourselake.operators.joins import estimate_size_bytes
from bourselake.storage.scratch import StepMaterializer, job_steps

# Approximate amount of text a task processes at once, which bounds array sizes. A longer text starts its own chunk.
CHUNK_BYTES = 2 << 20

_INPUT_BYTES_PER_FILE = 8 << 20


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into chunks with about `chunk_bytes` in the `text` column."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for start, size in zip(*find_runs(end_offsets // chunk_bytes)):
            yield batch.slice(start, size)


def flat_map_chunks(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    output_ddl: str,
) -> DataFrame:
    """Apply `map_fn` to each chunk and return the batches it yields, which must match the `output_ddl` schema."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: iter_with_memory_release(
            batch for chunk in chunks(batches) for batch in map_fn(chunk)
        ),
        output_ddl,
    )


def map_chunks(
    df: DataFrame, map_fn: Callable[[pa.RecordBatch], Mapping], output_ddl: str
) -> DataFrame:
    """Apply `map_fn` to each chunk and return the columns it produces, using the `output_ddl` schema."""
    schema = arrow_schema(output_ddl)
    return flat_map_chunks(
        df,
        lambda chunk: [pa.RecordBatch.from_pydict(map_fn(chunk), schema)],
        output_ddl,
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_computed_columns(
    df: DataFrame,
    inputs: Mapping[str, Column],
    map_fn: Callable[[pa.RecordBatch], Mapping],
    output_ddl: str,
    split_fn: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]] = chunks,
) -> DataFrame:
    """Add the `output_ddl` columns that `map_fn` computes from each chunk of `inputs`. Other columns stay in the JVM."""
    schema = arrow_schema(output_ddl)

    def process_partition(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        input_chunks = split_fn(map(pa.RecordBatch.from_struct_array, structs))
        return iter_with_memory_release(
            pa.RecordBatch.from_pydict(map_fn(chunk), schema).to_struct_array()
            for chunk in input_chunks
        )

    limit_arrow_batch_size(df.sparkSession)
    result_col = unique_column_name(df, "_result")
    input_struct = F.struct(*(column.alias(name) for name, column in inputs.items()))
    # Predicate pushdown would duplicate the UDF call in a later filter on its result; a generator (explode) blocks that.
    result_df = df.withColumn(
        result_col,
        F.explode(F.array(F.arrow_udf(process_partition, output_ddl)(input_struct))),
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, like a window function, without moving a whole group into one task.

    The totals are pre-aggregated. Grouping by a struct forces Spark to reshuffle them for the join, which matters
    because AQE splits a skewed key only when both join sides come directly from a shuffle. Keys must not be null.
    """
    totals = df.groupBy(F.struct(*keys).alias("_group")).agg(*aggregates)
    return df.join(totals.select("_group.*", *totals.columns[1:]), list(keys))


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in bytes, which jobs use to choose their partitioning."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def open_corpus_steps(
    docs: DataFrame, job_name: str
) -> AbstractContextManager[StepMaterializer]:
    """Open a multi-step job, capping the number of files per table based on core count and input size."""
    spark = docs.sparkSession
    max_files = max(
        2 * spark.sparkContext.defaultParallelism,
        estimate_size_bytes(docs) // _INPUT_BYTES_PER_FILE,
    )
    return job_steps(spark, job_name, max_files)
