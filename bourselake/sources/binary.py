"""Parse files stored in a binary column into rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bourselake.operators.columns import to_ddl

# Flush an output batch once it reaches this many records or this much string and binary data.
_MAX_BATCH_RECORDS = 10_000
_MAX_BATCH_SIZE = 8 << 20


def _batch_records(
    records_by_file: Iterable[Iterable[dict]],
) -> Iterator[tuple[list[int], list[dict]]]:
    """Group records from consecutive files into size-limited batches, with each record's file index."""
    file_indexes, records, batch_size = [], [], 0
    for file_index, file_records in enumerate(records_by_file):
        for record in file_records:
            file_indexes.append(file_index)
            records.append(record)
            batch_size += sum(
                len(value)
                for value in record.values()
                if isinstance(value, str | bytes)
            )
            if len(records) >= _MAX_BATCH_RECORDS or batch_size >= _MAX_BATCH_SIZE:
                yield file_indexes, records
                file_indexes, records, batch_size = [], [], 0
    if records:
        yield file_indexes, records


def flat_map_files(
    files: DataFrame,
    input_columns: Sequence[str],
    reader: Callable[..., Iterable[dict]],
    output_columns: Mapping[str, str],
) -> DataFrame:
    """Call `reader` on each row's `input_columns` and return the records it yields with the row's other columns.

    Use this for formats that Spark cannot read natively. Records are dictionaries keyed by `output_columns`;
    missing keys become null.
    """
    passthrough_schema = files.drop(*input_columns).schema
    record_schema = StructType.fromDDL(to_ddl(output_columns))
    arrow_schema = to_arrow_schema(record_schema)

    def flat_map_batches(batches):
        for batch in batches:
            input_rows = zip(*(batch[name] for name in input_columns))
            passthrough_batch = batch.drop_columns(list(input_columns))
            for file_indexes, records in _batch_records(
                reader(*(value.as_py() for value in row)) for row in input_rows
            ):
                parsed_batch = pa.RecordBatch.from_pylist(records, arrow_schema)
                yield pa.RecordBatch.from_arrays(
                    passthrough_batch.take(file_indexes).columns + parsed_batch.columns,
                    passthrough_batch.schema.names + parsed_batch.schema.names,
                )

    return files.mapInArrow(
        flat_map_batches, StructType([*passthrough_schema, *record_schema])
    )
