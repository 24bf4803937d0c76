"""Shuffle billions of small fixed-width records, such as hashes, without creating a Spark row for each.

Each task partitions its records into numbered buckets and emits one binary value per bucket. Spark groups the values
by bucket, and each bucket is reduced with NumPy. Callers derive the bucket count from the input size, which bounds
the distinct keys per bucket. They also pre-aggregate each input chunk and read each bucket incrementally, so that a
hot key emitted by every chunk of the corpus cannot exhaust a task's memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourselake.llm.arrays import combine, sizes_to_offsets, find_runs
from bourselake.llm.frames import flat_map_chunks

PACKED_SCHEMA = "bucket bigint, kind string, records binary"

RECORDS_PER_BUCKET = 400_000
PORTION_BYTES = 32 << 20

# A bucket's records, keyed by kind, in one or more chunks.
RecordChunks = Iterator[dict[str, np.ndarray]]

_SINGLETON_POSTING_DTYPE = np.dtype([("tag", "<u4"), ("owner", "<i8")])
_SHARED_POSTING_DTYPE = np.dtype([("key", "<i8"), ("owner", "<i8")])


def choose_bucket_count(spark: SparkSession, n_records: float) -> int:
    """Return a bucket count that keeps all cores busy and each bucket within `RECORDS_PER_BUCKET`."""
    return max(
        8 * spark.sparkContext.defaultParallelism,
        int(n_records // RECORDS_PER_BUCKET) + 1,
    )


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes to buckets by their upper 32 bits, preserving sort order."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from one array per field."""
    result = np.empty(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        result[name] = values
    return result


def pack_records(kind: str, buckets: np.ndarray, items: np.ndarray) -> pa.RecordBatch:
    """Serialize records of one kind into `PACKED_SCHEMA` rows, one per bucket."""
    if np.any(buckets[1:] < buckets[:-1]):
        order = np.argsort(
            buckets.astype(np.min_scalar_type(buckets.max())), kind="stable"
        )
        buckets, items = buckets[order], items.take(order)
    starts, sizes = find_runs(buckets)
    offsets = (sizes_to_offsets(sizes) * items.itemsize).astype(np.int32)
    values = pa.Array.from_buffers(
        pa.binary(),
        len(starts),
        [None, *map(pa.py_buffer, (offsets, items.view("u1")))],
    )
    kinds = pa.array([kind] * len(starts), pa.string())
    return pa.record_batch(
        {"bucket": buckets[starts].astype(np.int64), "kind": kinds, "records": values}
    )


def unpack_records(
    packed: pa.Table, dtypes: Mapping[str, np.dtype]
) -> dict[str, np.ndarray]:
    """Deserialize `PACKED_SCHEMA` rows into one record array per kind."""
    return {
        kind: np.frombuffer(
            b"".join(
                packed["records"].filter(pc.equal(packed["kind"], kind)).to_pylist()
            ),
            dtype,
        )
        for kind, dtype in dtypes.items()
    }


def map_to_buckets(
    rows: DataFrame, map_fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]
) -> DataFrame:
    """Apply `map_fn` to each chunk of texts and return the `PACKED_SCHEMA` rows it yields."""
    return flat_map_chunks(rows, map_fn, PACKED_SCHEMA)


def _unpack_in_chunks(
    batches: Iterator[pa.RecordBatch], dtypes: Mapping[str, np.dtype]
) -> RecordChunks:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= PORTION_BYTES:
            yield unpack_records(pa.Table.from_batches(buffer), dtypes)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield unpack_records(pa.Table.from_batches(buffer), dtypes)


def reduce_buckets(
    packed: DataFrame,
    dtypes: Mapping[str, np.dtype],
    reduce_fn: Callable[[int, RecordChunks], Iterable[pa.RecordBatch]],
    columns: str,
) -> DataFrame:
    """Call `reduce_fn` with each bucket's ID and record chunks, and return the rows it yields."""

    def reduce_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from reduce_fn(key[0].as_py(), _unpack_in_chunks(batches, dtypes))

    return packed.groupBy("bucket").applyInArrow(reduce_group, columns)


def find_shared_postings(
    rows: DataFrame,
    postings_fn: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
    n_buckets: int,
    within_owner: bool,
) -> DataFrame:
    """Return the postings whose key occurs more than once, as `key` and `owner` rows that may contain duplicates.

    `postings_fn` returns a chunk's key hashes and their owners. A key repeated within a single owner counts only if
    `within_owner` is set. Keys are truncated to their bucket plus 32 bits, which causes a few false positives but no
    false negatives. To avoid skew, a key repeated within a chunk sends one posting to its own bucket and salts the rest.
    """

    def find_duplicates(
        keys: np.ndarray, owners: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        starts, sizes = find_runs(keys[order])
        unique_idx = order[starts]
        order = order[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        if within_owner:
            return unique_idx, order
        starts = sizes_to_offsets(sizes)[:-1]
        has_multiple_owners = np.minimum.reduceat(
            owners[order], starts
        ) != np.maximum.reduceat(owners[order], starts)
        return unique_idx, order[np.repeat(has_multiple_owners, sizes)]

    def partition_postings(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys, owners = postings_fn(chunk)
        buckets = assign_buckets(keys, n_buckets)
        tags = keys.astype(np.uint32)
        unique_idx, dup_idx = find_duplicates(keys, owners)
        yield pack_records(
            "sole",
            buckets[unique_idx],
            records(
                _SINGLETON_POSTING_DTYPE, tag=tags[unique_idx], owner=owners[unique_idx]
            ),
        )
        salted_buckets = assign_buckets(combine(keys[dup_idx], dup_idx), n_buckets)
        yield pack_records(
            "shared",
            salted_buckets,
            records(
                _SHARED_POSTING_DTYPE,
                key=buckets[dup_idx] << 32 | tags[dup_idx],
                owner=owners[dup_idx],
            ),
        )

    def reduce_postings(
        bucket: int, record_chunks: RecordChunks
    ) -> Iterator[pa.RecordBatch]:
        seen = np.empty(0, _SINGLETON_POSTING_DTYPE)
        for chunk in record_chunks:
            singletons = np.concatenate([seen, chunk["sole"]])
            shared = chunk["shared"]
            seen, duplicates = map(
                singletons.take, find_duplicates(singletons["tag"], singletons["owner"])
            )
            keys = np.concatenate(
                [bucket << 32 | duplicates["tag"].astype(np.int64), shared["key"]]
            )
            yield pa.record_batch(
                {
                    "key": keys,
                    "owner": np.concatenate([duplicates["owner"], shared["owner"]]),
                }
            )

    # A posting's bucket depends on its chunk, so a retried task must see its rows in the same order.
    packed = map_to_buckets(
        rows.sortWithinPartitions(F.xxhash64(*rows.columns)), partition_postings
    )
    return reduce_buckets(
        packed,
        {"sole": _SINGLETON_POSTING_DTYPE, "shared": _SHARED_POSTING_DTYPE},
        reduce_postings,
        "key bigint, owner bigint",
    )
