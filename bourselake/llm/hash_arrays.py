"""Lookup tables from 64-bit hashes to rows of counts, stored as sorted arrays that tasks memory-map.

A table is sharded by the top bits of its keys, with one Arrow file per shard. A shard stores the next 32 bits of each
key in sorted order, extra fingerprint bits to confirm a match, and the key's row of counts, which is dictionary-encoded
because few distinct rows occur. This takes seven or eight bytes per key, including its counts.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa

from bourselake.llm.arrays import to_list_array, combine, find_runs
from bourselake.llm.shared_files import resolve_filesystem


@dataclass(frozen=True)
class Shard:
    """A table shard. Key `i` is stored as `heads[i]` and `tails[i]`, with counts `rows[codes[i]]`. Row 0 is all zeros."""

    heads: np.ndarray
    tails: np.ndarray
    codes: np.ndarray
    rows: np.ndarray

    def find(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """Look up each key's dictionary code by binary search, returning 0 for missing keys."""
        codes = np.zeros(len(heads), np.int64)
        positions = np.searchsorted(self.heads, heads)
        pending = np.arange(len(heads) if len(self.heads) else 0)
        while len(pending):
            head_matches = (positions < len(self.heads)) & (
                self.heads.take(positions, mode="clip") == heads
            )
            key_matches = head_matches & (
                self.tails.take(positions, mode="clip") == tails
            )
            codes[pending] = self.codes.take(positions, mode="clip") * key_matches
            collided = np.flatnonzero(head_matches ^ key_matches)
            pending = pending[collided]
            positions = positions[collided] + 1
            heads = heads[collided]
            tails = tails[collided]
        return codes


@dataclass(frozen=True)
class ShardedCountTable:
    """A table of `2 ** shard_bits` shards in a shared folder, with `width` counts per key."""

    folder: str
    shard_bits: int
    tail_bits: int
    width: int
    _mapped: dict[int, Shard] = field(default_factory=dict, repr=False, compare=False)

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard ID of each key."""
        return (keys >> (64 - self.shard_bits)).view(np.int64)

    def _split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (keys >> (32 - self.shard_bits)).astype(np.uint32), keys.astype(
            f"uint{self.tail_bits}"
        )

    def write(self, shard_id: int, keys: np.ndarray, counts: np.ndarray) -> None:
        """Write a shard's sorted keys and counts. Idempotent: a retry replaces the whole file with identical bytes."""
        row_hashes = counts[:, 0]
        for column in counts.T[1:]:
            row_hashes = combine(row_hashes, column)
        codes, uniques = pd.factorize(row_hashes)
        rows = np.zeros((len(uniques) + 1, self.width), np.int64)
        rows[1:] = counts[
            np.searchsorted(np.maximum.accumulate(codes), np.arange(len(uniques)))
        ]
        arrays = (
            *self._split(keys),
            (codes + 1).astype(np.min_scalar_type(len(uniques))),
            rows.ravel(),
        )
        batch = pa.record_batch(
            [to_list_array(array, [len(array)]) for array in arrays],
            list(Shard.__annotations__),
        )
        fs, folder = resolve_filesystem(self.folder)
        fs.create_dir(folder)
        temp_path = f"{folder}/_{uuid4().hex}"
        with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        fs.move(temp_path, f"{folder}/{shard_id}.arrow")

    def read(self, shard_id: int) -> Shard:
        """Memory-map a shard, or fetch it if the folder is not mounted."""
        fs, folder = resolve_filesystem(self.folder)
        with fs.open_input_file(f"{folder}/{shard_id}.arrow") as source:
            batch = pa.ipc.open_file(source.read_buffer()).get_batch(0)
        heads, tails, codes, rows = (
            column.values.to_numpy() for column in batch.columns
        )
        return Shard(heads, tails, codes, rows.reshape(-1, self.width))

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the counts for sorted `keys`, with zeros for missing keys."""
        counts = np.empty((len(keys), self.width), np.int64)
        shard_ids = self.shard_of(keys)
        heads, tails = self._split(keys)
        for start, size in zip(*find_runs(shard_ids)):
            shard_id = int(shard_ids[start])
            key_slice = slice(start, start + size)
            shard = self._mapped[shard_id] = self._mapped.get(shard_id) or self.read(
                shard_id
            )
            counts[key_slice] = shard.rows.take(
                shard.find(heads[key_slice], tails[key_slice]), axis=0
            )
        return counts
