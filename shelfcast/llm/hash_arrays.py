"""Read-only lookup tables from 64-bit hashes to rows of counts, as memory-mapped sorted arrays.

A table is a folder of shards, partitioned by ``key % shards`` and sorted by key within each shard.
Key prefixes are stored once, in a directory of small pages. Each entry stores only the next 32
bits as its suffix, giving a false positive rate of about 1 in 300 million lookups. Rows of counts
are highly repetitive, so they are dictionary-encoded.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfcast.llm.arrays import GOLDEN_GAMMA, runs, mix64
from shelfcast.llm.storage import create, memory_map

_PAGE_ENTRIES = 16


class Shard(NamedTuple):
    """A shard's page offsets, per-key suffixes and row numbers, and distinct rows of counts."""

    directory: np.ndarray
    rests: np.ndarray
    row_numbers: np.ndarray
    columns: list[np.ndarray]

    def search(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Binary-search each key's page; return the indices and row numbers of matched keys."""
        page, suffix = _split_keys(keys, len(self.directory) - 1, self.rests.dtype)
        pos = self.directory[page].astype(np.int64)
        end = self.directory[page + 1]
        for bit in reversed(range(int((end - pos).max(initial=1) - 1).bit_length())):
            probe = pos + (1 << bit)
            pos += (
                (probe < end) & (self.rests.take(probe, mode="clip") <= suffix)
            ) << bit
        matches = np.flatnonzero(pos < end)
        matches = matches[self.rests[pos[matches]] == suffix[matches]]
        return matches, self.row_numbers[pos[matches]]


class HashTable:
    """A sharded lookup table whose memory-mapped pages are shared by all workers on a machine."""

    def __init__(self, folder: str, shards: int) -> None:
        self._shards = [open_shard(folder, shard_id) for shard_id in range(shards)]

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return the counts as an array of shape (column, key), with zeros for missing keys."""
        counts = np.zeros((len(self._shards[0].columns), len(keys)), np.int64)
        shard_ids = assign_shards(keys, len(self._shards))
        sort_order = np.argsort(shard_ids, kind="stable")
        for group in runs(shard_ids[sort_order]):
            key_indices = sort_order[group]
            shard = self._shards[shard_ids[key_indices[0]]]
            matches, row_numbers = shard.search(keys[key_indices])
            matched_indices = key_indices[matches]
            for output_column, column in zip(counts, shard.columns):
                output_column[matched_indices] = column[row_numbers]
        return counts


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each row of the given integer columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64) + GOLDEN_GAMMA)
    return hashes


def assign_shards(keys: np.ndarray, shards: int, span: int = 1) -> np.ndarray:
    """Return each key's shard id, or its group id when each group covers ``span`` shards."""
    return downcast_counts(keys % np.uint64(shards) // np.uint64(span))


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)), copy=False)


def write_shard(
    folder: str,
    shard_id: int,
    keys: np.ndarray,
    columns: Sequence[np.ndarray],
    whole_keys: bool = False,
) -> None:
    """Write unique, ascending ``keys`` and their counts; ``whole_keys`` disables key truncation."""
    n_pages = 2 << (len(keys) // (2 * _PAGE_ENTRIES)).bit_length()
    pages, suffixes = _split_keys(
        keys, n_pages, np.dtype(np.uint64 if whole_keys else np.uint32)
    )
    encoded = pa.array(hash_rows(columns)).dictionary_encode()
    row_numbers = encoded.indices.to_numpy()
    unique_indices = np.zeros(len(encoded.dictionary), np.int64)
    unique_indices[row_numbers] = np.arange(len(keys))
    arrays = [
        downcast_counts(np.searchsorted(pages, np.arange(n_pages + 1))),
        suffixes,
        downcast_counts(row_numbers),
    ]
    arrays += [downcast_counts(column[unique_indices]) for column in columns]
    list_arrays = [
        pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    batch = pa.record_batch(
        list_arrays, names=[str(i) for i in range(len(list_arrays))]
    )
    with create(f"{folder}/{shard_id}.arrow") as stream:
        with pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write(batch)


def open_shard(folder: str, shard_id: int) -> Shard:
    """Memory-map a shard. Its data is read lazily on lookup."""
    with memory_map(f"{folder}/{shard_id}.arrow") as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    directory, suffixes, row_numbers, *columns = (
        col.values.to_numpy() for col in batch.columns
    )
    return Shard(directory, suffixes, row_numbers, columns)


def _split_keys(
    keys: np.ndarray, n_pages: int, suffix_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    page_bits = n_pages.bit_length() - 1
    suffixes = keys << np.uint64(page_bits) >> np.uint64(64 - 8 * suffix_dtype.itemsize)
    return (keys >> np.uint64(64 - page_bits)).astype(np.int64), suffixes.astype(
        suffix_dtype
    )
