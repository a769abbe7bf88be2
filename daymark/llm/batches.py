"""Executor-side helpers for resizing Arrow batches and working with ragged NumPy arrays.

A ragged array is a flat ``values`` array plus ``offsets``: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path string to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(path, safe="/:@"))


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield evenly sized slices of consecutive items. A slice may exceed ``limit`` by less than one item."""
    if not len(sizes):
        return
    ends = np.cumsum(sizes, dtype=np.int64)
    num_chunks = max(1, -(-int(ends[-1]) // limit))
    split_points = np.searchsorted(
        ends, ends[-1] / num_chunks * np.arange(1, num_chunks), side="right"
    )
    for start, stop in pairwise(np.unique(np.r_[0, split_points, len(sizes)]).tolist()):
        yield slice(start, stop)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int, row_cost: int = 0
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``column``, adding ``row_cost`` bytes of overhead per row."""
    for batch in batches:
        for chunk in chunk_slices(byte_lengths(batch[column]) + row_cost, target_bytes):
            yield batch[chunk]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans batches. Group sizes must be bounded."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = run_starts(keys)[-1]
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).to_numpy().astype(np.int64)


def to_ragged_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array with no nulls to a ragged byte array without copying the data."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array with one value per item."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent item index for each element of a ragged array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(np.r_[len(values) > 0, values[1:] != values[:-1]])


def count_unique(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts. Sorts ``keys`` in place."""
    keys.sort()
    starts = run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys))


def isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values present in ``sorted_keys``, which must be sorted."""
    return np.searchsorted(sorted_keys, values) < np.searchsorted(
        sorted_keys, values, side="right"
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
