"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 increment and multipliers, all odd.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def byte_view(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's concatenated bytes and offsets, treating null as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sliding_uint64(data: np.ndarray, extra: int = 0) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset, plus ``extra`` zero-padded positions."""
    padded = np.concatenate([data, np.zeros(extra + 8, np.uint8)])
    return np.ndarray(len(data) + extra, "<u8", padded, strides=(1,))


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build a list-of-structs array by splitting flat field arrays at ``offsets``."""
    return pa.ListArray.from_arrays(offsets, pa.record_batch(fields).to_struct_array())


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``column`` each, keeping oversized rows whole."""
    for batch in batches:
        for start, end in pairwise(
            find_run_offsets(_byte_offsets(batch[column])[:-1] // target_bytes)
        ):
            yield batch[start:end]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables of about ``target_bytes`` of ``column``, keeping key groups whole.

    The input must be sorted by ``key``. Unlike ``applyInArrow``, this lets one vectorized call
    process many small groups.
    """
    pending, pending_bytes, last_key = [], 0, None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        offsets = _byte_offsets(batch[column])
        boundaries = find_run_offsets(keys)[int(keys[0] == last_key) : -1]
        start = 0
        for boundary in boundaries.tolist():
            if pending_bytes + offsets[boundary] - offsets[start] >= target_bytes:
                yield pa.Table.from_batches([*pending, batch[start:boundary]])
                pending, pending_bytes, start = [], 0, boundary
        pending.append(batch[start:])
        pending_bytes = pending_bytes + offsets[-1] - offsets[start]
        last_key = keys[-1]
    if pending:
        yield pa.Table.from_batches(pending)


def _byte_offsets(values: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
