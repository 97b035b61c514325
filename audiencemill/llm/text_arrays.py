"""NumPy views of Arrow text batches, used by the corpus operators within each task.

Batches are processed in slices of about 1 MB of text, so worker memory is bounded by the longest
single text regardless of Spark's batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    """Return a 256-entry boolean lookup table that is true for the given byte values."""
    return np.isin(np.arange(256), list(byte_values))


IS_SPACE = byte_lookup_table(b" \t\n\v\f\r")
LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class TextBuffer(NamedTuple):
    """Concatenated texts, each with a terminator. Text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, end: bytes = b"\n") -> TextBuffer:
        empty, terminator = (
            pa.scalar(value, pa.large_binary()) for value in (b"", end)
        )
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, terminator
        )
        bounds = np.frombuffer(terminated.buffers()[1], np.int64, len(terminated) + 1)
        return cls(np.frombuffer(terminated.buffers()[2], np.uint8, bounds[-1]), bounds)


class WordSpans(NamedTuple):
    """Byte range and 64-bit hash of each word. Text i contains words ``bounds[i]:bounds[i+1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, is_separator: np.ndarray = IS_SPACE) -> WordSpans:
        """Split texts into words on separator bytes, lowercasing ASCII letters before hashing."""
        edges = np.flatnonzero(np.diff(is_separator.take(texts.data), prepend=True))
        starts, ends = edges[::2], edges[1::2]
        hashes = _hash_ranges(LOWER_CASE.take(texts.data), starts, ends - starts)
        return cls(starts, ends, hashes, np.searchsorted(starts, texts.bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finaliser, which is bijective."""
    values = values.view(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the rows of each segment. Empty segments sum to 0."""
    is_nonempty = np.diff(bounds) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), dtype)
    sums[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], axis=0, dtype=dtype
    )
    return sums


def find_run_bounds(sorted_values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    change_points = np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1
    return (
        np.concatenate([[0], change_points, [len(sorted_values)]])
        if len(sorted_values)
        else np.zeros(1, int)
    )


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark transfers faster than an array."""
    offsets = pa.py_buffer((bounds * values.itemsize).astype(np.int64))
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpacked(runs: pa.ChunkedArray | list[bytes], dtype: type = np.int64) -> np.ndarray:
    """Unpack binary values produced by ``packed`` into one flat array."""
    return np.frombuffer(
        b"".join(runs if isinstance(runs, list) else runs.to_pylist()), dtype
    )


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of about ``slice_bytes`` bytes of text, never splitting a text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 64, dtype=np.int64)
    bounds = find_run_bounds(end_offsets // slice_bytes)
    return map(slice, bounds[:-1].tolist(), bounds[1:].tolist())


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches with a ``text`` column into slices of about ``slice_bytes`` bytes of text."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], slice_bytes)
    )


def apply_text_udf(
    func: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to slices of ``columns`` as an Arrow UDF. The first must be non-null text."""

    def apply_to_slices(*arrays: pa.Array) -> pa.Array:
        results = [
            func(*[array[rows] for array in arrays])
            for rows in iter_text_slices(arrays[0])
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return F.arrow_udf(apply_to_slices, result_type)(*columns)


def _hash_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash non-empty byte ranges in 8-byte blocks, mixing each block with its position."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (lengths + 7) >> 3
    offsets = concat_ranges(np.zeros_like(block_counts), block_counts) << 3
    remaining = np.repeat(lengths, block_counts) - offsets
    values = uint64_view[np.repeat(starts, block_counts) + offsets]
    values &= _LOW_BYTE_MASKS.take(np.minimum(remaining, 8))
    block_hashes = mix64(mix64(values) + remaining.view(np.uint64) * _GOLDEN_RATIO)
    return np.add.reduceat(block_hashes, sizes_to_bounds(block_counts)[:-1])
