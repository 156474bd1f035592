"""Executor-side helpers for ragged arrays, stored as flat values and zero-based row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.typing import DTypeLike


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each row, returning 0 for an empty row."""
    return np.diff(sizes_to_offsets(values)[offsets])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices totaling at most ``max_size``; an oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(list_array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array, treating null lists as empty."""
    sizes = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from bytes and offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binaries(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_varints(values: np.ndarray) -> pa.BinaryArray:
    """Encode non-negative integers as little-endian base-128 varints (unsigned LEB128)."""
    sizes = np.ones(len(values), np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >> shift > 0
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    remaining = values
    while len(remaining):
        has_more = remaining > 0x7F
        data[positions] = remaining & 0x7F | has_more << 7
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return to_binary_array(data, offsets)


def from_varints(
    strings: pa.Array, dtype: DTypeLike = np.int32
) -> tuple[np.ndarray, np.ndarray]:
    """Decode byte strings of concatenated varints into flat values and per-string offsets."""
    data, offsets = from_binaries(strings)
    varint_offsets = np.append(0, np.flatnonzero(data < 0x80) + 1)
    starts = varint_offsets[:-1]
    sizes = np.diff(varint_offsets)
    values = (data[starts] & 0x7F).astype(dtype)
    for byte_index in range(1, sizes.max(initial=0)):
        pending_indices = np.flatnonzero(sizes > byte_index)
        values[pending_indices] |= (
            data[starts[pending_indices] + byte_index] & 0x7F
        ).astype(dtype) << 7 * byte_index
    return values, np.searchsorted(varint_offsets, offsets)


def compress_array(values: np.ndarray) -> bytes:
    """Byte-shuffle a numeric or structured array and compress it with Zstandard."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(byte_planes.tobytes(), level=1)


def decompress_array(compressed: bytes, dtype: DTypeLike) -> np.ndarray:
    """Restore an array compressed by ``compress_array``."""
    data = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return data.reshape(np.dtype(dtype).itemsize, -1).T.flatten().view(dtype)
