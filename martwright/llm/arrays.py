"""Executor-side helpers for ragged integer arrays and their varint encoding in binary columns.

A ragged array is a flat vector of values plus the length of each row. Shuffling encoded rows
costs two or three bytes per value, compared with more than twenty for one Spark row per value.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowArray = pa.Array | pa.ChunkedArray


def numbers(column: ArrowArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ``[start, start + length)`` ranges."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - lengths_to_offsets(lengths)[:-1], lengths
    )


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return values[starts], np.diff(starts, append=len(values))


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the integer values for each key."""
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(unique_keys), np.int64)
    np.add.at(sums, key_indices, values)
    return unique_keys, sums


def flatten(lists: ArrowArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row lengths of a list column, which must not contain nulls."""
    return numbers(pc.list_flatten(lists)), numbers(pc.list_value_length(lists)).astype(
        np.int64
    )


def pack(values: np.ndarray, lengths: Sequence[int] | None = None) -> pa.Array:
    """Encode non-negative integers as base-128 varints, with one binary value per row.

    If ``lengths`` is omitted, all values form a single row.
    """
    row_offsets = lengths_to_offsets([len(values)] if lengths is None else lengths)
    byte_counts = np.ones(len(values), np.int8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_counts += values >= 1 << shift
    byte_offsets = lengths_to_offsets(byte_counts)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        data[positions] = values & 127
        remaining = np.flatnonzero(values > 127)
        positions = positions[remaining] + 1
        values = values[remaining] >> 7
        data[positions - 1] |= 128
    buffers = [
        None,
        pa.py_buffer(byte_offsets[row_offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(row_offsets) - 1, buffers)


def unpack(packed: ArrowArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack`` into values and row lengths."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    ends = np.flatnonzero(data < 128)
    values = data[ends].astype(np.int64)
    byte_counts = np.diff(ends, prepend=-1)
    for offset in range(1, byte_counts.max(initial=0)):
        remaining = np.flatnonzero(byte_counts > offset)
        values[remaining] = (
            values[remaining] << 7 | data[ends[remaining] - offset] & 127
        )
    return values, np.diff(
        np.searchsorted(ends, lengths_to_offsets(numbers(pc.binary_length(packed))))
    )


def unpack_values(packed: ArrowArray) -> np.ndarray:
    return unpack(packed)[0]


def pack_sorted(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.Array:
    """Delta-encode each row, then ``pack`` it. Rows must be non-empty and sorted ascending."""
    deltas = np.diff(values, prepend=0)
    if lengths is not None:
        starts = lengths_to_offsets(lengths)[:-1]
        deltas[starts] = values[starts]
    return pack(deltas, lengths)


def unpack_sorted(packed: ArrowArray) -> tuple[np.ndarray, np.ndarray]:
    deltas, lengths = unpack(packed)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:]
        - np.repeat(prefix_sums[lengths_to_offsets(lengths)[:-1]], lengths),
        lengths,
    )
