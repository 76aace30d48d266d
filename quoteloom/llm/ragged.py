"""NumPy helpers for ragged arrays, stored as a flat array of values plus segment lengths."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment id of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    indexes = np.repeat(starts - offsets[:-1], lengths)
    indexes += np.arange(offsets[-1])
    return indexes


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Reduce each segment with ``operation``. Booleans count as integers; empty segments give 0."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    reduced = np.zeros(len(lengths), dtype)
    is_nonempty = lengths > 0
    reduced[is_nonempty] = operation.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], dtype=dtype
    )
    return reduced


def find_equal_key_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive elements with equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def group_order_by_segment(order: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Group global sort indexes by segment, preserving their order within each segment."""
    segment_ids = np.arange(len(lengths), dtype=np.min_scalar_type(len(lengths)))
    return order[np.argsort(np.repeat(segment_ids, lengths)[order], kind="stable")]


def sort_segments(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sort the values within each segment."""
    return values[group_order_by_segment(np.argsort(values), lengths)]


def deduplicate_segments(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment; return the values and the new segment lengths."""
    values = sort_segments(values, lengths)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    is_first[lengths_to_offsets(lengths)[:-1][lengths > 0]] = True
    unique_idx = np.flatnonzero(is_first)
    return values[unique_idx], np.diff(
        np.searchsorted(unique_idx, lengths_to_offsets(lengths))
    )


def slice_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_weight``. An oversized item gets its own slice."""
    offsets = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def batch_by_weight(
    items: Iterable, min_weight: int, weight_fn: Callable[..., int] = len
) -> Iterator[list]:
    """Group items into batches of at least ``min_weight``. The last batch may be smaller."""
    batch, batch_weight = [], 0
    for item in items:
        batch.append(item)
        batch_weight += weight_fn(item)
        if batch_weight >= min_weight:
            yield batch
            batch, batch_weight = [], 0
    if batch_weight:
        yield batch


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def fingerprint_sets(hashes: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Compute an order-independent 16-byte fingerprint for each set of hashes."""
    halves = np.column_stack(
        [reduce_segments(np.add, half, sizes) for half in (hashes, mix64(hashes))]
    )
    return to_binaries(halves.ravel(), np.full(len(sizes), 2))


def to_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Convert segments to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and lengths of an Arrow list array, treating null lists as empty."""
    lengths = column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), lengths


def to_binaries(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Return the raw bytes of each segment as an Arrow binary array."""
    offsets = pa.array(lengths_to_offsets(lengths) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binaries(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and lengths of an Arrow string or binary array, treating nulls as empty."""
    column = column.cast(pa.binary()).fill_null(b"")
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(column) + 1, 4 * column.offset)
    lengths = np.diff(offsets).astype(np.int64)
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], lengths
