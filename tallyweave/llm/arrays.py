"""Helpers for tasks that work on Arrow batches with numpy."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Tasks process about this much text at a time, which bounds the size of their temporary arrays.
SLICE_BYTES = 1 << 20

# Operations that allocate several values per input byte process longer texts in chunks of this size.
PORTION_BYTES = SLICE_BYTES + SLICE_BYTES // 16

_COMBINE_BUFFER_BYTES = 16 << 20
_OUTPUT_ROWS = 1 << 16


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous segments with the given `sizes`, followed by the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element in contiguous segments with the given `sizes`."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous one in any of `columns`."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of rows that are equal in all `columns`."""
    boundaries = np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))
    return boundaries[:-1], boundaries[1:] - 1


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct `values` in ascending order, and their counts."""
    values = np.sort(values)
    first, last = find_run_bounds(values)
    return values[first], last - first + 1


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null `texts`, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, byte_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(byte_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of `values`."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Convert the named columns, which must not contain nulls, to numpy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into slices with about `max_bytes` of `column` each. An oversized value is never split."""
    for batch in batches:
        if batch.num_rows:
            _, offsets = flatten_bytes(batch[column])
            for first, last in zip(*find_run_bounds(offsets[:-1] // max_bytes)):
                yield batch.slice(first, last - first + 1)


def groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per group of rows with equal numeric `keys`. `batches` must be sorted by those keys."""
    pending: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        columns = columns_to_numpy(batch, *keys)
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(*columns)), batch.num_rows]
        ):
            key = [column[start] for column in columns]
            if pending and key != current_key:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, end - start))
            current_key = key
    if pending:
        yield pa.concat_batches(pending)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive `batches` until they reach `min_bytes`."""
    pending: list[pa.RecordBatch] = []
    pending_bytes = 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= min_bytes:
            yield pa.concat_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def combine_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate by `key`, summing the other columns over as many batches as fit in a bounded buffer."""
    for batch in coalesce_batches(batches, _COMBINE_BUFFER_BYTES):
        value_columns = [name for name in batch.column_names if name != key]
        sums = (
            pa.table(batch)
            .group_by(key, use_threads=False)
            .aggregate([(name, "sum") for name in value_columns])
        )
        yield from sums.rename_columns([key, *value_columns]).to_batches(_OUTPUT_ROWS)
