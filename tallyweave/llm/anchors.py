"""Winnowing fingerprints: identical text windows always share a key (Schleimer, Wilkerson and Aiken, 2003)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyweave.llm.arrays import (
    PORTION_BYTES,
    splitmix64,
    find_run_bounds,
    concat_ranges,
)

# Window ranges are merged only if they start in the same aligned block of this many bytes of their text.
MAX_RANGE = 4096

_WORD_BYTES = 8


class KeyedRanges(NamedTuple):
    """Window ranges: all windows starting from `first[i]` to `last[i]` in text `owners[i]` have key `keys[i]`.

    `anchors[i]` is the number of distinct anchor positions in the range, which exceeds one only in periodic text.
    """

    owners: np.ndarray
    first: np.ndarray
    last: np.ndarray
    keys: np.ndarray
    anchors: np.ndarray


def compute_keyed_ranges(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_span: int
) -> Iterator[KeyedRanges]:
    """Fingerprint every sliding window of `window` bytes in the texts in `data`, using only that window's bytes.

    A window's anchor is the position with the minimum k-gram hash among its first `anchor_span` positions.
    Its key is the hash of the `window - anchor_span + 1` bytes starting there. Adjacent windows usually share
    an anchor, so a larger span produces fewer ranges and a smaller one produces more selective keys.
    """
    for start in range(0, len(data), PORTION_BYTES):
        chunk = data[start : start + PORTION_BYTES + window - 1]
        yield _compute_chunk_ranges(chunk, offsets - start, window, anchor_span)


def _compute_chunk_ranges(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_span: int
) -> KeyedRanges:
    """Compute the ranges of the windows fully contained in `data`. `offsets` may point outside it."""
    key_bytes = window - anchor_span + 1
    kgram_bytes = min(_WORD_BYTES, key_bytes)
    padded = np.concatenate([data, np.zeros(_WORD_BYTES, np.uint8)])
    kgrams = np.ndarray(len(data), "<u8", padded, strides=(1,)) << 8 * (
        _WORD_BYTES - kgram_bytes
    )
    min_hashes = _sliding_minimum(
        splitmix64(kgrams) << 32 | np.arange(len(data), dtype=np.uint64), anchor_span
    )

    clipped_offsets = offsets.clip(0, len(data))
    starts = concat_ranges(
        clipped_offsets[:-1], np.maximum(np.diff(clipped_offsets) - window + 1, 0)
    )
    first, last = find_run_bounds(min_hashes[starts])
    first, last = starts[first], starts[last]
    anchors = min_hashes[first].astype(np.uint32).astype(np.int64)
    keys = np.zeros(len(anchors), np.uint64)
    for key_offset in [
        *range(0, key_bytes - kgram_bytes, kgram_bytes),
        key_bytes - kgram_bytes,
    ]:
        keys = splitmix64(keys + kgrams[anchors + key_offset] + 1)

    text_idx = np.searchsorted(offsets, first, side="right") - 1
    first = first - offsets[text_idx]
    last = last - offsets[text_idx]
    run_first, run_last = find_run_bounds(keys, text_idx, first // MAX_RANGE)
    keys = keys[run_first].view(np.int64)
    return KeyedRanges(
        text_idx[run_first],
        first[run_first],
        last[run_last],
        keys,
        run_last - run_first + 1,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
