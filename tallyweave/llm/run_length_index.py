"""A run-length Burrows-Wheeler transform (BWT) index over a block of strings (Gagie, Navarro and Prezza, 2018),
with streaming matching statistics (Boucher et al., 2021). Index size is proportional to the number of runs,
which stays small for repetitive input."""

import numpy as np

from tallyweave.llm.arrays import sizes_to_offsets, run_starts, find_run_bounds

# Suffixes are compared three symbols at a time, packed into one integer.
_PACKED_SYMBOLS = 3
_SYMBOL_BITS = 21

MAX_STRINGS = (1 << _SYMBOL_BITS) - 256


class RunLengthIndex:
    """Index over the strings `data[offsets[i]:offsets[i + 1]]`, each followed by a unique terminator.

    The suffix array is only needed during construction. For each BWT run, the index stores its first
    and last row, the LF mapping of the first row, and the longest common prefix (LCP) lengths between
    the suffixes sampled at its two ends and those of the neighbouring runs of the same symbol.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        num_strings = len(offsets) - 1
        if not 0 < num_strings <= MAX_STRINGS:
            raise ValueError(f"an index takes from 1 to {MAX_STRINGS} strings")
        self._offsets = offsets
        # Terminators sort before all bytes and in string order, so row i corresponds to the end of string i.
        symbols = np.insert(
            data.astype(np.int32) + num_strings, offsets[1:], np.arange(num_strings)
        )
        packed = _pack_symbols(symbols)
        suffixes = _suffix_array(packed)
        bwt = symbols[suffixes - 1]

        self._first_rows, self._last_rows = find_run_bounds(bwt)
        run_order = np.argsort(bwt[self._first_rows], kind="stable")
        self._targets = np.empty_like(run_order)
        self._targets[run_order] = sizes_to_offsets(
            (self._last_rows - self._first_rows + 1)[run_order]
        )[:-1]

        first_samples, last_samples = (
            suffixes[rows[run_order]] - 1
            for rows in (self._first_rows, self._last_rows)
        )
        boundary_lcps = _common_prefix_lengths(
            packed, last_samples[:-1], first_samples[1:]
        )
        self._match_above, self._match_below = np.zeros((2, len(run_order)), np.int64)
        self._match_above[run_order[1:]] = self._match_below[run_order[:-1]] = (
            boundary_lcps
        )

    @property
    def num_runs(self) -> int:
        """The number of runs in the BWT."""
        return len(self._first_rows)

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte position, the length of the longest prefix its suffix shares with any other suffix.

        The result has two rows: matches with lexicographically smaller suffixes, and matches with larger ones.

        All strings are traversed backwards together using the LF mapping. Within a run, neighbouring rows
        are preceded by the same symbol, so both match lengths increase by one. At a run boundary, the match
        length resets to the sampled value.
        """
        sizes = np.diff(self._offsets)
        rows = np.argsort(-sizes, kind="stable")
        ends = self._offsets[1:][rows]
        lcp_above = lcp_below = np.zeros(len(rows), np.int64)
        statistics = np.empty((2, self._offsets[-1]), np.int32)
        for step, num_active in enumerate(
            np.searchsorted(-sizes[rows], -np.arange(sizes.max())), 1
        ):
            rows = rows[:num_active]
            run = self._last_rows.searchsorted(rows)
            offset_in_run = rows - self._first_rows[run]
            lcp_above = np.where(
                offset_in_run > 0, lcp_above[:num_active] + 1, self._match_above[run]
            )
            lcp_below = np.where(
                rows < self._last_rows[run],
                lcp_below[:num_active] + 1,
                self._match_below[run],
            )
            statistics[:, ends[:num_active] - step] = lcp_above, lcp_below
            rows = self._targets[run] + offset_in_run
        return statistics


def _pack_symbols(symbols: np.ndarray) -> np.ndarray:
    packed = np.zeros(len(symbols), np.int64)
    for offset in range(_PACKED_SYMBOLS):
        packed <<= _SYMBOL_BITS
        packed[: len(symbols[offset:])] |= symbols[offset:]
    return packed


def _suffix_array(packed: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(packed)
    suffixes, ranks = np.empty((2, size), np.int32)
    rows = tied = np.arange(size, dtype=np.int32)
    keys, depth = packed, _PACKED_SYMBOLS
    while len(tied):
        sort_order = np.argsort(keys, kind="stable")
        tied = tied[sort_order]
        is_first = run_starts(keys[sort_order])
        suffixes[rows] = tied
        ranks[tied] = group_ranks = np.maximum.accumulate(rows * is_first)
        is_tied = ~(is_first & np.append(is_first[1:], True))
        rows, tied = rows[is_tied], tied[is_tied]
        keys = group_ranks[is_tied].astype(np.int64) << 32 | ranks[tied + depth]
        depth *= 2
    return suffixes


def _common_prefix_lengths(
    packed: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each pair of suffixes at `left` and `right`. Terminators never match."""
    lengths = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    depth = 0
    while len(pending):
        is_equal = packed[left[pending] + depth] == packed[right[pending] + depth]
        pending = pending[is_equal]
        depth = depth + _PACKED_SYMBOLS
        lengths[pending] = depth
    diff_bits = packed[left + lengths] ^ packed[right + lengths]
    return lengths + sum(
        diff_bits >> shift * _SYMBOL_BITS == 0 for shift in range(1, _PACKED_SYMBOLS)
    )
