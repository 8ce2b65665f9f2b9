"""Word shingling and parity sketches for a batch of texts within a task.

A sketch is an array of 64-bit blocks. Each shingle is hashed to one block and flips one bit in it, so
shingles shared by two sets cancel out, and the Hamming distance between two sketches is at most the size of
the sets' symmetric difference. Similar sets therefore differ in a bounded number of blocks and, by the
pigeonhole principle, match in all the others. A block's key is the XOR of its shingles' full hashes. This
acts as the same parity over 2 ** 64 bits instead of 64, which avoids collisions between unrelated blocks.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyweave.llm.arrays import (
    splitmix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    run_starts,
    concat_ranges,
)
from tallyweave.llm.words import StringHashes, split_words

_MIN_BAND = 8
_MAX_SET_SIZE = 1 << 31
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


class Sketches(NamedTuple):
    """Columnar sketches: sketch `i` covers text `owners[i]` in band `bands[i]`, at blocks `offsets[i]:offsets[i + 1]`.

    The text has `sizes[i]` shingles and differs from any similar text in that size band by at most `slack[i]`.
    `bits`, `keys` and `loads` hold each block's parity bits, key and shingle count.
    """

    owners: np.ndarray
    bands: np.ndarray
    sizes: np.ndarray
    slack: np.ndarray
    offsets: np.ndarray
    bits: np.ndarray
    keys: np.ndarray
    loads: np.ndarray

    def fullest_keys(self, overlap: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return prefix filter keys and their count per sketch. Similar texts share at least `overlap` keys.

        Blocks are sorted by descending load and then by position, so equal blocks are ordered consistently
        across sketches. This excludes the nearly empty blocks, which unrelated texts have in common.
        """
        sort_keys = sizes_to_segment_ids(np.diff(self.offsets)) << 8 | 255 - np.minimum(
            self.loads, 255
        )
        counts = self.slack + overlap
        return (
            self.keys[
                np.argsort(sort_keys, kind="stable")[
                    concat_ranges(self.offsets[:-1], counts)
                ]
            ].view(np.int64),
            counts,
        )


@dataclass(frozen=True)
class Similarity:
    """Texts are similar if the Jaccard index of their sets of `shingle_words`-word shingles is at least `threshold`.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than `shingle_words` words
    forms a single shingle. A text without words has no shingles and never matches. The threshold is stored
    as a fraction so that pairs exactly at the threshold count as similar.
    """

    shingle_words: int = 5
    threshold: Fraction | float = 0.8

    def __post_init__(self):
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator()
        )
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be in (0, 1]"
            )

    def max_difference(self, size_sum):
        """Return the maximum symmetric difference size for two similar sets whose sizes add up to `size_sum`."""
        ratio = self.difference_ratio
        return size_sum * ratio.numerator // ratio.denominator

    @property
    def difference_ratio(self) -> Fraction:
        """The maximum symmetric difference of two similar sets, as a fraction of the sum of their sizes."""
        return (1 - self.threshold) / (1 + self.threshold)

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set of `text`."""
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def holds(self, left: set, right: set) -> bool:
        """Return whether two exact shingle sets meet the Jaccard threshold."""
        num_shared = len(left & right)
        return num_shared > 0 and num_shared >= self.threshold * (
            len(left) + len(right) - num_shared
        )

    def hashed_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 64-bit hashes of each text's distinct shingles, and the size of each set."""
        words = split_words(texts)
        padding = self.shingle_words - 1
        num_words = np.bincount(words.owners, minlength=len(texts))
        padded_offsets = sizes_to_offsets(num_words + padding)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], num_words)] = StringHashes(
            words.vocabulary
        ).whole()[words.codes]

        counts = np.maximum(num_words - padding, num_words > 0)
        starts = concat_ranges(padded_offsets[:-1], counts)
        hashes = padded[starts]
        for offset in range(1, self.shingle_words):
            hashes = (hashes ^ hashes >> 29) * _ODD_MULTIPLIER + padded[starts + offset]
        hashes = splitmix64(hashes)
        text_indices = sizes_to_segment_ids(counts)
        for text_hashes in np.split(hashes, sizes_to_offsets(counts)[1:-1]):
            text_hashes.sort()
        is_first = run_starts(hashes, text_indices)
        return hashes[is_first], np.bincount(
            text_indices[is_first], minlength=len(texts)
        )

    def sketch(self, texts: pa.Array) -> Sketches:
        """Sketch each text that has words in its own size band, and in the next if that could contain a match."""
        hashes, sizes = self.hashed_shingles(texts)
        upper_bounds = self._band_tops()
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        base_bands = np.searchsorted(upper_bounds, sizes)
        bands_per_text = (sizes > 0) * (
            1 + np.searchsorted(upper_bounds, max_match_sizes) - base_bands
        )
        text_indices = sizes_to_segment_ids(bands_per_text)
        bands = concat_ranges(base_bands, bands_per_text)
        max_diffs = self.max_difference(
            sizes[text_indices]
            + np.minimum(upper_bounds[bands], max_match_sizes[text_indices])
        )

        num_blocks = (
            self.max_difference(2 * upper_bounds) + 2 * self.sieve_overlaps()
        )[bands]
        offsets = sizes_to_offsets(num_blocks)
        hashes = hashes[
            concat_ranges(sizes_to_offsets(sizes)[text_indices], sizes[text_indices])
        ]
        sizes = sizes[text_indices]
        blocks = np.repeat(offsets[:-1], sizes) + (
            (hashes >> 34).astype(np.int64) * np.repeat(num_blocks, sizes) >> 30
        )
        bits = np.zeros(offsets[-1], np.uint64)
        keys = splitmix64(concat_ranges(bands << 40, num_blocks))
        np.bitwise_xor.at(bits, blocks, 1 << (hashes & 63))
        np.bitwise_xor.at(keys, blocks, hashes)
        return Sketches(
            text_indices,
            bands,
            sizes,
            max_diffs,
            offsets,
            bits,
            keys,
            np.bincount(blocks, minlength=offsets[-1]),
        )

    def sieve_overlaps(self) -> np.ndarray:
        """Return per-band key overlaps that `Sketches.fullest_keys` guarantees and boilerplate rarely reaches."""
        return self.max_difference(2 * self._band_tops()) // 8 + 1

    def _band_tops(self) -> np.ndarray:
        """Return the maximum set size of each band."""
        growth_factor = max(1.25, float(self.threshold) ** -2)
        upper_bounds = [_MIN_BAND]
        while upper_bounds[-1] * self.threshold < _MAX_SET_SIZE:
            upper_bounds.append(math.ceil(upper_bounds[-1] * growth_factor))
        return np.array(upper_bounds)
