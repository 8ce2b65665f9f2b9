"""Vectorized word tokenization and string hashing for batches of text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweave.llm.arrays import flatten_bytes, splitmix64, concat_ranges


class Words(NamedTuple):
    """The dictionary-encoded words of a batch, in order.

    Word `i` is `vocabulary[codes[i]]` and comes from the text at index `owners[i]`.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """ASCII-lowercase `texts`, which must be non-null, and split them on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    text_indices = token_lists.value_parent_indices().filter(is_word)
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )


class StringHashes:
    """64-bit hashes of strings and their prefixes."""

    def __init__(self, strings: pa.Array):
        data, offsets = flatten_bytes(strings)
        self.sizes = np.diff(offsets)
        self._starts = offsets[:-1]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            splitmix64(concat_ranges(1, self.sizes) << 8 | data), out=self._sums[1:]
        )

    def whole(self) -> np.ndarray:
        """Return the hash of each full string."""
        return self.of_first(self.sizes)

    def of_first(self, num_bytes: np.ndarray | int) -> np.ndarray:
        """Return the hash of the first `num_bytes` bytes of each string. Shorter strings are hashed in full."""
        return splitmix64(
            self._sums[self._starts + np.minimum(self.sizes, num_bytes)]
            - self._sums[self._starts]
        )
