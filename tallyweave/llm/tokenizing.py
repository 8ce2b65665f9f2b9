"""Load tokenizers and run them inside Spark tasks."""

import hashlib
import importlib
import json
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession

from tallyweave.llm.arrays import (
    binary_array,
    flatten_bytes,
    splitmix64,
    sizes_to_offsets,
)
from tallyweave.llm.workers import release_memory

FOLDER_VARIABLE = "TOKENIZER_DIR"

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Tokenizer files are broadcast, so files larger than this are rejected.
MAX_FILE_BYTES = 64 << 20

_LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
_CHUNKS_PER_TEXT = 16

# Limits of the per-worker chunk cache: number of 64-byte slots, chunk bytes per slot and token ids per slot.
_MEMO_SLOTS = 1 << 20
_MEMO_BYTES = 23
_MEMO_IDS = 9

# End of the Latin, Greek and Cyrillic code points. All Unicode versions in use agree on which of them are letters.
_KNOWN_LETTERS_END = 0x500

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a `tokenizers` .json file or of a `sentencepiece` .model file."""

    library: str
    contents: bytes

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read a tokenizer file on the driver. `folder` defaults to `$TOKENIZER_DIR`."""
        path = Path(os.environ[FOLDER_VARIABLE] if folder is None else folder, name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(f"{name} is neither a .json nor a .model file")
        if path.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{name} has over {MAX_FILE_BYTES} bytes")
        return cls(_LIBRARIES[path.suffix], path.read_bytes())

    def version(self) -> str:
        """Return a hex digest of the file contents and the tokenizer library's name and version."""
        library_version = importlib.import_module(self.library).__version__
        return hashlib.sha256(
            f"{self.library} {library_version}\n".encode() + self.contents
        ).hexdigest()

    def encoder(self) -> Encoder:
        """Build a function that encodes non-null texts as a flat array of token ids and per-text offsets.

        The encoder does not add special tokens, truncate or pad.
        """
        library = importlib.import_module(self.library)
        if self.library == "sentencepiece":
            processor = library.SentencePieceProcessor(model_proto=self.contents)
            return lambda texts: _flatten_token_ids(
                processor.encode(texts.to_pylist(), num_threads=1)
            )
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = library.Tokenizer.from_buffer(self.contents)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if _is_plain_byte_level(json.loads(self.contents)):
            return _ChunkEncoder(tokenizer).encode
        return lambda texts: _flatten_token_ids(
            _encode_whole_texts(tokenizer, texts.to_pylist())
        )

    def task_encoder(self, spark: SparkSession) -> Encoder:
        """Return an `encoder` for Spark tasks, built once per Python worker and cached in the broadcast value."""
        library = self.library
        broadcast_file = spark.sparkContext.broadcast({"contents": self.contents})

        def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            worker_state = broadcast_file.value
            if "encoder" not in worker_state:
                worker_state["encoder"] = TokenizerFile(
                    library, worker_state["contents"]
                ).encoder()
                release_memory()
            return worker_state["encoder"](texts)

        return encode


class _ChunkEncoder:
    """Wraps a byte-level BPE tokenizer with a chunk cache, calling the tokenizer only on cache misses.

    These tokenizers pre-tokenize text with a fixed pattern and never merge across the splits. The
    pattern always splits between a letter and an ASCII non-letter, and between a visible ASCII
    character and whitespace, so the chunks between these boundaries can be encoded independently.
    """

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer
        self._memo = _ChunkCache(self._ask_tokenizer)
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in tokenizer.get_added_tokens_decoder().items()
        }
        self._added = list(added_tokens.values())
        sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        sizes |= {token_id: len(content) for token_id, content in added_tokens.items()}
        self._token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self._token_bytes[list(sizes)] = list(sizes.values())

        # Lookup table: whether the character ending in a given pair of bytes is a letter.
        self._ends_letter = np.zeros((256, 256), bool)
        for letter in filter(str.isalpha, map(chr, range(_KNOWN_LETTERS_END))):
            *lead_bytes, last_byte = letter.encode()
            self._ends_letter[lead_bytes or slice(None), last_byte] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        chunk_offsets = np.flatnonzero(self._is_cut(data, text_offsets))
        chunks = binary_array(data, chunk_offsets).cast(pa.string()).dictionary_encode()
        packed, byte_offsets = flatten_bytes(
            self._memo.packed_ids(chunks.dictionary).take(chunks.indices)
        )
        return (
            packed.view(ID_TYPE),
            byte_offsets[np.searchsorted(chunk_offsets, text_offsets)]
            // ID_TYPE.itemsize,
        )

    def _is_cut(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero((data < 0x80) & ((data | 0x20) - ord("a") >= 26))
        prev_bytes = data[positions - 1]
        next_bytes = data[positions]
        is_space = (next_bytes == 0x20) | (next_bytes - 0x09 <= 0x0D - 0x09)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[positions] = self._ends_letter[
            data.take(positions - 2, mode="clip"), prev_bytes
        ]
        is_boundary[positions] |= is_space & (prev_bytes > 0x20) & (prev_bytes < 0x7F)
        content = data.tobytes()
        for token in self._added:
            start = -1
            while (start := content.find(token, start + 1)) >= 0:
                is_boundary[start + 1 : start + len(token)] = False
        is_boundary[text_offsets] = True
        return is_boundary

    def _ask_tokenizer(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize `chunks`, concatenating them for speed wherever the tokenizer is guaranteed to split them again."""
        data, offsets = flatten_bytes(chunks)
        is_text_boundary = ~self._is_cut(data, offsets[[0, -1]])[offsets]
        is_text_boundary[::_CHUNKS_PER_TEXT] = is_text_boundary[-1] = True
        texts = binary_array(data, offsets[is_text_boundary]).cast(pa.string())
        ids, _ = _flatten_token_ids(
            _encode_whole_texts(self._tokenizer, texts.to_pylist())
        )
        return ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)


class _ChunkCache:
    """A direct-mapped cache of `encode` results for short chunks, which grows on demand up to a fixed size.

    On a collision, the new chunk evicts the existing entry.
    """

    def __init__(self, encode: Encoder):
        self._encode = encode
        self._keys = np.zeros((1, 1 + _MEMO_BYTES), np.uint8).view(np.uint64)
        self._values = np.zeros((1, 1 + _MEMO_IDS), ID_TYPE)
        self._num_stored = 0

    def packed_ids(self, chunks: pa.Array) -> pa.Array:
        """Return each chunk's token ids packed into one binary value."""
        self._make_room(len(chunks))
        data, offsets = flatten_bytes(chunks)
        keys = _to_length_prefixed_rows(data, offsets, _MEMO_BYTES).view(np.uint64)
        is_short = np.diff(offsets) <= _MEMO_BYTES
        slots = reduce(lambda acc, x: splitmix64(acc + x), keys.T, 0) % len(self._keys)
        is_hit = is_short & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = self._values.take(slots[is_hit], axis=0)
        cached_ids = binary_array(
            hits[:, 1:][np.arange(_MEMO_IDS) < hits[:, :1]],
            sizes_to_offsets(hits[:, 0]),
        )

        misses = np.flatnonzero(~is_hit)
        ids, id_offsets = self._encode(chunks.take(misses))
        cacheable = np.flatnonzero(
            is_short[misses] & (np.diff(id_offsets) <= _MEMO_IDS)
        )
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self._keys[target_slots] = keys[misses[cacheable[first_indices]]]
        self._values[target_slots] = _to_length_prefixed_rows(
            ids, id_offsets, _MEMO_IDS
        )[cacheable[first_indices]]
        self._num_stored += len(target_slots)

        result_indices = (
            np.where(is_hit, is_hit.cumsum(), len(hits) + (~is_hit).cumsum()) - 1
        )
        return pa.concat_arrays([cached_ids, binary_array(ids, id_offsets)]).take(
            result_indices
        )

    def _make_room(self, num_chunks: int) -> None:
        """Double the table as needed. Entries stay valid because each maps to one of the two copies of its old slot."""
        while len(self._keys) < min(self._num_stored + num_chunks, _MEMO_SLOTS):
            self._keys = np.tile(self._keys, (2, 1))[:_MEMO_SLOTS]
            self._values = np.tile(self._values, (2, 1))[:_MEMO_SLOTS]


def _to_length_prefixed_rows(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Return one row per segment of `values`: its length, followed by its first `width` values, zero-padded."""
    sizes = np.diff(offsets)
    rows = sliding_window_view(np.pad(values, (1, width)), 1 + width)[offsets[:-1]]
    rows *= np.arange(1 + width) <= sizes[:, None]
    rows[:, 0] = sizes
    return rows


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a byte-level BPE tokenizer that preserves the input bytes and uses the standard split pattern."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and model.get("type") == "BPE"
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _encode_whole_texts(tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _flatten_token_ids(id_lists: Sequence[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64, len(id_lists)))
    return np.fromiter(chain.from_iterable(id_lists), ID_TYPE, offsets[-1]), offsets
