"""Text scoring using prediction by partial matching (Cleary and Witten, 1984; Moffat, 1990).

The model is a trie of byte contexts, pretrained on part of the corpus. A symbol is coded in its longest
context if it occurred there in training. Otherwise the model codes an escape, weighted by the context's
number of distinct symbols (method C), and backs off to the next shorter context, excluding the symbols
already ruled out. Below the empty context, it falls back to a uniform distribution.

The trie is stored as one table per depth and grows with the corpus. A `key` packs a context and the
next symbol into one integer. A context has at most 257 symbols and a key has at most 257 extensions,
so none of the joins or windows here can have hot keys.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10, shiftright, struct, when

from tallyweave.llm.arrays import (
    PORTION_BYTES,
    combine_by_key,
    distinct,
    flatten_bytes,
    columns_to_numpy,
    sizes_to_segment_ids,
    slices,
)
from tallyweave.llm.columns import text_or_empty
from tallyweave.llm.summing import (
    BROADCAST_BYTES,
    ItemBatch,
    limit_batch_size,
    sum_per_document,
)
from tallyweave.storage.scratch import Snapshot

ORDER = 4
MAX_ORDER = 6

# In addition to the byte values, one sentinel symbol pads the context before a text and marks its end.
_BOUNDARY = 256
_NUM_SYMBOLS = 257
_SYMBOL_BITS = 9


def ppm_scores(
    docs: DataFrame,
    is_training: Column,
    order: int = ORDER,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per distinct document with `doc_id`, `row_tag`, its number of `copies`, and `score`.

    The score is the log10 probability of the text's UTF-8 bytes and end marker, using contexts of up to
    `order` bytes. A null or empty text has only the end marker. The model is trained on every document where
    `is_training` is true, including duplicate rows. With no training data, each symbol has probability 1/257.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    with limit_batch_size(docs):
        leaf_counts = Snapshot(_counts(docs, is_training, order))
    log_probs = _add_probabilities(leaf_counts.rows, order).select(
        "key", "occurrences", log10("probability").alias("score")
    )
    key_scores = leaf_counts.advance(log_probs).rows

    def extract_keys(texts: pa.Array) -> Iterator[ItemBatch]:
        return (
            ItemBatch(pa.array(keys), np.arange(len(keys)), text_indices)
            for keys, text_indices in _keys(texts, order)
        )

    return sum_per_document(docs, extract_keys, key_scores, ["score"], broadcast_bytes)


def _counts(docs: DataFrame, is_training: Column, order: int) -> DataFrame:
    """Count each highest-order `key` across all texts (`occurrences`) and in the training set (`count`)."""

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            (training_mask,) = columns_to_numpy(batch, "is_training")
            for is_training_split in (False, True):
                for chunk, _ in _keys(
                    batch["text"].filter(training_mask == is_training_split), order
                ):
                    keys, counts = distinct(chunk)
                    yield pa.record_batch(
                        [keys, counts, counts * is_training_split],
                        ["key", "occurrences", "count"],
                    )

    texts = docs.select(
        text_or_empty().alias("text"), is_training.eqNullSafe(True).alias("is_training")
    )
    schema = "key bigint, occurrences bigint, count bigint"
    return _sum_counts_by_key(
        texts.mapInArrow(
            lambda batches: combine_by_key(count_keys(batches), "key"), schema
        ),
        col("key"),
    )


def _add_probabilities(counts: DataFrame, order: int) -> DataFrame:
    """Add the symbol's `probability` and the context's total weight (`mass`) to each key at one trie depth.

    Every symbol seen in a context also occurs in its lower-order context. Exclusion therefore changes only
    the lower-order context's denominator, and further escapes cost the same with or without it.
    """
    backoff_key = col("key").bitwiseAND((1 << order * _SYMBOL_BITS) - 1)
    if order:
        lower_order = _add_probabilities(
            _sum_counts_by_key(counts, backoff_key), order - 1
        )
        backoff = lower_order.select(
            "key", struct("count", "mass", "probability")
        ).toDF("shorter_key", "shorter")
        with_backoff = counts.withColumn("shorter_key", backoff_key).join(
            backoff, "shorter_key"
        )
    else:
        uniform = {"count": 1, "mass": _NUM_SYMBOLS, "probability": 1 / _NUM_SYMBOLS}
        with_backoff = counts.withColumn(
            "shorter",
            struct(*(lit(value).alias(name) for name, value in uniform.items())),
        )

    context_window = Window.partitionBy(shiftright("key", _SYMBOL_BITS))
    is_seen = col("count") > 0
    with_weights = with_backoff.withColumns(
        {
            "seen": F.sum("count").over(context_window),
            "escape": count_if(is_seen).over(context_window) % _NUM_SYMBOLS,
            "excluded": F.sum(when(is_seen, col("shorter.count"))).over(context_window),
        }
    ).withColumn("mass", col("seen") + col("escape"))
    after_exclusion = (
        col("shorter.probability")
        * col("shorter.mass")
        / (col("shorter.mass") - col("excluded"))
    )
    probability = (
        when(is_seen, col("count") / col("mass"))
        .when(col("seen") > 0, col("escape") / col("mass") * after_exclusion)
        .otherwise(col("shorter.probability"))
    )
    return with_weights.select(
        "key", "occurrences", "count", "mass", probability.alias("probability")
    )


def _sum_counts_by_key(counts: DataFrame, key: Column) -> DataFrame:
    return counts.groupBy(key.alias("key")).agg(
        *(F.sum(name).alias(name) for name in ("occurrences", "count"))
    )


def _keys(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the key and text index of each byte and end marker in `texts`, in chunks of bounded size."""
    data, offsets = flatten_bytes(texts)
    symbols = np.insert(data.astype(np.int16), offsets[1:], _BOUNDARY)
    for start in range(0, len(symbols), PORTION_BYTES):
        lookback = min(start, order)
        shifted = symbols[start - lookback : start + PORTION_BYTES].astype(np.int64)
        boundaries = offsets + np.arange(len(offsets)) - (start - lookback)
        keys = shifted.copy()
        for lag in range(1, order + 1):
            shifted = np.roll(shifted, 1)
            shifted[boundaries[(boundaries >= 0) & (boundaries < len(keys))]] = (
                _BOUNDARY
            )
            keys |= shifted << lag * _SYMBOL_BITS
        yield keys[lookback:], sizes_to_segment_ids(
            np.diff(boundaries.clip(lookback, len(keys)))
        )
