"""Per-document sums of item values from a lookup table of any size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, log2, octet_length

from tallyweave.functions.columns import total
from tallyweave.llm.arrays import (
    SLICE_BYTES,
    splitmix64,
    columns_to_numpy,
    sizes_to_offsets,
    slices,
)
from tallyweave.llm.columns import row_key, text_or_empty
from tallyweave.llm.words import StringHashes
from tallyweave.session import temporary_settings
from tallyweave.storage.scratch import Snapshot

# Approximate size limit for broadcasting a lookup table's most frequent rows.
BROADCAST_BYTES = 16 << 20

# Rows are selected for broadcast by frequency bucket, with this many buckets per doubling of frequency.
_CLASSES_PER_DOUBLING = 4


class ItemBatch(NamedTuple):
    """Dictionary-encoded items from a batch of texts. Item `i` is `keys[codes[i]]` and belongs to text `owners[i]`."""

    keys: pa.Array
    codes: np.ndarray
    owners: np.ndarray


# Splits a batch of texts into items, returned in order as one or more batches.
Splitter = Callable[[pa.Array], Iterable[ItemBatch]]


def sum_per_document(
    docs: DataFrame,
    splitter: Splitter,
    table: DataFrame,
    value_cols: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `row_tag`, the number of `copies` and the sums of `value_cols` for each distinct document.

    `table` must be materialized and have one row for each `key` that `splitter` produces, with its number of
    `occurrences`. Its most frequent rows, up to `broadcast_bytes`, are broadcast for a map-side lookup. The
    remaining items are joined to the table, so the sums are complete at any size and the join has no hot keys.
    """
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        _build_frequent_key_lookup(table, value_cols, broadcast_bytes)
    )

    def sum_frequent_items(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            keys, index, columns = broadcast_lookup.value
            sums = np.zeros((len(value_cols), len(batch)))
            rare_chunks = []
            num_rare = 0
            for items in splitter(batch["text"]):
                indices = _lookup_key_indices(items.keys, keys, index)[items.codes]
                sums += [
                    np.bincount(items.owners, column[indices], len(batch))
                    for column in columns
                ]
                misses = np.flatnonzero(indices < 0)
                rare_chunks.append(items.keys.take(items.codes[misses]))
                num_rare += np.bincount(items.owners[misses], minlength=len(batch))
            rare_keys = pa.ListArray.from_arrays(
                sizes_to_offsets(num_rare), pa.concat_arrays(rare_chunks)
            )
            yield pa.record_batch(
                [*batch.columns[:2], rare_keys, *sums],
                ["doc_id", "row_tag", "rare", *value_cols],
            )

    key_type = dict(table.dtypes)["key"]
    value_schema = ", ".join(f"{name} double" for name in value_cols)
    schema = f"doc_id bigint, row_tag bigint, rare array<{key_type}>, {value_schema}"
    texts = docs.select(
        col("doc_id").cast("long"), row_key()[1], text_or_empty().alias("text")
    )
    with limit_batch_size(docs):
        partial_sums = Snapshot(texts.mapInArrow(sum_frequent_items, schema)).rows
    broadcast_lookup.destroy()
    rare_values = partial_sums.select(
        "doc_id", "row_tag", explode("rare").alias("key")
    ).join(table, "key")
    contributions = partial_sums.drop("rare").withColumn("copies", lit(1))
    contributions = contributions.union(
        rare_values.select("doc_id", "row_tag", *value_cols, lit(0))
    )
    sums = [(total(name) / F.sum("copies")).alias(name) for name in value_cols]
    return contributions.groupBy("doc_id", "row_tag").agg(
        F.sum("copies").alias("copies"), *sums
    )


def limit_batch_size(docs: DataFrame) -> AbstractContextManager[None]:
    """Limit Arrow batches to a few slices of text, instead of Spark's 64 MB, for jobs run inside the context."""
    return temporary_settings(
        docs.sparkSession,
        {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * SLICE_BYTES)},
    )


def _build_frequent_key_lookup(
    table: DataFrame, value_cols: Sequence[str], max_bytes: int
) -> tuple[pa.Array, pd.Index, list[np.ndarray]]:
    """Return the most frequent keys, their fingerprint index, and their values with a trailing zero for misses."""
    frequency_bucket = floor(log2("occurrences") * _CLASSES_PER_DOUBLING)
    key_bytes = (
        octet_length("key") + 4 if dict(table.dtypes)["key"] == "string" else lit(8)
    )
    bucket_sizes = (
        table.groupBy(frequency_bucket)
        .agg(F.sum(key_bytes + 8 * (1 + len(value_cols))))
        .collect()
    )
    should_broadcast = lit(False)
    for bucket, size in sorted(bucket_sizes, reverse=True):
        max_bytes -= size
        if max_bytes >= 0:
            should_broadcast = frequency_bucket >= bucket
    rows = table.where(should_broadcast).select("key", *value_cols).toArrow()
    fingerprints, first_indices = np.unique(
        _fingerprints(rows["key"].combine_chunks()), return_index=True
    )
    columns = [
        np.append(column[first_indices], 0.0)
        for column in columns_to_numpy(rows, *value_cols)
    ]
    return (
        rows["key"].combine_chunks().take(first_indices),
        pd.Index(fingerprints),
        columns,
    )


def _lookup_key_indices(
    probe_keys: pa.Array, keys: pa.Array, index: pd.Index
) -> np.ndarray:
    """Return the index of each probe key in `keys`, or -1 if it is missing.

    Keys are looked up by fingerprint. String keys are then compared directly to rule out hash collisions.
    """
    indices = index.get_indexer(_fingerprints(probe_keys))
    if pa.types.is_string(probe_keys.type):
        hits = np.flatnonzero(indices >= 0)
        indices[
            hits[
                pc.not_equal(keys.take(indices[hits]), probe_keys.take(hits)).to_numpy(
                    zero_copy_only=False
                )
            ]
        ] = -1
    return indices


def _fingerprints(keys: pa.Array) -> np.ndarray:
    return (
        StringHashes(keys).whole()
        if pa.types.is_string(keys.type)
        else splitmix64(keys.to_numpy())
    )
