"""A prefilter over all texts that finds the few with enough shared sketch blocks to be near-duplicate candidates."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyweave.llm.arrays import (
    binary_array,
    coalesce_batches,
    flatten_bytes,
    groups,
    splitmix64,
    columns_to_numpy,
    sizes_to_offsets,
    slices,
)
from tallyweave.llm.parity_sketch import Similarity
from tallyweave.llm.workers import map_batches
from tallyweave.session import shuffle_partitions

# Postings are shuffled as packed arrays of these fields, grouped into rows by coalesced batch and bucket (`slot`).
_FIELDS = {"key": np.int64, "row_id": np.int64, "band": np.int8}
_MIN_BATCH_BYTES = 8 << 20
_SLOTS_PER_PARTITION = 8


def find_candidates(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each `row_id` and `band` in which a `text` may have a near-duplicate, with its `shared` key count.

    There are no false negatives. Rows with the same `row_id` are kept or filtered out together.
    """
    num_partitions = shuffle_partitions(texts.sparkSession)
    min_overlaps = similarity.sieve_overlaps()

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sketches = similarity.sketch(batch["text"])
            keys, counts = sketches.fullest_keys(min_overlaps[sketches.bands])
            row_ids = batch["row_id"].to_numpy()[sketches.owners]
            bands = sketches.bands.astype(np.int8)
            yield pa.record_batch(
                [keys, row_ids.repeat(counts), bands.repeat(counts)], list(_FIELDS)
            )

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(generate_postings(batches), _MIN_BATCH_BYTES):
            yield _partition_postings(batch, num_partitions * _SLOTS_PER_PARTITION)

    packed = map_batches(
        texts,
        pack_postings,
        "slot bigint, is_settled boolean, key binary, row_id binary, band binary",
    )
    by_bucket = packed.repartition(num_partitions, "slot").sortWithinPartitions("slot")
    partial_counts = map_batches(
        by_bucket, _count_shared_keys, "row_id bigint, band tinyint, shared bigint"
    )
    totals = partial_counts.groupBy("row_id", "band").agg(
        F.sum("shared").alias("shared")
    )
    return totals.where(col("shared") >= lit(min_overlaps.tolist())[col("band")])


def _partition_postings(postings: pa.RecordBatch, num_buckets: int) -> pa.RecordBatch:
    """Hash-partition postings into buckets by key.

    Two postings are enough for a bucket to detect a shared key. Any further ones in this batch are flagged
    as known to be shared (`is_settled`) and spread evenly across all buckets, so hot keys cannot cause skew.
    """
    keys = postings["key"].to_numpy()
    is_known_shared = pd.Index(keys).duplicated()
    is_known_shared[is_known_shared] = pd.Index(keys[is_known_shared]).duplicated()
    buckets = (
        splitmix64(np.where(is_known_shared, np.arange(len(keys)), keys)) % num_buckets
    ).astype(np.int64)
    group_ids = 2 * buckets + is_known_shared
    sizes = np.bincount(group_ids)
    nonempty = np.flatnonzero(sizes)
    order = np.sort(group_ids << 32 | np.arange(len(keys))).astype(np.uint32)
    fields = [
        binary_array(column[order], sizes_to_offsets(sizes[nonempty]))
        for column in columns_to_numpy(postings, *_FIELDS)
    ]
    return pa.record_batch(
        [nonempty // 2, nonempty % 2 == 1, *fields], ["slot", "is_settled", *_FIELDS]
    )


def _count_shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket in groups(batches, ["slot"]):
        keys, row_ids, bands = (
            flatten_bytes(bucket[name])[0].view(dtype)
            for name, dtype in _FIELDS.items()
        )
        is_known_shared = np.repeat(
            *columns_to_numpy(bucket, "is_settled"),
            np.diff(flatten_bytes(bucket["band"])[1])
        )
        is_shared = is_known_shared | pd.Index(keys).duplicated(keep=False)
        shared = pa.table({"row_id": row_ids[is_shared], "band": bands[is_shared]})
        counts = shared.group_by(["row_id", "band"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns(["row_id", "band", "shared"]).to_batches()
