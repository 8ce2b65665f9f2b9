"""Word co-occurrence counts. Words are mapped to ids first, so that pairs are shuffled as packed integers."""

import math
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, inline, monotonically_increasing_id

from tallyweave.functions.columns import total
from tallyweave.functions.text import split_into_words
from tallyweave.operators.ordering import add_row_numbers
from tallyweave.operators.packs import (
    PACK_SCHEMA,
    PACKED_ROWS,
    group_by_bucket,
    pack_by_bucket,
    num_buckets,
    pack,
    unpack,
)
from tallyweave.storage.scratch import Snapshot

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Marginals(NamedTuple):
    """Run-length encoded co-occurrence totals per word: `values[i]` applies to the run of ids from `firsts[i]`."""

    firsts: np.ndarray
    values: np.ndarray
    total: int

    def of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the marginal count for each word id."""
        return self.values[np.searchsorted(self.firsts, word_ids, side="right") - 1]


class CooccurrenceMatrix:
    """A symmetric matrix counting how often two distinct words occur within `window` positions in a line.

    `words` maps each co-occurring `word` to a 0-based id (`number`) by descending marginal count. A word's
    band is `number % bands`, and its index in that band is `number // bands`. `tiles` stores the matrix as packed
    `word` and `context` indices with their counts (`meetings`), in bucket `word band * bands + context band`.
    """

    def __init__(self, lines: DataFrame, window: int):
        passages = Snapshot(_encode_line_batches(lines, window))
        entries = passages.rows.select("passage", inline("entries"))
        marginals = entries.groupBy("word").agg(F.sum("margin").alias("margin"))
        vocab = add_row_numbers(marginals, [desc("margin"), "word"], "number")
        self.words = Snapshot(
            vocab.withColumn("number", col("number") - 1), total=total("margin")
        )
        # Safe to collect: marginals that sum to N have at most sqrt(2N) distinct values.
        runs = (
            self.words.rows.groupBy("margin")
            .agg(F.min("number").alias("first"))
            .toArrow()
            .sort_by("first")
        )
        self.margins = Marginals(
            runs["first"].to_numpy(),
            runs["margin"].to_numpy(),
            self.words.metrics["total"],
        )
        pairs = Snapshot(
            self._pairs(passages, entries.join(self.words.rows, "word"), window),
            size=total("size"),
        )
        passages.discard()
        self.bands = math.ceil(
            math.sqrt(num_buckets(lines.sparkSession, 2 * pairs.metrics["size"]))
        )
        self.tiles = Snapshot(self._tiles(pairs.rows))
        pairs.discard()

    def _pairs(self, passages: Snapshot, entries: DataFrame, window: int) -> DataFrame:
        """Return packed co-occurrence counts (`meetings`) for each unordered `pair`, bucketed by its rarer word."""
        vocab_size = self.words.count
        bucket_count = num_buckets(entries.sparkSession, self.margins.total // 2)

        def count_pairs(passage: pa.Table, vocab: pa.Table) -> pa.Table:
            codes = vocab["code"].to_numpy()
            code_to_id = np.zeros(codes.max() + 1, np.int64)
            code_to_id[codes] = vocab["number"].to_numpy()
            ids = code_to_id[_find_cooccurrences(unpack(passage["pack"]), window)]
            pairs, counts = np.unique(
                ids.max(axis=0) * vocab_size + ids.min(axis=0), return_counts=True
            )
            return pack_by_bucket(
                pa.table({"pair": pairs, "meetings": counts}),
                pairs // vocab_size % bucket_count,
            )

        def merge_counts(bucket: pa.Table) -> pa.Table:
            sums = (
                unpack(bucket["pack"])
                .group_by("pair", use_threads=False)
                .aggregate([("meetings", "sum")])
            )
            pairs = sums.rename_columns(["pair", "meetings"]).sort_by("pair")
            return pa.table({"pack": [pack(pairs)], "size": [len(pairs)]})

        num_tasks = max(1, passages.count)
        texts = (
            passages.rows.selectExpr("passage AS own", "pack")
            .repartition(num_tasks, "own")
            .groupBy("own")
        )
        vocabs = (
            entries.selectExpr("passage AS used", "code", "number")
            .repartition(num_tasks, "used")
            .groupBy("used")
        )
        partial_counts = texts.cogroup(vocabs).applyInArrow(count_pairs, PACK_SCHEMA)
        return group_by_bucket(partial_counts, bucket_count).applyInArrow(
            merge_counts, "pack binary, size bigint"
        )

    def _tiles(self, pairs: DataFrame) -> DataFrame:
        vocab_size, bands = self.words.count, self.bands

        def partition_into_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for pair_counts in (
                unpack([packed]) for batch in batches for packed in batch["pack"]
            ):
                ids = np.stack(np.divmod(pair_counts["pair"].to_numpy(), vocab_size))
                word = ids.ravel()
                context = ids[::-1].ravel()
                counts = np.tile(pair_counts["meetings"].to_numpy(), 2)
                symmetric_counts = pa.table(
                    {
                        "word": word // bands,
                        "context": context // bands,
                        "meetings": counts,
                    }
                )
                yield from pack_by_bucket(
                    symmetric_counts, word % bands * bands + context % bands
                ).to_batches()

        return pairs.mapInArrow(partition_into_tiles, PACK_SCHEMA)


def _encode_line_batches(lines: DataFrame, window: int) -> DataFrame:
    """Dictionary-encode line batches into `pack`. `entries` holds each co-occurring word's code and marginal count."""
    words_per_batch = math.ceil(PACKED_ROWS.value(lines.sparkSession) / window)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for line_batch in _rebatch_lines(batches, words_per_batch):
            words = line_batch.flatten().dictionary_encode()
            tokens = pa.table(
                {"code": words.indices, "line": line_batch.value_parent_indices()}
            )
            marginals = np.bincount(_find_cooccurrences(tokens, window).ravel())
            if len(codes := np.flatnonzero(marginals)):
                fields = {
                    "code": codes,
                    "word": words.dictionary.take(codes),
                    "margin": marginals[codes],
                }
                entries = pa.ListArray.from_arrays(
                    [0, len(codes)], pa.record_batch(fields).to_struct_array()
                )
                yield pa.record_batch({"pack": [pack(tokens)], "entries": entries})

    schema = (
        "pack binary, entries array<struct<code: bigint, word: string, margin: bigint>>"
    )
    encoded = lines.select(split_into_words(col("line")).alias("words")).mapInArrow(
        encode, schema
    )
    return encoded.withColumn("passage", monotonically_increasing_id())


def _rebatch_lines(
    batches: Iterable[pa.RecordBatch], words_per_batch: int
) -> Iterator[pa.ListArray]:
    """Regroup tokenized lines into batches of about `words_per_batch` words, without splitting a line."""
    pending, words_seen = [], 0
    for batch in batches:
        lines, start = batch["words"].drop_null(), 0
        offsets = np.cumsum(np.append(words_seen, lines.value_lengths()))
        for end in np.flatnonzero(np.diff(offsets // words_per_batch)) + 1:
            yield pa.concat_arrays([*pending, lines[start:end]])
            pending, start = [], end
        pending.append(lines[start:])
        words_seen = offsets[-1]
    if pending:
        yield pa.concat_arrays(pending)


def _find_cooccurrences(tokens: pa.Table, window: int) -> np.ndarray:
    """Return a (2, n) array of word codes, with one column per co-occurrence in `tokens`."""
    codes = tokens["code"].to_numpy()
    line_ids = tokens["line"].to_numpy()
    pairs_by_offset = []
    for offset in range(1, window + 1):
        mask = (line_ids[:-offset] == line_ids[offset:]) & (
            codes[:-offset] != codes[offset:]
        )
        pairs_by_offset.append([codes[:-offset][mask], codes[offset:][mask]])
    return np.concatenate(pairs_by_offset, axis=1)
