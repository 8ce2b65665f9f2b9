"""Token counts cached by content digest, so that each text is tokenized only once."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, make_valid_utf8, octet_length

from tallyweave.llm.arrays import slices
from tallyweave.llm.columns import digest, text_or_empty
from tallyweave.llm.tokenizing import TokenizerFile
from tallyweave.operators.skew import lookup_join
from tallyweave.storage import paths
from tallyweave.storage.scratch import Snapshot

_KEY = ["content_digest", "tokenizer_digest"]
_SCHEMA = "content_digest binary, n_tokens bigint, tokenizer_digest string"


class TokenCountCache:
    """A persistent cache of token counts in `folder`, keyed by content digest and tokenizer version digest.

    The cache is an append-only Parquet table, partitioned by tokenizer. Entries are immutable, so any
    written by an interrupted job, including duplicates, can safely be reused by the next run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def entries(self) -> DataFrame:
        """Read the cache entries: `content_digest`, `n_tokens` and `tokenizer_digest`."""
        input_paths = [self._folder] if paths.exists(self._spark, self._folder) else []
        return self._spark.read.schema(_SCHEMA).parquet(*input_paths)

    def count(self, docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
        """Count tokens, returning one row per document: `doc_id`, `n_bytes`, `n_tokens` and `was_cached`.

        Each distinct uncached text is encoded once, without truncation or special tokens, and its count is
        appended to the cache. Text is normalized only as far as the tokenizer requires: null is treated as
        empty and has no tokens, and invalid UTF-8 is replaced with U+FFFD.
        """
        version = lit(tokenizer.version())
        n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
        doc_digests = Snapshot(
            docs.select(
                "doc_id", n_bytes, digest(_utf8_content()).alias("content_digest")
            )
        ).rows
        lookup_keys = doc_digests.groupBy(
            "content_digest", version.alias("tokenizer_digest")
        ).agg(F.count("*").alias("copies"))
        cached = (
            self.entries()
            .filter(col("tokenizer_digest") == version)
            .dropDuplicates(_KEY)
        )
        lookup_result = Snapshot(
            lookup_keys.join(cached, _KEY, "left").drop("tokenizer_digest"),
            misses=count_if(col("n_tokens").isNull()),
        )
        counts = lookup_result.rows.filter(col("n_tokens").isNotNull()).withColumn(
            "was_cached", lit(True)
        )
        if num_misses := lookup_result.metrics["misses"]:
            misses = lookup_result.rows.filter(col("n_tokens").isNull()).drop(
                "n_tokens"
            )
            new_counts = Snapshot(
                _compute_token_counts(
                    _get_uncached_texts(docs, misses, num_misses), tokenizer
                )
            ).rows
            new_entries = new_counts.select(
                "content_digest", "n_tokens", version.alias("tokenizer_digest")
            )
            new_entries.write.mode("append").partitionBy("tokenizer_digest").parquet(
                self._folder
            )
            counts = counts.unionByName(new_counts.withColumn("was_cached", lit(False)))
        doc_counts = lookup_join(
            doc_digests,
            counts,
            "content_digest",
            "inner",
            lookup_result.count,
            matches="copies",
        )
        return doc_counts.select("doc_id", "n_bytes", "n_tokens", "was_cached")


def _utf8_content() -> Column:
    return make_valid_utf8(text_or_empty())


def _get_uncached_texts(
    docs: DataFrame, misses: DataFrame, num_misses: int
) -> DataFrame:
    """Return one `text` per cache miss. Only texts that occur more than once are shuffled for deduplication."""
    texts = docs.select(
        digest(_utf8_content()).alias("content_digest"), _utf8_content().alias("text")
    )
    uncached = lookup_join(
        texts, misses, "content_digest", "inner", num_misses, matches="copies"
    )
    deduplicated = uncached.filter(col("copies") > 1).dropDuplicates(["content_digest"])
    return uncached.filter(col("copies") == 1).union(deduplicated)


def _compute_token_counts(texts: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    encode = tokenizer.task_encoder(texts.sparkSession)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            _, offsets = encode(batch["text"])
            yield batch.select(["content_digest", "copies"]).append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )

    return texts.mapInArrow(
        count_tokens, "content_digest binary, copies bigint, n_tokens bigint"
    )
