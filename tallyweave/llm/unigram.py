"""Unigram word model with add-one (Laplace) smoothing, used as the baseline for language-model scores."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, log10

from tallyweave.functions.columns import total
from tallyweave.llm.arrays import combine_by_key, columns_to_numpy, slices
from tallyweave.llm.columns import text_or_empty
from tallyweave.llm.summing import (
    BROADCAST_BYTES,
    ItemBatch,
    limit_batch_size,
    sum_per_document,
)
from tallyweave.llm.words import split_words
from tallyweave.storage.scratch import Snapshot

# End-of-text token. Words never contain whitespace, so it cannot collide with one.
_END_TOKEN = " "


def unigram_scores(
    docs: DataFrame, is_training: Column, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Score each distinct document with a unigram model trained on the rows matching `is_training`.

    Returns `doc_id`, `row_tag`, `copies`, `n_tokens`, `n_known`, `train_tokens` and `base_score`.

    Tokens are the ASCII-lowercased words followed by an end token; null or empty text yields only the
    end token. `base_score` is the sum of log10((c + 1) / (N + V + 1)) over the tokens, where c is the
    token's training count, N the total number of training tokens and V the training vocabulary size.
    `n_known` counts tokens with c > 0.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            tokens = _tokenize(batch["text"])
            (training_mask,) = columns_to_numpy(batch, "is_training")
            code_arrays = tokens.codes, tokens.codes[training_mask[tokens.owners]]
            counts = [
                np.bincount(codes, minlength=len(tokens.keys)) for codes in code_arrays
            ]
            yield pa.record_batch(
                [tokens.keys, *counts], ["key", "occurrences", "count"]
            )

    texts = docs.select(
        text_or_empty().alias("text"), is_training.eqNullSafe(True).alias("is_training")
    )
    schema = "key string, occurrences bigint, count bigint"
    partial_counts = texts.mapInArrow(
        lambda batches: combine_by_key(count_tokens(batches), "key"), schema
    )
    count = col("count")
    token_counts = partial_counts.groupBy("key").agg(
        F.sum("occurrences").alias("occurrences"), F.sum(count).alias("count")
    )
    with limit_batch_size(docs):
        vocabulary = Snapshot(
            token_counts, tokens=total(count), distinct=count_if(count > 0)
        )
    num_train_tokens = vocabulary.metrics["tokens"]
    vocab_size = vocabulary.metrics["distinct"]
    score_columns = {
        "n_tokens": lit(1.0),
        "n_known": (count > 0).cast("double"),
        "base_score": log10((count + 1) / (num_train_tokens + vocab_size + 1)),
    }
    token_scores = vocabulary.rows.withColumns(score_columns)
    doc_scores = sum_per_document(
        docs,
        lambda texts: [_tokenize(texts)],
        token_scores,
        list(score_columns),
        broadcast_bytes,
    )
    count_columns = [col(name).cast("long") for name in ("n_tokens", "n_known")]
    train_tokens = lit(num_train_tokens).cast("long").alias("train_tokens")
    return doc_scores.select(
        "doc_id", "row_tag", "copies", *count_columns, train_tokens, "base_score"
    )


def _tokenize(texts: pa.Array) -> ItemBatch:
    words = split_words(texts)
    text_indices = np.arange(len(texts))
    ends = np.searchsorted(words.owners, text_indices, side="right")
    keys = pa.concat_arrays([words.vocabulary, pa.array([_END_TOKEN])])
    return ItemBatch(
        keys,
        np.insert(words.codes, ends, len(words.vocabulary)),
        np.insert(words.owners, ends, text_indices),
    )
