"""Toxicity scoring with a factorization machine over hashed terms.

The terms of a text are its words, lowercased and stripped of punctuation, and their stems: prefixes of
four to seven bytes, which let inflections of an insult share a feature. Every term is hashed to one of
`NUM_FEATURES` features. Each feature has a linear weight for its individual effect and a latent factor
for pairwise interactions, such as the name of a group co-occurring with an insult.
"""

import tempfile
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from tallyweave.llm.arrays import binary_array, distinct, flatten_bytes, slices
from tallyweave.llm.columns import digest, text_or_empty
from tallyweave.llm.factorization_machine import FactorizationMachine, SparseRows
from tallyweave.llm.words import StringHashes, Words, split_words
from tallyweave.llm.workers import map_batches, release_memory, limit_arrow_batch_size
from tallyweave.operators.skew import lookup_join
from tallyweave.storage.scratch import Snapshot

THRESHOLD = 0.7
MAX_EXAMPLES = 100_000
NUM_FEATURES = 1 << 20
RANK = 8

_STEM_BYTES = (4, 5, 6, 7)

# Non-ASCII punctuation to trim from words: quotes, dashes, the ellipsis, inverted and full-width marks.
_UNICODE_PUNCTUATION = "“”„‘’‚«»‹›–—…¡¿。、，！？"

# Byte translation table that maps non-alphanumeric ASCII characters to spaces.
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier backed by a factorization machine over binary hashed-term features."""

    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        rank: int = RANK,
    ) -> Self:
        """Train on all terms of the documents that have a `toxic` label of 1 or 0 in `labels`.

        Texts are deduplicated, and at most `max_examples` examples are sampled by hash.
        Null labels and null ids are ignored, and an id or text with conflicting labels is treated as toxic.
        Without labels, every score is 0.5.
        """

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                features, offsets = _extract_binary_features(batch["text"])
                packed_features = binary_array(features.astype(np.int32), offsets)
                yield batch.select(["digest", "toxic"]).append_column(
                    "features", packed_features
                )

        examples = _select_training_examples(docs, labels, max_examples)
        with limit_arrow_batch_size(docs.sparkSession):
            featurized = Snapshot(
                map_batches(
                    examples, featurize, "digest binary, toxic boolean, features binary"
                )
            )
        with tempfile.TemporaryFile() as file:
            dataset = _SpooledExamples(featurized.rows.toLocalIterator(), file)
            featurized.discard()
            return cls(
                FactorizationMachine.fit(dataset, dataset.labels, NUM_FEATURES, rank)
            )

    def score(self, text: Column) -> Column:
        """Return the probability that `text`, scored in full, is toxic. Null is treated as an empty string."""
        model = self.machine

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batches = slices([pa.record_batch({"text": texts})], "text")
            scores = [
                model.probabilities(_extract_binary_features(batch["text"]))
                for batch in batches
            ]
            release_memory()
            return pa.array(np.concatenate([np.empty(0), *scores]))

        return toxicity(_to_valid_utf8(coalesce(text, lit(""))))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter `docs` to the rows whose toxicity score is below `threshold`."""
        return docs.filter(self.score(col("text")) < threshold)


class _SpooledExamples(Sequence):
    """Training features ordered by digest and spooled to `file`, so that only one batch is held in memory."""

    def __init__(self, examples: Iterable[Row], file: BinaryIO):
        self._file = file
        self._places = sorted(
            (row.digest, row.toxic, file.tell(), file.write(row.features))
            for row in examples
        )
        self.labels = np.array([toxic for _, toxic, _, _ in self._places], bool)

    def __len__(self) -> int:
        return len(self._places)

    def __getitem__(self, index: int) -> np.ndarray:
        *_, offset, size = self._places[index]
        self._file.seek(offset)
        return np.frombuffer(self._file.read(size), np.int32)


def _select_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` distinct labelled texts, returning `digest`, `toxic` and `text`."""
    labels_by_id = labels.filter(col("toxic").isNotNull()).groupBy("doc_id")
    doc_labels = Snapshot(labels_by_id.agg((F.max("toxic") > 0).alias("toxic")))
    texts = docs.select(
        "doc_id", _to_valid_utf8(text_or_empty()).alias("text")
    ).withColumn("digest", digest(col("text")))
    labelled = lookup_join(texts, doc_labels.rows, "doc_id", "inner", doc_labels.count)
    deduplicated = labelled.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    sample = Snapshot(deduplicated.orderBy("digest").limit(max_examples))
    examples = lookup_join(
        texts, sample.rows, ["doc_id", "digest"], "inner", sample.count
    )
    return examples.select("digest", "toxic", "text").distinct()


def _extract_binary_features(texts: pa.Array) -> SparseRows:
    """Return one sparse row per text with the distinct feature indices of its hashed terms."""
    words, hashes = _hash_terms(texts)
    row_starts = np.arange(len(texts) + 1) * NUM_FEATURES
    flat_indices, _ = distinct(
        (
            (hashes % NUM_FEATURES).take(words.codes, axis=1) + row_starts[words.owners]
        ).ravel()
    )
    return SparseRows(
        flat_indices % NUM_FEATURES, np.searchsorted(flat_indices, row_starts)
    )


def _hash_terms(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words of `texts` and their vocabulary's hashes: one row for full words and one per stem length."""
    data, offsets = flatten_bytes(texts)
    words = split_words(
        binary_array(_PUNCTUATION_TO_SPACE[data], offsets).cast(pa.string())
    )
    hashes = StringHashes(
        pc.utf8_trim(pc.utf8_lower(words.vocabulary), _UNICODE_PUNCTUATION)
    )
    word_hashes = ~hashes.whole()
    stem_hashes = [
        np.where(hashes.sizes >= size, hashes.of_first(size), word_hashes)
        for size in _STEM_BYTES
    ]
    return words, np.stack([word_hashes, *stem_hashes]).view(np.int64)


def _to_valid_utf8(text: Column) -> Column:
    return make_valid_utf8(text)
