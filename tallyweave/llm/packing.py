"""Bin packing of documents into sequences with a fixed token capacity.

Only the histogram of piece lengths is collected to the driver. The resulting plan assigns a slot to the
n-th piece of each length, so pieces are placed using joins and the token data never needs to be sorted.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)

from tallyweave.llm.arrays import (
    binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    slices,
    concat_ranges,
)
from tallyweave.llm.columns import text_or_empty
from tallyweave.llm.configuration_lp import Configuration, pack_histogram
from tallyweave.llm.tokenizing import TokenizerFile
from tallyweave.llm.workers import map_batches, limit_arrow_batch_size
from tallyweave.operators.skew import lookup_join
from tallyweave.storage.scratch import Snapshot

SEQUENCE_TOKENS = 1024

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary, task int, turn bigint"
_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Return one row per packed piece with `doc_id`, `piece`, `start`, `length`, `ids`, `sequence_id` and `offset`.

    Each document is tokenized and terminated with `end_id`, so a null or empty text yields only that token.
    Only documents longer than `capacity` are split, into pieces of that length; the first piece may be
    shorter. `ids` holds a piece's tokens as little-endian 32-bit integers. Pieces within a sequence are
    contiguous, starting at `offset` 0. Duplicate rows are packed separately.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    with limit_arrow_batch_size(docs.sparkSession):
        pieces = Snapshot(_split_into_pieces(docs, tokenizer, end_id, capacity)).rows
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("task")
    ) - col("count")
    piece_counts = Snapshot(
        pieces.groupBy("length", "task").count().withColumn("earlier", rank_offset)
    )

    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        piece_counts.rows.groupBy("length").agg(F.sum("count")).collect()
    ):
        histogram[length] = count
    slots = _build_slot_table(pack_histogram(histogram))

    rank = col("earlier") + col("turn")
    ranked = lookup_join(
        pieces, piece_counts.rows, ["length", "task"], "inner", piece_counts.count
    )
    with_slots = lookup_join(
        ranked, docs.sparkSession.createDataFrame(slots), "length", "inner", len(slots)
    )
    slot_index = rank - col("first_rank")
    return with_slots.filter((slot_index >= 0) & (rank < col("end_rank"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        (
            col("first_sequence")
            + call_function("div", slot_index, col("per_sequence"))
        ).alias("sequence_id"),
        (col("first_offset") + slot_index % col("per_sequence") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate the output of `pack_documents` into one row per `sequence_id`, with `ids` and piece `offsets`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return pieces.groupBy("sequence_id").agg(
        ids.alias("ids"), sorted_pieces["offset"].alias("offsets")
    )


def _split_into_pieces(
    docs: DataFrame, tokenizer: TokenizerFile, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize and split documents. `turn` is a piece's zero-based rank within its partition (`task`) and length."""
    encode = tokenizer.task_encoder(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        running_counts = np.zeros(capacity + 1, np.int64)
        for batch in slices(batches, "text"):
            ids, offsets = encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            pieces_per_doc = -(-sizes // capacity)
            doc_indices = sizes_to_segment_ids(pieces_per_doc)
            piece_indices = concat_ranges(0, pieces_per_doc)
            lengths = np.where(
                piece_indices == 0, (sizes[doc_indices] - 1) % capacity + 1, capacity
            )
            piece_offsets = sizes_to_offsets(lengths)

            local_ranks = np.empty_like(lengths)
            batch_counts = np.bincount(lengths, minlength=capacity + 1)
            local_ranks[np.argsort(lengths, kind="stable")] = concat_ranges(
                running_counts, batch_counts
            )
            running_counts += batch_counts
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_offsets[:-1] - sizes_to_offsets(sizes)[doc_indices],
                    "length": lengths,
                    "ids": binary_array(ids, piece_offsets),
                    "task": np.full(len(piece_indices), partition_id, np.int32),
                    "turn": local_ranks,
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return map_batches(texts, tokenize_and_split, _PIECE_SCHEMA)


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Build a lookup table mapping rank ranges to sequences, with one row per configuration and piece length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for configuration, num_sequences in sorted(plan.items()):
        offset = 0
        for length, per_sequence in Counter(configuration).items():
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_sequences
            rows.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T), _SLOT_COLUMNS
    )
