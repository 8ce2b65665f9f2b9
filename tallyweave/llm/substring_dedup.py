"""Exact substring deduplication using matching statistics over run-length indexes.

The corpus is too large for a single index, so it is sharded in a way that preserves all matches. Equal
windows have equal keys (see `anchors`), so a window whose key occurs once cannot be a duplicate. The rest
are routed to the shard of their key's first occurrence, which keeps a duplicated passage together. Each
shard is indexed, its strings are streamed against the index, and every match of at least one window is marked.

A hot key, one with too much text for a single shard, is salted across several shards. Each of them forwards
one copy of every distinct window to the next round, which uses finer keys, down to keys of whole windows.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lag,
    least,
    lit,
    log2,
    pmod,
    shiftleft,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallyweave.functions.columns import total
from tallyweave.llm.anchors import MAX_RANGE, compute_keyed_ranges
from tallyweave.llm.arrays import (
    SLICE_BYTES,
    coalesce_batches,
    flatten_bytes,
    groups,
    columns_to_numpy,
    find_run_bounds,
    slices,
    concat_ranges,
)
from tallyweave.llm.columns import HEAVY_ROW, ROW_KEY, row_key, text_or_empty
from tallyweave.llm.run_length_index import RunLengthIndex
from tallyweave.operators.skew import HotKeys, lookup_join
from tallyweave.session import shuffle_partitions
from tallyweave.storage.scratch import Snapshot

WINDOW_BYTES = 400

# A key is hot when the text around its occurrences exceeds this many bytes.
HOT_KEY_BYTES = 1 << 17

# A shard holds the keys that first occur in the same 2 ** 11 bytes of a text. Texts are under 2 ** 31 bytes.
_SHARD_SPAN_BITS = 11
_SHARD_POSITION_BITS = 31 - _SHARD_SPAN_BITS

_PIECES_PER_BATCH = 1024

# A piece is the `content` of a document in the byte range [`start`, `end`).
_PIECE_KEY = [*ROW_KEY, "start", "end"]
_SPAN_SCHEMA = "row_id bigint, row_tag bigint, start bigint, end bigint"
_RANGE_SCHEMA = f"{_SPAN_SCHEMA}, first bigint, last bigint, key bigint, anchors bigint"


def remove_duplicate_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, crowd_bytes: int = HOT_KEY_BYTES
) -> DataFrame:
    """Remove duplicate substrings, returning each document's `doc_id`, `n_bytes`, `removed` spans and `kept` bytes.

    Texts are compared as UTF-8 bytes. A byte is removed if it lies in a substring of `window` bytes that
    also occurs at another position, in the same document or another, overlapping or not. All occurrences are
    removed, and matches never cross document boundaries. `removed` lists the maximal spans in order, as
    `start` and exclusive `end`. Nothing is removed from null or empty texts, or those shorter than `window`.
    Identical rows count as duplicates of each other. A span boundary may split a multi-byte character.
    """
    if window < 1:
        raise ValueError("a window must have at least one byte")
    texts = docs.select(
        col("doc_id").cast("long"),
        *row_key(),
        text_or_empty().cast("binary").alias("content"),
    )
    pieces = texts.selectExpr(
        *ROW_KEY, "0L AS start", "bigint(length(content)) AS end", "content"
    )
    spans = _find_duplicate_spans(pieces, window, crowd_bytes)
    spans_by_doc = Snapshot(
        spans.groupBy(*ROW_KEY).agg(
            sort_array(collect_set(struct("start", "end"))).alias("marks")
        ),
        marks=total(size("marks")),
    )
    joined = lookup_join(
        texts, spans_by_doc.rows, ROW_KEY, "left", spans_by_doc.metrics["marks"]
    )
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return joined.select("doc_id", "content", "marks").mapInArrow(
        _remove_marked_spans, schema
    )


def _find_duplicate_spans(
    pieces: DataFrame, window: int, crowd_bytes: int
) -> DataFrame:
    """Return possibly overlapping [`start`, `end`) spans that cover exactly the duplicate windows in `pieces`."""

    def match_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shards in coalesce_batches(groups(batches, ["shard"]), SLICE_BYTES):
            yield from _match_duplicate_windows(shards, window)

    num_partitions = shuffle_partitions(pieces.sparkSession)
    rounds: list[Snapshot] = []
    for anchor_span in chain([max(1, window // 2), max(1, window // 16)], repeat(1)):
        partitioned = _route_to_shards(
            pieces, window, anchor_span, crowd_bytes
        ).repartition(num_partitions, "shard")
        matched = partitioned.sortWithinPartitions("shard").mapInArrow(
            match_shards, f"{_SPAN_SCHEMA}, content binary"
        )
        rounds.append(Snapshot(matched, passed_on=count("content")))
        if not rounds[-1].metrics["passed_on"]:
            break
        pieces = rounds[-1].rows.filter(col("content").isNotNull())
    return Snapshot.union(rounds).filter(col("content").isNull())


def _route_to_shards(
    pieces: DataFrame, window: int, anchor_span: int, crowd_bytes: int
) -> DataFrame:
    """Extract candidate duplicates as new pieces, each with a `shard`. Every window is in at most one of them."""

    def extract_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "content"):
            for piece_indices, *columns in compute_keyed_ranges(
                *flatten_bytes(batch["content"]), window, anchor_span
            ):
                piece_keys = batch.select(_PIECE_KEY).take(piece_indices)
                yield pa.record_batch(
                    [*piece_keys.columns, *columns],
                    [*_PIECE_KEY, "first", "last", "key", "anchors"],
                )

    def extract_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "content"):
            contents = batch["content"].to_pylist()
            parts = pa.RecordBatch.from_struct_array(batch["parts"].flatten())
            parts = parts.append_column("owner", batch["parts"].value_parent_indices())
            for part_batch in pa.table(parts).to_batches(_PIECES_PER_BATCH):
                piece_indices, first, last = columns_to_numpy(
                    part_batch, "owner", "first", "last"
                )
                extracted = _places(
                    batch, piece_indices, first, last + window, contents
                )
                yield extracted.append_column("home", part_batch["home"]).append_column(
                    "salts", part_batch["salts"]
                )

    ranges = Snapshot(pieces.mapInArrow(extract_ranges, _RANGE_SCHEMA))
    parts = Snapshot(
        _find_candidate_parts(ranges, window, crowd_bytes), parts=total(size("parts"))
    )
    ranges.discard()
    candidates = lookup_join(
        pieces, parts.rows, _PIECE_KEY, "inner", parts.metrics["parts"]
    )
    routed = candidates.mapInArrow(
        extract_parts, f"{_SPAN_SCHEMA}, content binary, home bigint, salts bigint"
    )
    salt = pmod(xxhash64(*_PIECE_KEY, spark_partition_id()), "salts")
    is_hot = (col("salts") > 1).alias("is_crowded")
    return routed.select(
        *_PIECE_KEY, "content", xxhash64("home", salt).alias("shard"), is_hot
    )


def _find_candidate_parts(ranges: Snapshot, window: int, crowd_bytes: int) -> DataFrame:
    """Return each piece's `parts`: runs of windows with repeated keys and the same `home` and `salts`."""
    offset_bucket = shiftright(col("start") + col("first"), _SHARD_SPAN_BITS)
    ranges_with_totals = HotKeys.detect(
        ranges.rows, "key", ranges.count, HEAVY_ROW
    ).with_totals(
        ranges.rows,
        "key",
        text_bytes=F.sum(col("last") - col("first") + window),
        ranges=count("*"),
        occurrences=F.sum("anchors"),
        home=F.min(shiftleft("row_tag", _SHARD_POSITION_BITS).bitwiseOR(offset_bucket)),
    )
    # Using fewer salts than ranges ensures that each round shrinks the data.
    # Rounding to a power of two lets neighbouring keys share a salt count.
    target_salts = least(col("text_bytes") / crowd_bytes, col("ranges") / 8)
    num_salts = F.pow(2, greatest(ceil(log2(target_salts)), lit(0))).cast("long")
    routes = ranges_with_totals.filter(col("occurrences") > 1).withColumn(
        "salts", num_salts
    )

    # Deduplicate with collect_set first, so that any number of identical rows produce a single list.
    route = struct("first", "last", "home", "salts")
    routes_by_piece = routes.groupBy(*_PIECE_KEY).agg(
        collect_set(route).alias("routes")
    )
    window_spec = Window.partitionBy(*_PIECE_KEY).orderBy("first")
    destination = struct("home", "salts", floor(col("first") / MAX_RANGE))
    continues_run = (lag("last").over(window_spec) + 1 == col("first")) & (
        lag(destination).over(window_spec) == destination
    )
    return (
        routes_by_piece.select(*_PIECE_KEY, inline("routes"))
        .withColumn("opens", ~continues_run.eqNullSafe(True))
        .withColumn("part", count_if("opens").over(window_spec))
        .groupBy(*_PIECE_KEY, "part", "home", "salts")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy(*_PIECE_KEY)
        .agg(collect_list(route).alias("parts"))
    )


def _match_duplicate_windows(
    pieces: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans of duplicate windows in `pieces` with null `content`, then the pieces for the next round.

    Identical pieces are indexed once and marked as duplicates in full.
    """
    encoded = pieces["content"].dictionary_encode()
    codes, (data, offsets) = encoded.indices.to_numpy(), flatten_bytes(
        encoded.dictionary
    )
    _, first_rows, counts = np.unique(codes, return_index=True, return_counts=True)
    sizes = np.diff(offsets)

    def merge_windows(
        is_start: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts = np.flatnonzero(is_start)
        string_ids = np.searchsorted(offsets, starts, side="right") - 1
        first, last = find_run_bounds(starts - np.arange(len(starts)), string_ids)
        starts -= offsets[string_ids]
        return first_rows[string_ids[first]], starts[first], starts[last] + window

    matches_earlier, matches_later = (
        RunLengthIndex(data, offsets).matching_statistics() >= window
    )
    yield _places(pieces, *merge_windows(matches_earlier | matches_later))
    duplicate_rows = np.flatnonzero(counts[codes] > 1)
    yield _places(
        pieces,
        duplicate_rows,
        np.zeros_like(duplicate_rows),
        sizes[codes[duplicate_rows]],
    )

    (is_hot,) = columns_to_numpy(pieces, "is_crowded")
    is_hot_window_start = np.repeat(is_hot[first_rows], sizes) & (
        concat_ranges(window - sizes, sizes) <= 0
    )
    yield _places(
        pieces,
        *merge_windows(is_hot_window_start & ~matches_earlier),
        *columns_to_numpy(pieces, "content"),
    )


def _places(
    pieces: pa.RecordBatch,
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    contents: Sequence[bytes] = (),
) -> pa.RecordBatch:
    """Convert spans within the given `rows` of `pieces` to document offsets, with slices of `contents` if given."""
    ids, tags, piece_starts = (
        column[rows] for column in columns_to_numpy(pieces, *ROW_KEY, "start")
    )
    substrings = [
        contents[row][start:end] if len(contents) else None
        for row, start, end in zip(rows, starts, ends)
    ]
    columns = [
        ids,
        tags,
        piece_starts + starts,
        piece_starts + ends,
        pa.array(substrings, pa.binary()),
    ]
    return pa.record_batch(columns, [*_PIECE_KEY, "content"])


def _remove_marked_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span_list_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in slices(batches, "content"):
        contents = batch["content"].to_pylist()
        removed = [_merge_spans(spans or []) for spans in batch["marks"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pa.array(map(len, contents), pa.int64()),
                "removed": pa.array(removed, span_list_type),
                "kept": pa.array(
                    map(_bytes_outside_spans, contents, removed), pa.binary()
                ),
            }
        )


def _merge_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted."""
    merged: list[tuple[int, int]] = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _bytes_outside_spans(content: bytes, removed: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for span in removed for offset in span), len(content)]
    return b"".join(
        content[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
