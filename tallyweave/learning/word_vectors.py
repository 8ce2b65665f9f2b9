"""Word embeddings learned from co-occurrence counts, and nearest-neighbour search over them."""

import logging
import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, lit, when, xxhash64

from tallyweave.functions.vectors import weighted_sum
from tallyweave.learning.cells import (
    PAIR_SCHEMA,
    as_matrix,
    find_candidate_neighbours,
    fit_centroids,
    normalize_rows,
    count_required_probes,
)
from tallyweave.learning.meetings import CooccurrenceMatrix
from tallyweave.operators.ordering import top_k_per_group
from tallyweave.operators.packs import (
    PACK_SCHEMA,
    group_by_bucket,
    pack_by_bucket,
    pack,
    unpack,
)
from tallyweave.storage.scratch import Snapshot

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

logger = logging.getLogger(__name__)

_RECALL_SAMPLE_WORDS = 512

# Minimum number of cells probed per word, and the cell count up to which the search is exhaustive.
_LEAST_VISITS, _FEW_CELLS = 8, 32

# Vectors are bucketed by word ID into one block per tile. A block is one row: the packed vectors and their sum.
_VECTOR_BLOCK_SCHEMA = "pack binary, sums array<double>"

# Similarities are rounded, and two computations of the same value may differ in the last digit.
_SIMILARITY_DECIMALS = 6
_ROUNDING_TOLERANCE = 1.5e-6

# Smoothing term added to each pair's expected co-occurrence count, which downweights rare words.
_COOCCURRENCE_DISCOUNT = 1.0


def word_vectors(
    lines: DataFrame, window: int = 5, dimensions: int = 32, steps: int = 3
) -> DataFrame:
    """Compute a unit `vector` for every `word` that co-occurs with another word.

    Two words co-occur when they are at most `window` positions apart in a line. Vectors are initialized
    randomly, and each of the `steps` iterations replaces them with the weighted sum of their context vectors.
    This is an iterated random projection (Chen et al., 2019) of the pointwise mutual information (PMI) matrix.
    The matrix is tiled, so a vector is shuffled once per tile that needs it rather than once per pair.
    """
    cooccurrences = CooccurrenceMatrix(lines, window)
    blocks = Snapshot(
        _init_random_vectors(cooccurrences, dimensions),
        sums=weighted_sum("sums", "1", dimensions),
    )
    mean = np.zeros(dimensions)
    for _ in range(max(1, steps)):
        blocks = blocks.advance(
            _sum_context_vectors(
                cooccurrences,
                _route_vectors_to_tiles(blocks.rows, mean, cooccurrences.bands),
            )
        )
        mean = np.array(blocks.metrics["sums"]) / max(cooccurrences.words.count, 1)
    cooccurrences.tiles.discard()

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for word_ids, vectors, _ in _unpack_centred_blocks(batches, mean):
            vector_array = pa.ListArray.from_arrays(
                np.arange(len(word_ids) + 1) * dimensions, vectors.ravel()
            )
            yield pa.record_batch({"number": word_ids, "vector": vector_array})

    vectors_by_id = blocks.rows.mapInArrow(
        explode_blocks, "number bigint, vector array<double>"
    )
    return vectors_by_id.join(cooccurrences.words.rows, "number").select(
        "word", "vector"
    )


def nearest_words(
    vectors: DataFrame, k: int = 5, min_recall: float = 0.95, block_size: int = 1024
) -> DataFrame:
    """Return each word's `k` nearest neighbours by cosine similarity: `word`, `place`, `similar_word`, `similarity`.

    Words are clustered into cells of about `block_size`, and each word is compared with those in its nearest
    cells. Enough cells are probed to reach `min_recall`, measured against a brute-force search on a
    fixed-size sample of query words. The search is exact for up to 32 cells.
    """
    snapshot = Snapshot(vectors.select("word", F.col("vector").cast("array<double>")))
    queries = (
        snapshot.rows.orderBy(xxhash64("word")).limit(_RECALL_SAMPLE_WORDS).toArrow()
    )
    true_neighbours = Snapshot(
        _top_k_neighbours(_brute_force_neighbours(snapshot.rows, queries, k), k)
    )
    if not true_neighbours.count:
        return true_neighbours.rows
    # Safe to broadcast: at most one row per query word.
    thresholds = broadcast(
        true_neighbours.rows.groupBy("word").agg(F.min("similarity").alias("bar"))
    )
    centroids = fit_centroids(snapshot, block_size)
    neighbour_vectors = snapshot.rows.toDF("similar_word", "vector").join(
        broadcast(true_neighbours.rows), "similar_word"
    )
    num_probes = _estimate_num_probes(
        centroids, queries, neighbour_vectors.toArrow(), min_recall
    )
    while True:
        top_k = Snapshot(
            _top_k_neighbours(
                find_candidate_neighbours(
                    snapshot.rows, centroids, num_probes, k, block_size
                ),
                k,
            )
        )
        hits = (
            top_k.rows.join(thresholds, "word")
            .filter(F.col("similarity") >= F.col("bar") - _ROUNDING_TOLERANCE)
            .count()
        )
        logger.info(
            "recall %.3f with %d of %d cells",
            hits / true_neighbours.count,
            num_probes,
            len(centroids),
        )
        if hits >= min_recall * true_neighbours.count or num_probes == len(centroids):
            return top_k.rows
        top_k.discard()
        num_probes = min(2 * num_probes, len(centroids))


def _brute_force_neighbours(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Return each query word's top `k` + 1 matches per batch of `vectors`, which may include the word itself."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            similarities = as_matrix(queries["vector"]) @ as_matrix(batch["vector"]).T
            top_idx = np.argpartition(-similarities, min(k, len(batch) - 1), axis=1)[
                :, : k + 1
            ]
            query_idx = np.repeat(np.arange(len(queries)), top_idx.shape[1])
            match_idx = top_idx.ravel()
            pairs = {
                "word": queries["word"].take(query_idx),
                "similar_word": batch["word"].take(match_idx),
            }
            yield from pa.table(
                pairs | {"similarity": similarities[query_idx, match_idx]}
            ).to_batches()

    return vectors.mapInArrow(score_batches, PAIR_SCHEMA)


def _estimate_num_probes(
    centroids: np.ndarray, queries: pa.Table, neighbours: pa.Table, min_recall: float
) -> int:
    """Estimate how many cells to probe for recall on `queries` to reach `min_recall` plus two standard errors."""
    if len(centroids) <= _FEW_CELLS:
        return len(centroids)
    query_vectors = queries["vector"].take(
        pc.index_in(neighbours["word"], queries["word"])
    )
    required_probes = count_required_probes(
        centroids, as_matrix(query_vectors), as_matrix(neighbours["vector"])
    )
    target_recall = min(
        1.0, min_recall + 2 * math.sqrt(min_recall * (1 - min_recall) / len(queries))
    )
    return max(
        _LEAST_VISITS, int(np.quantile(required_probes, target_recall, method="higher"))
    )


def _top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    non_self_pairs = pairs.filter(F.col("word") != F.col("similar_word"))
    rounded = non_self_pairs.withColumn(
        "similarity", F.round("similarity", _SIMILARITY_DECIMALS)
    )
    return top_k_per_group(rounded, "word", [desc("similarity"), "similar_word"], k)


def _init_random_vectors(
    cooccurrences: CooccurrenceMatrix, dimensions: int
) -> DataFrame:
    """Build blocks of pseudo-random sign vectors, each determined only by its word."""
    num_bands = cooccurrences.bands

    def build_block(words: pa.Table) -> pa.Table:
        vectors = as_matrix(words["signs"]).astype(float)
        return _pack_vector_block(
            words["number"].to_numpy(), vectors, np.ones((len(words), num_bands), bool)
        )

    signs = F.array(
        *(
            when(xxhash64(lit(dim), "word") < 0, -1).otherwise(1)
            for dim in range(dimensions)
        )
    )
    bucket = (F.col("number") % num_bands**2).cast("int")
    words = cooccurrences.words.rows.select(
        "number", signs.cast("array<tinyint>").alias("signs"), bucket.alias("bucket")
    )
    return group_by_bucket(words, num_bands**2).applyInArrow(
        build_block, _VECTOR_BLOCK_SCHEMA
    )


def _route_vectors_to_tiles(
    blocks: DataFrame, mean: np.ndarray, num_bands: int
) -> DataFrame:
    """Pack the `number` and `vector` of each context word into the bucket of every tile that needs it."""

    def replicate_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for word_ids, vectors, band_mask in _unpack_centred_blocks(batches, mean):
            word_bands, row_idx = np.nonzero(band_mask.T)
            replicas = pa.table(
                {"number": word_ids[row_idx], "vector": _to_bytes(vectors[row_idx])}
            )
            yield from pack_by_bucket(
                replicas, word_bands * num_bands + word_ids[row_idx] % num_bands
            ).to_batches()

    return blocks.mapInArrow(replicate_vectors, PACK_SCHEMA)


def _sum_context_vectors(
    cooccurrences: CooccurrenceMatrix, contexts: DataFrame
) -> DataFrame:
    """Return vector blocks holding the L2-normalized weighted sum of each word's context vectors.

    The weight is a smoothed positive PMI times ln(1 + co-occurrence count). Every pair contributes,
    but pairs seen only once, or no more often than expected by chance, get little weight.
    """
    num_bands = cooccurrences.bands
    marginals = cooccurrences.margins
    num_words = cooccurrences.words.count

    def multiply_tile(tile: pa.Table, packed_contexts: pa.Table) -> pa.Table:
        if not tile.num_rows:
            return packed_contexts.slice(0, 0)
        word_band, context_band = divmod(tile["bucket"][0].as_py(), num_bands)
        word_ids, context_ids = (
            np.arange(band, num_words, num_bands) for band in (word_band, context_band)
        )
        word_idx, context_idx, counts = (
            column.to_numpy() for column in unpack(tile["pack"]).columns
        )
        expected_counts = (marginals.of(word_ids) / marginals.total)[
            word_idx
        ] * marginals.of(context_ids)[context_idx]
        weights = np.log1p(
            np.square(counts / (expected_counts + _COOCCURRENCE_DISCOUNT))
        ) * np.log1p(counts)

        context_vectors, row_idx = unpack(packed_contexts["pack"]), np.zeros(
            len(context_ids), np.int64
        )
        row_idx[context_vectors["number"].to_numpy() // num_bands] = np.arange(
            len(context_vectors)
        )
        row_idx, active_idx = row_idx[context_idx], np.flatnonzero(
            np.bincount(word_idx)
        )
        columns = map(
            np.ascontiguousarray, _from_bytes(context_vectors["vector"], float).T
        )
        sums = np.stack(
            [
                np.bincount(word_idx, weights * col[row_idx])[active_idx]
                for col in columns
            ],
            axis=1,
        )
        partials = pa.table(
            {
                "number": word_ids[active_idx],
                "vector": _to_bytes(sums),
                "band": np.full(len(active_idx), context_band),
            }
        )
        return pack_by_bucket(partials, word_ids[active_idx] % num_bands**2)

    def merge_partials(bucket: pa.Table) -> pa.Table:
        partials = unpack(bucket["pack"])
        word_ids, row_idx = np.unique(
            partials["number"].to_numpy(), return_inverse=True
        )
        sums = np.stack(
            [
                np.bincount(row_idx, col)
                for col in _from_bytes(partials["vector"], float).T
            ],
            axis=1,
        )
        # Co-occurrence is symmetric, so the bands that contributed to a word are those that need it as a context.
        band_mask = np.zeros((len(word_ids), num_bands), bool)
        band_mask[row_idx, partials["band"].to_numpy()] = True
        return _pack_vector_block(word_ids, normalize_rows(sums), band_mask)

    tiles = group_by_bucket(cooccurrences.tiles.rows, num_bands**2).cogroup(
        group_by_bucket(contexts, num_bands**2)
    )
    return group_by_bucket(
        tiles.applyInArrow(multiply_tile, PACK_SCHEMA), num_bands**2
    ).applyInArrow(merge_partials, _VECTOR_BLOCK_SCHEMA)


def _pack_vector_block(
    word_ids: np.ndarray, vectors: np.ndarray, band_mask: np.ndarray
) -> pa.Table:
    """Serialize a vector block into one row. `band_mask` marks which bands need each word's vector."""
    words = pa.table(
        {
            "number": word_ids,
            "vector": _to_bytes(vectors),
            "wanted": _to_bytes(band_mask),
        }
    )
    return pa.table({"pack": [pack(words)], "sums": [vectors.sum(axis=0)]})


def _unpack_centred_blocks(
    batches: Iterator[pa.RecordBatch], mean: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the word IDs, vectors and band mask of each `_pack_vector_block` row.

    Vectors are centred on `mean` and renormalized, which keeps them from all converging to the same direction.
    """
    for words in (unpack([packed]) for batch in batches for packed in batch["pack"]):
        vectors = normalize_rows(_from_bytes(words["vector"], float) - mean)
        yield words["number"].to_numpy(), vectors, _from_bytes(words["wanted"], bool)


def _to_bytes(matrix: np.ndarray) -> pa.Array:
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(np.ascontiguousarray(matrix))]
    )


def _from_bytes(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    array = rows.combine_chunks()
    width = rows.type.byte_width
    return np.frombuffer(
        array.buffers()[1].slice(array.offset * width, len(rows) * width), dtype
    ).reshape(len(rows), -1)
