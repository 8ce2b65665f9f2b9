"""Nearest-neighbour search over unit vectors, using an inverted file (IVF) index with one cell per centroid."""

import math
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64

from tallyweave.operators.ordering import top_k_per_group
from tallyweave.operators.packs import hash_bucket
from tallyweave.operators.skew import HotKeys
from tallyweave.session import Setting
from tallyweave.storage.scratch import Snapshot

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate limit on the number of candidate vector components that a task holds in memory.
SHARD_VALUES = Setting("spark.tallyweave.shardValues", 16_000_000)

PAIR_SCHEMA = "word string, similar_word string, similarity double"

# Approximate sample size per cell for fitting centroids, and the maximum number of cells.
_SAMPLED_PER_CELL, _MAX_CELLS = 48, 2048
_KMEANS_ITERATIONS = 8

_CHUNK_ROWS = 512
_WORDS_PER_CORE = 4096

# Float32 cosine similarities within this tolerance may swap order once recomputed exactly and rounded.
_TIE_TOLERANCE = 4e-6


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def fit_centroids(vectors: Snapshot, cell_size: int) -> np.ndarray:
    """Fit centroids for cells of about `cell_size` words, using spherical k-means on a bounded hash-based sample."""
    num_cells = min(math.ceil(vectors.count / cell_size), _MAX_CELLS)
    bucket_count = max(1, vectors.count // (num_cells * _SAMPLED_PER_CELL))
    bucket = hash_bucket(bucket_count, "word")
    sampled = (
        vectors.rows.filter(bucket == vectors.rows.agg(F.min(bucket)).first()[0])
        .select("vector")
        .toArrow()
    )
    sample = np.unique(as_matrix(sampled["vector"]).astype(np.float32), axis=0)
    centroids = np.random.default_rng(0).permutation(sample)[:num_cells]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.concatenate(
            [
                scores.argmax(axis=1)
                for scores in _centroid_similarities(sample, centroids)
            ]
        )
        sums = np.stack(
            [np.bincount(assignments, component) for component in sample.T], axis=1
        )
        centroids = normalize_rows(sums[np.unique(assignments)]).astype(np.float32)
    return centroids


def count_required_probes(
    centroids: np.ndarray, vectors: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Return how many of its nearest cells each vector must probe to find the matching row of `neighbours`."""
    scores = vectors @ centroids.T
    neighbour_cells = (neighbours @ centroids.T).argmax(axis=1, keepdims=True)
    return 1 + (scores > np.take_along_axis(scores, neighbour_cells, axis=1)).sum(
        axis=1
    )


def find_candidate_neighbours(
    vectors: DataFrame, centroids: np.ndarray, nprobe: int, k: int, block_size: int
) -> DataFrame:
    """Return candidate pairs that include each word's `k` nearest neighbours within its `nprobe` nearest cells.

    Cells are hash-partitioned into shards. Each task loads one shard and streams a subset of the query words
    against it, so a query vector is shuffled once per shard, regardless of how many cells it probes.
    """

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells, thresholds = [], []
            for scores in _centroid_similarities(as_matrix(batch["vector"]), centroids):
                cells.append(scores.argmax(axis=1))
                thresholds.append(
                    np.partition(scores, -nprobe, axis=1)[:, -nprobe] - _TIE_TOLERANCE
                )
            columns = [
                *batch.columns,
                np.concatenate(cells),
                np.concatenate(thresholds),
            ]
            yield pa.record_batch(columns, ["word", "vector", "cell", "bar"])

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidate_batches, shard = [], None
        for batch in batches:
            if batch["asks"].false_count:
                candidate_batches.append(batch.filter(pc.invert(batch["asks"])))
            if candidate_batches and batch["asks"].true_count:
                candidate_batches, shard = [], _Shard(
                    pa.concat_batches(candidate_batches), centroids, block_size
                )
            if shard:
                yield shard.nearest(batch.filter(batch["asks"]), k)

    spark = vectors.sparkSession
    indexed = Snapshot(
        vectors.mapInArrow(
            assign_cells, "word string, vector array<double>, cell bigint, bar float"
        )
    )
    num_shards = math.ceil(
        indexed.count * centroids.shape[1] / SHARD_VALUES.value(spark)
    )
    replicas = math.ceil(
        min(spark.sparkContext.defaultParallelism, indexed.count / _WORDS_PER_CORE)
        / num_shards
    )

    # Ties are broken by word order, so among identical vectors only the first k + 1 words can be nearest neighbours.
    hashed = indexed.rows.withColumn(
        "spot", xxhash64(col("vector").cast("array<float>"))
    )
    hot_keys = HotKeys.detect(indexed.rows, "cell", indexed.count)
    candidates = hot_keys.salt(top_k_per_group(hashed, "spot", ["word"], k + 1), "cell")
    offset = hash_bucket(num_shards, *hot_keys.join_columns("cell")) * replicas
    replica = hash_bucket(replicas, "word")
    candidate_partitions = explode(sequence(offset, offset + replicas - 1)).alias(
        "task"
    )
    query_partitions = explode(
        sequence(replica, lit(num_shards * replicas - 1), lit(replicas))
    )
    replicated = candidates.select(
        *indexed.rows.columns, lit(False).alias("asks"), candidate_partitions
    )
    combined = replicated.union(indexed.rows.select("*", lit(True), query_partitions))
    partitioned = combined.repartitionById(
        num_shards * replicas, col("task").cast("int")
    )
    return partitioned.sortWithinPartitions("asks", "cell", "word").mapInArrow(
        search_shard, PAIR_SCHEMA
    )


class _Shard:
    """Candidate vectors sorted by `cell` and split into blocks that never span cells."""

    def __init__(
        self, candidates: pa.RecordBatch, centroids: np.ndarray, block_size: int
    ):
        self._words = candidates["word"]
        self._exact = as_matrix(candidates["vector"])
        cells, starts = np.unique(candidates["cell"].to_numpy(), return_index=True)
        self._blocks = [
            (centroids[cell], indices[0], self._exact[indices].T.astype(np.float32))
            for cell, (start, end) in zip(cells, pairwise([*starts, len(candidates)]))
            for indices in np.array_split(
                np.arange(start, end), max(1, (end - start) // block_size)
            )
        ]

    def nearest(self, queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each query's top `k + 1` candidates (one may be a self-match), plus up to `k + 1` ties.

        A query probes cells whose centroid similarity is at least its `bar`. Selection uses float32, scoring float64.
        """
        vectors = as_matrix(queries["vector"])
        limit = 2 * (k + 1)
        vectors_f32 = vectors.astype(np.float32)
        thresholds = queries["bar"].to_numpy()
        best = np.full((len(queries), limit), -np.inf, np.float32)
        indices = np.zeros((len(queries), limit), np.int64)
        for centroid, start, block in self._blocks:
            for rows in _chunks(np.flatnonzero(vectors_f32 @ centroid >= thresholds)):
                scores = vectors_f32[rows] @ block
                can_improve = scores.max(axis=1) >= best[rows, k] - _TIE_TOLERANCE
                rows = rows[can_improve]
                scores = scores[can_improve]
                block_indices = np.argpartition(
                    scores, -min(limit, block.shape[1]), axis=1
                )[:, -limit:]
                merged = np.hstack(
                    [best[rows], np.take_along_axis(scores, block_indices, axis=1)]
                )
                order = np.argsort(-merged, axis=1)[:, :limit]
                best[rows] = np.take_along_axis(merged, order, axis=1)
                indices[rows] = np.take_along_axis(
                    np.hstack([indices[rows], start + block_indices]), order, axis=1
                )
        query_indices, ranks = np.nonzero(
            np.isfinite(best) & (best >= best[:, [k]] - _TIE_TOLERANCE)
        )
        match_indices = indices[query_indices, ranks]
        pairs = {
            "word": queries["word"].take(query_indices),
            "similar_word": self._words.take(match_indices),
        }
        return pa.record_batch(
            pairs
            | {
                "similarity": np.vecdot(
                    vectors[query_indices], self._exact[match_indices]
                )
            }
        )


def _centroid_similarities(
    matrix: np.ndarray, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    return (chunk.astype(np.float32) @ centroids.T for chunk in _chunks(matrix))


def _chunks(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + _CHUNK_ROWS] for start in range(0, len(rows), _CHUNK_ROWS)
    )
