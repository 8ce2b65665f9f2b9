"""Exact top-k maximum inner product search using cover trees.

The top level of the data tree is distributed: every vector is assigned to the cell of its nearest pivot,
and each cell has a covering radius. A query first probes its home cell, the one with the highest-scoring
pivot. The k-th score found there is used to prune the other cells. Within a cell, queries and vectors are
split into blocks of bounded size, and each block runs a dual-tree search of its queries against its data.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    forall,
    lit,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tallyweave.llm.arrays import (
    groups,
    columns_to_numpy,
    sizes_to_segment_ids,
    concat_ranges,
)
from tallyweave.llm.cover_tree import (
    CoverTree,
    DualTreeSearch,
    inner_product_error_bound,
)
from tallyweave.operators.ordering import top_k_per_group
from tallyweave.operators.skew import TILE, tiles
from tallyweave.session import shuffle_partitions
from tallyweave.storage.scratch import Snapshot

BLOCK_ROWS = 4096
MAX_CELLS = 4096

_ROWS_PER_PRODUCT = 512


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    block_rows: int = BLOCK_ROWS,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Return up to `k` highest-scoring vectors per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns. Vectors with the query's own id are excluded, and
    ties are broken by the smaller id. Integer components give exact integer scores, and the job fails
    if those could overflow 64 bits. Rows with a null id, a null vector, or a null or non-finite component
    are ignored. Shorter vectors are zero-padded. Duplicate vectors count as separate candidates,
    and queries with the same id share one ranking.

    The pivots are a sample of at most `max_cells` vectors. They affect performance but not the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    component_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, vectors)
    ]
    element_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in component_types)
        else "double"
    )
    valid_vectors = _filter_valid_vectors(vectors, element_type)
    valid_queries = Snapshot(
        _filter_valid_vectors(queries, element_type).distinct()
    ).rows
    index = _CellIndex(valid_vectors, block_rows, max_cells)

    home_matches = Snapshot(
        index.search(valid_queries.withColumn("floor", lit(-math.inf)), k, at_home=True)
    ).rows
    min_scores = home_matches.filter(col("place") == k).select(
        col("query_id").alias("vec_id"), col("score").alias("floor")
    )
    min_score = coalesce(col("floor").cast("double"), lit(-math.inf))
    other_matches = index.search(
        valid_queries.join(min_scores, "vec_id", "left").withColumn("floor", min_score),
        k,
        at_home=False,
    )
    top_matches = _top_k_per_query(home_matches.union(other_matches).drop("place"), k)
    return top_matches.select(
        "query_id", col("place").cast("int").alias("rank"), "vec_id", "score"
    )


class _CellIndex:
    """A materialized index that assigns each vector to the cell of its nearest pivot."""

    def __init__(self, vectors: DataFrame, block_rows: int, max_cells: int):
        self._block_rows = block_rows
        self._number = vectors.schema["embedding"].dataType.elementType.simpleString()
        num_cells = min(max_cells, math.ceil(2 * vectors.count() / block_rows))
        sample = (
            vectors.orderBy(xxhash64("vec_id", "embedding")).limit(num_cells).toArrow()
        )
        pivots = (
            _to_padded_matrix(sample["embedding"].combine_chunks()).astype(float)
            if num_cells
            else np.zeros((1, 1))
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, points, centres in _align_with_pivots(batches, pivots):
                cell = (np.square(centres).sum(axis=1) - 2 * points @ centres.T).argmin(
                    axis=1
                )
                distance = np.linalg.norm(points - centres[cell], axis=1)
                yield batch.append_column("cell", pa.array(cell)).append_column(
                    "distance", pa.array(distance)
                )

        self._data = Snapshot(
            vectors.mapInArrow(
                assign_cells, f"{self._vector_schema}, cell bigint, distance double"
            )
        ).rows
        self._pivots = pivots
        self._radii = np.zeros(len(pivots))
        self._sizes = np.zeros(len(pivots), np.int64)
        for cell, radius, size in (
            self._data.groupBy("cell").agg(F.max("distance"), count("*")).collect()
        ):
            self._radii[cell], self._sizes[cell] = radius, size

    @property
    def _vector_schema(self) -> str:
        return f"vec_id bigint, embedding array<{self._number}>"

    def search(self, queries: DataFrame, k: int, at_home: bool) -> DataFrame:
        """Return each query's top `k` matches that score at least its `floor`.

        Searches the query's home cell if `at_home` is true, and the remaining cells otherwise.
        """

        def search_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in groups(batches, ["cell", *TILE]):
                ids, min_scores, is_query = columns_to_numpy(
                    block, "vec_id", "floor", "is_query"
                )
                if is_query.any() and not is_query.all():
                    matrix = _to_padded_matrix(block["embedding"])
                    query_ids = ids[is_query]
                    data_ids = ids[~is_query]
                    query_tree = CoverTree(matrix[is_query])
                    data_tree = CoverTree(matrix[~is_query])
                    matches = DualTreeSearch(
                        query_tree,
                        query_ids,
                        min_scores[is_query],
                        data_tree,
                        data_ids,
                        k,
                    )
                    columns = [
                        query_ids[matches.query_rows],
                        data_ids[matches.data_rows],
                        matches.scores,
                    ]
                    yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

        probes = self._visits(queries, at_home)
        # Safe to broadcast: one row per cell, so at most `max_cells` rows.
        cell_counts = broadcast(
            Snapshot(
                probes.groupBy("cell", "cell_size").agg(count("*").alias("visitors"))
            ).rows
        )
        query_rows = probes.join(cell_counts, ["cell", "cell_size"]).withColumn(
            "is_query", lit(True)
        )
        data_rows = (
            self._data.drop("distance")
            .join(cell_counts, "cell")
            .withColumn("is_query", lit(False))
        )
        left, right = tiles(
            query_rows,
            data_rows,
            "visitors",
            "cell_size",
            (self._block_rows, self._block_rows),
        )
        blocks = left.unionByName(right, allowMissingColumns=True).drop(
            "visitors", "cell_size"
        )
        partitioned = blocks.repartition(
            shuffle_partitions(blocks.sparkSession), "cell", *TILE
        )
        schema = f"query_id bigint, vec_id bigint, score {self._number}"
        return _top_k_per_query(
            partitioned.sortWithinPartitions("cell", *TILE).mapInArrow(
                search_blocks, schema
            ),
            k,
        )

    def _visits(self, queries: DataFrame, at_home: bool) -> DataFrame:
        """Return one row for each query and `cell` it must probe, along with the `cell_size`."""
        pivots = self._pivots
        radii = self._radii
        sizes = self._sizes

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, points, centres in _align_with_pivots(batches, pivots):
                scores = np.where(sizes > 0, points @ centres.T, -np.inf)
                is_home = np.arange(len(centres)) == scores.argmax(
                    axis=1, keepdims=True
                )
                norms = np.linalg.norm(points, axis=1, keepdims=True)
                upper_bounds = scores + inner_product_error_bound(
                    norms, 0.0, np.linalg.norm(centres, axis=1), radii
                )
                should_probe = (
                    (is_home == at_home)
                    & (sizes > 0)
                    & (upper_bounds >= batch["floor"].to_numpy()[:, None])
                )
                for cell in np.flatnonzero(should_probe.any(axis=0)):
                    cell_queries = batch.filter(should_probe[:, cell])
                    cell_columns = [
                        pa.repeat(int(value), len(cell_queries))
                        for value in (cell, sizes[cell])
                    ]
                    yield pa.record_batch(
                        [*cell_queries.columns, *cell_columns],
                        [*batch.column_names, "cell", "cell_size"],
                    )

        return queries.mapInArrow(
            route_queries,
            f"{self._vector_schema}, floor double, cell bigint, cell_size bigint",
        )


def _filter_valid_vectors(vectors: DataFrame, element_type: str) -> DataFrame:
    is_finite = forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & is_finite)
    return valid_vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(matches, "query_id", [desc("score"), "vec_id"], k)


def _align_with_pivots(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray
) -> Iterator[tuple]:
    """Yield small batch slices with their vectors and the `pivots` as float matrices of equal width."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_PRODUCT):
            batch_slice = batch.slice(start, _ROWS_PER_PRODUCT)
            points = _to_padded_matrix(
                batch_slice["embedding"], pivots.shape[1]
            ).astype(float)
            yield batch_slice, points, np.pad(
                pivots, ((0, 0), (0, points.shape[1] - pivots.shape[1]))
            )


def _to_padded_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """Convert `vectors` to a zero-padded matrix with one row per vector."""
    sizes = vectors.value_lengths().to_numpy()
    components = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), sizes.max(initial=min_width)), components.dtype)
    matrix[sizes_to_segment_ids(sizes), concat_ranges(0, sizes)] = components
    if (
        matrix.dtype.kind == "i"
        and np.square(matrix, dtype=float).sum(axis=1).max(initial=0) >= 2.0**63
    ):
        raise ValueError(
            "a vector is so long that its inner products may not fit 64 bits"
        )
    return matrix
