"""Connected components of a graph given as edges between integer node IDs."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from tallyweave.llm.arrays import coalesce_batches, splitmix64, columns_to_numpy
from tallyweave.operators.skew import lookup_join
from tallyweave.storage.scratch import Snapshot

LINKS_PER_TASK = 500_000


class ConnectedComponents:
    """Incremental connected components, persisted in shared storage as a chain of node-to-label mappings.

    At each level, every task contracts a bounded subset of the edges. Each node then takes the label with the
    lowest pseudo-random rank that any task proposed for it, and the remaining edges move to the next level.
    """

    def __init__(self, links_per_task: int = LINKS_PER_TASK):
        self._links_per_task = links_per_task
        self._levels: list[Snapshot] = []

    def add(self, edges: DataFrame) -> None:
        """Merge the components of each edge's endpoints, `one` and `other`."""
        remaining = Snapshot(_contract_links(edges, self._levels))
        while remaining.count:
            self._levels.append(Snapshot(self._contracted(remaining)))
            remaining = remaining.advance(
                _contract_links(remaining.rows, self._levels[-1:]).distinct()
            )
        remaining.discard()

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add a `label` column holding the representative node of the component that contains each `node`."""
        return _relabel_nodes(
            df.withColumn("label", col("node")), "label", self._levels
        )

    def _contracted(self, edges: Snapshot) -> DataFrame:
        seed = len(self._levels)
        batch_bytes = 16 * self._links_per_task

        def contract_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches, batch_bytes):
                endpoints = columns_to_numpy(batch, "one", "other")
                nodes, endpoint_idx, degrees = np.unique(
                    endpoints, return_inverse=True, return_counts=True
                )
                ranks = splitmix64(splitmix64(nodes) + seed).view(np.int64)
                rank_order = np.argsort(ranks)
                root_idx = rank_order[
                    _find_component_roots(
                        *np.argsort(rank_order)[endpoint_idx], len(nodes)
                    )
                ]
                columns = [
                    nodes[rank_order],
                    degrees[rank_order],
                    nodes[root_idx],
                    ranks[root_idx],
                ]
                yield pa.record_batch(columns, ["node", "degree", "name", "rank"])

        partitioned = edges.rows.repartition(
            math.ceil(edges.count / self._links_per_task)
        )
        candidates = partitioned.mapInArrow(
            contract_partition, "node bigint, degree bigint, name bigint, rank bigint"
        )
        return candidates.groupBy("node").agg(
            min_by("name", "rank").alias("name"), F.sum("degree").alias("degree")
        )


def _find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's component, using root hooking and pointer jumping."""
    parents = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return parents


def _contract_links(edges: DataFrame, levels: list[Snapshot]) -> DataFrame:
    relabelled = _relabel_nodes(_relabel_nodes(edges, "one", levels), "other", levels)
    return relabelled.filter(col("one") != col("other")).select("one", "other")


def _relabel_nodes(df: DataFrame, column: str, levels: list[Snapshot]) -> DataFrame:
    for level in levels:
        labels = level.rows.withColumnRenamed("node", column)
        joined = lookup_join(df, labels, column, "left", level.count, matches="degree")
        df = joined.withColumn(column, coalesce("name", column)).drop("name", "degree")
    return df
