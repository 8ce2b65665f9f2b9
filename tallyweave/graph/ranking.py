"""PageRank and HITS centrality scores for patents."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyweave.functions.columns import total
from tallyweave.graph.adjacency import Adjacency, Columns, stored
from tallyweave.graph.links import CitationGraph, in_small_tasks, link_degrees
from tallyweave.operators.citations import reverse_edges
from tallyweave.session import temporary_settings
from tallyweave.storage.scratch import Snapshot

# Assume only cycles remain once an iteration retains at least this fraction of the active nodes or links.
_PRUNING_STOP_RATIO = 0.97


@in_small_tasks
def pagerank(
    graph: CitationGraph,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    block_links: int = 250_000,
) -> DataFrame:
    """Compute each patent's PageRank `score`. Dangling nodes redistribute their score uniformly.

    That redistribution only rescales the solution, so the final normalization accounts for it. Each patent
    starts with a score of 1 and pushes `damping` times its residual (newly received score). Citations mostly
    point back in time, so residuals soon persist only through cycles. The many iterations those need run on the
    few links within and between cycles. Their outflow is propagated through the rest of the graph once, at the end.

    Converges when the remaining residual cannot increase any patent's score by a relative `tolerance`.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be in [0, 1) and tolerance above 0")
    graph = graph.numbered
    threshold = tolerance * (1 - damping) / 2

    def update_state(attrs: Columns, received: np.ndarray) -> Columns:
        residual = np.where(attrs["refs"] > 0, received, 0.0)
        contribution = damping * residual / np.maximum(attrs["refs"], 1)
        metrics = {"pending": residual.sum(), "senders": np.count_nonzero(residual)}
        return {
            "refs": attrs["refs"],
            "score": attrs.get("score", 0.0) + received,
            "share": contribution,
            **metrics,
        }

    def update_outside_cycles(attrs: Columns, received: np.ndarray) -> Columns:
        return update_state(attrs, received * attrs["beyond"])

    with Adjacency(
        graph.links.toDF("src", "dst"), graph.num_patents, graph.num_links
    ) as out_adj:

        def propagate(state: Snapshot, stop_ratio: float) -> Snapshot:
            """Push residuals until convergence, or until the active count is at least `stop_ratio` times the last."""
            prev_active = math.inf
            while (
                state.metrics["pending"] > threshold
                and state.metrics["senders"] < stop_ratio * prev_active
            ):
                prev_active = state.metrics["senders"]
                state = state.advance(
                    out_adj.spread(
                        state.rows, "share", np.add, update_state, ["refs", "score"]
                    )
                )
            return state

        initial = out_adj.state(
            lambda attrs: update_state(attrs, np.ones(len(attrs["refs"]))),
            graph.degrees.drop("citers"),
        )
        state = propagate(stored(initial, "pending", "senders"), _PRUNING_STOP_RATIO)
        if state.metrics["pending"] > threshold:
            nodes = out_adj.rows(state.rows, "refs bigint, score double, share double")
            nodes = nodes.withColumn(
                "fresh", col("share") * col("refs") / damping
            ).drop("share")
            active_links = Snapshot(
                out_adj.edges_from(state.rows, "share").toDF("citing", "cited")
            )
            gains = _propagate_through_cycles(
                graph,
                active_links,
                nodes.filter("fresh > 0"),
                damping,
                threshold,
                block_links,
            )
            updated_nodes = nodes.join(gains, "patent", "left").selectExpr(
                "patent",
                "refs",
                "score - fresh AS score",
                "fresh + nvl(gain, 0) AS fresh",
                "isnull(gain) AS beyond",
            )
            state = state.advance(
                out_adj.state(
                    lambda attrs: attrs | update_state(attrs, attrs["fresh"]),
                    updated_nodes,
                )
            )
            outflow = out_adj.spread(
                state.rows,
                "share",
                np.add,
                update_outside_cycles,
                ["refs", "score", "beyond"],
            )
            state = propagate(state.advance(outflow), math.inf)
        scores = graph.named(out_adj.rows(state.rows, "score double"))
    return _normalize_scores(Snapshot(scores, total=total("score")))


@in_small_tasks
def hubs_and_authorities(graph: CitationGraph, iterations: int = 10) -> DataFrame:
    """Compute each patent's `authority` and `hub` scores with `iterations` iterations of Kleinberg's HITS.

    An authority is cited by good hubs, and a hub cites good authorities. Each score column sums to 1.
    Normalization commutes with summation, so one snapshot covers both the hub and authority updates.
    """
    if iterations < 1:
        raise ValueError("at least one iteration is needed")
    graph = graph.numbered
    size = graph.num_patents, graph.num_links

    def sum_neighbour_scores(
        adjacency: Adjacency, scores: DataFrame, scale: float = 1.0
    ) -> DataFrame:
        return adjacency.spread(
            scores,
            "score",
            np.add,
            lambda _, received: {"score": received / (scale or 1.0)},
        )

    def normalize(scores: Snapshot, output_col: str) -> DataFrame:
        df = out_adj.rows(scores.rows, "score double", where="score")
        return df.select(
            "patent", (col("score") / scores.metrics["score"]).alias(output_col)
        )

    out_adj = Adjacency(graph.links.toDF("src", "dst"), *size)
    in_adj = Adjacency(reverse_edges(graph.links), *size)
    with out_adj, in_adj:
        initial_scores = out_adj.state(
            lambda attrs: {"score": np.ones_like(attrs["node"])}
        )
        authorities = stored(sum_neighbour_scores(out_adj, initial_scores), "score")
        for _ in range(iterations - 1):
            hub_scores = sum_neighbour_scores(
                in_adj, authorities.rows, authorities.metrics["score"]
            )
            authorities = authorities.advance(sum_neighbour_scores(out_adj, hub_scores))
        hubs = stored(sum_neighbour_scores(in_adj, authorities.rows), "score")
    return graph.named(
        normalize(authorities, "authority")
        .join(normalize(hubs, "hub"), "patent", "full")
        .fillna(0.0)
    )


def _propagate_through_cycles(
    graph: CitationGraph,
    links: Snapshot,
    active_nodes: DataFrame,
    damping: float,
    threshold: float,
    block_links: int,
) -> DataFrame:
    """Push the residuals (`fresh`) of `active_nodes` and return the `gain` of each `patent` that may reach a cycle.

    Prunes sink nodes from the active `links` while that is worthwhile, since no score flows back from a sink.
    Tasks process blocks of `block_links` links and iterate locally for as long as propagation stays in the block.
    """
    prev_count = math.inf
    while block_links // 2 < links.count < _PRUNING_STOP_RATIO * prev_count:
        citers = links.rows.select(col("citing").alias("patent")).distinct()
        prev_count = links.count
        links = links.advance(graph.attach(links.rows, citers, "cited", "semi"))
    nodes = Snapshot(
        link_degrees(links.rows)
        .selectExpr("patent", "refs AS inner_refs")
        .join(active_nodes, "patent")
    ).rows
    enriched_links = graph.attach(
        links.rows, nodes, "citing", refs="refs", inner_refs="inner_refs", fresh="fresh"
    )
    active_links = Snapshot(enriched_links, pending=total(col("fresh") / col("refs")))
    deltas = []
    while not deltas or active_links.metrics["pending"] > threshold:
        blocks = active_links.rows.coalesce(active_links.count // block_links + 1)
        with temporary_settings(
            graph.spark,
            {"spark.sql.execution.arrow.maxRecordsPerBatch": str(block_links)},
        ):
            deltas.append(Snapshot(_propagate_scores(blocks, damping, threshold)))
        active_links = active_links.advance(
            graph.attach(
                active_links.rows.drop("fresh"),
                deltas[-1].rows,
                "citing",
                fresh="fresh",
            )
        )
    gains = (
        Snapshot.union(deltas)
        .select("patent", "score")
        .union(nodes.selectExpr("patent", "0D"))
    )
    return gains.groupBy("patent").agg(F.sum("score").alias("gain"))


def _propagate_scores(links: DataFrame, damping: float, threshold: float) -> DataFrame:
    """Push residuals along `links`, returning the `score` gain and new residual (`fresh`) per cited `patent`."""

    def push_residuals(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            ids = pa.concat_arrays(
                [block["cited"], block["citing"]]
            ).dictionary_encode()
            (cited, citing), out_degrees = (
                ids.indices.to_numpy().reshape(2, -1),
                block["refs"].to_numpy(),
            )
            weights = damping / out_degrees
            num_cited = cited.max() + 1
            received = np.bincount(cited, weights * block["fresh"].to_numpy())
            # A receiving node whose outgoing links are all in this block can push its residual immediately.
            is_local = (citing < num_cited) & (
                np.bincount(citing)[citing] == block["inner_refs"].to_numpy()
            )
            cited = cited[is_local]
            citing = citing[is_local]
            weights = weights[is_local]
            score = received
            while (
                contributions := weights * received[citing]
            ).sum() > damping * threshold / 2:
                received = np.bincount(cited, contributions, num_cited)
                score = score + received
            residual = np.where(
                np.bincount(citing, minlength=num_cited) > 0, received, score
            )
            yield pa.record_batch(
                [ids.dictionary[:num_cited], score, residual],
                ["patent", "score", "fresh"],
            )

    by_patent = links.mapInArrow(
        push_residuals, "patent bigint, score double, fresh double"
    ).groupBy("patent")
    return by_patent.agg(F.sum("score").alias("score"), F.sum("fresh").alias("fresh"))


def _normalize_scores(scores: Snapshot) -> DataFrame:
    return scores.rows.withColumn("score", col("score") / scores.metrics["total"])
