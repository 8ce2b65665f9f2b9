"""Near-duplicate detection using an exact Jaccard similarity join over parity sketches (see `parity_sketch`).

1. Prefilter all texts to those that may have a match. Identical texts are collapsed into one node.
2. Bucket nodes by sketch block key within each size band. The most central node in a bucket is its leader,
   and a leader forms a star with all the nodes in its buckets. Any two similar nodes share at least one star.
3. Compare each node with its closest leader. This resolves a typical group in linear time.
4. For stars that still span multiple components, compare the nodes outside the largest component with all
   members by Hamming distance, tile by tile. Each node emits its top-k candidates, with k growing each
   round, until no cross-component pair is left unchecked.

A pair becomes an edge only after passing the Hamming distance filter and verification on the exact shingle sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    shiftleft,
    size,
    struct,
    try_element_at,
    zip_with,
)

from tallyweave.functions.columns import total
from tallyweave.llm.arrays import (
    SLICE_BYTES,
    coalesce_batches,
    groups,
    columns_to_numpy,
    sizes_to_offsets,
    slices,
)
from tallyweave.llm.block_sieve import find_candidates
from tallyweave.llm.columns import (
    HEAVY_ROW,
    WORD,
    select_with_row_struct,
    digest,
    id_order,
    row_id,
    text_or_empty,
)
from tallyweave.llm.components import ConnectedComponents
from tallyweave.llm.parity_sketch import Similarity
from tallyweave.llm.workers import map_batches, limit_arrow_batch_size
from tallyweave.operators.ordering import top_k_per_group
from tallyweave.operators.skew import TILE, TILE_ROWS, HotKeys, lookup_join, tiles
from tallyweave.session import shuffle_partitions
from tallyweave.storage.scratch import Snapshot

_INITIAL_CANDIDATE_LIMIT = 4
_CANDIDATE_GROWTH_FACTOR = 8

_SKETCH_SCHEMA = "node bigint, shared map<tinyint, bigint>, band tinyint, size bigint, bits array<bigint>, keys array<bigint>"


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one row per document with `doc_id`, `n_shingles`, `component_id` and `group_size`.

    `component_id` is the smallest id in the document's connected component of similar texts, including its
    own, or null if all those ids are null. Null texts and texts without words form singleton groups. Duplicate
    rows that contain words are similar to each other. Sharing an id is not enough to link two rows.
    """

    @arrow_udf("bigint")
    def count_shingles(texts: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"text": texts})], "text")
        sizes = [similarity.hashed_shingles(batch["text"])[1] for batch in batches]
        return pa.array(np.concatenate([np.empty(0, np.int64), *sizes]))

    grouped = _group_similar_texts(docs, similarity)
    shingle_counts = docs.select(
        "doc_id", _text_digest(), count_shingles(text_or_empty()).alias("n_shingles")
    )
    return lookup_join(
        shingle_counts, grouped.rows, "digest", "left", grouped.count, matches="copies"
    ).select(
        "doc_id",
        "n_shingles",
        coalesce("keeper.doc_id", "doc_id").alias("component_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one unchanged row per group from `find_near_duplicate_groups`, choosing the smallest id."""
    grouped = _group_similar_texts(docs, similarity)
    keyed = select_with_row_struct(docs, _text_digest())
    joined = lookup_join(
        keyed, grouped.rows, "digest", "left", grouped.count, matches="copies"
    )
    is_canonical = (col("digest") == col("keeper.digest")) & col(
        "row.doc_id"
    ).eqNullSafe(col("keeper.doc_id"))
    canonical = joined.filter(is_canonical).dropDuplicates(["digest"])
    return (
        joined.filter(col("keeper").isNull())
        .select("row.*")
        .union(canonical.select("row.*"))
    )


def _text_digest() -> Column:
    return digest(text_or_empty()).alias("digest")


def _group_similar_texts(docs: DataFrame, similarity: Similarity) -> Snapshot:
    """Return `digest`, `copies`, and the group's `keeper` and `group_size` for each text in a multi-row group."""
    with limit_arrow_batch_size(docs.sparkSession):
        nodes = Snapshot(_build_candidate_nodes(docs, similarity))
        components = _SimilarityJoin(nodes.rows, similarity).components()
    labelled = Snapshot(
        components.labelled(nodes.rows.select("node", "digest", "doc_id", "copies"))
    )
    grouped = HotKeys.detect(
        labelled.rows, "label", labelled.count, HEAVY_ROW
    ).with_totals(
        labelled.rows,
        "label",
        keeper=F.min(id_order("digest")),
        group_size=F.sum("copies"),
    )
    return nodes.advance(
        grouped.filter(col("group_size") > 1).select(
            "digest", "copies", "keeper", "group_size"
        )
    )


def _build_candidate_nodes(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the distinct texts that pass the prefilter. `shared` maps each passing band to its overlap count."""
    texts = docs.select("doc_id", row_id(), text_or_empty().alias("text"))
    shared_by_band = map_from_entries(collect_list(struct("band", "shared"))).alias(
        "shared"
    )
    prefiltered = (
        find_candidates(texts.drop("doc_id"), similarity)
        .groupBy("row_id")
        .agg(shared_by_band)
    )
    candidates = Snapshot(prefiltered, entries=total(size("shared")))
    with_words = texts.filter(col("text").rlike(WORD))
    return (
        lookup_join(
            with_words,
            candidates.rows,
            "row_id",
            "inner",
            candidates.metrics["entries"],
        )
        .groupBy(_text_digest())
        .agg(
            F.min("doc_id").alias("doc_id"),
            count("*").alias("copies"),
            first("text").alias("text"),
            first("shared").alias("shared"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


class _SimilarityJoin:
    """Similarity self-join that finds edges between materialized `nodes`."""

    def __init__(self, nodes: DataFrame, similarity: Similarity):
        self._texts = nodes.select("node", col("text").cast("binary"))
        self._similarity = similarity
        self._sketches = Snapshot(_compute_sketches(nodes, similarity)).rows
        self._members = Snapshot(self._stars())

    def components(self) -> ConnectedComponents:
        """Compute the connected components of the similarity graph."""
        components = ConnectedComponents()
        components.add(self._confirmed(Snapshot(self._to_leaders())))
        limit = _INITIAL_CANDIDATE_LIMIT
        members = self._members
        while True:
            members = _find_unresolved_members(members, components)
            candidates = Snapshot(
                self._proposals(members.rows, limit), most=F.max("place")
            )
            if candidates.count:
                components.add(self._confirmed(candidates))
            if candidates.metrics["most"] != limit:
                return components
            limit *= _CANDIDATE_GROWTH_FACTOR

    def _stars(self) -> DataFrame:
        """Return one row per `node` and `star` (a `leader` and `band`), with the number of blocks linking them."""
        postings = self._sketches.select(
            explode("keys").alias("key"), "node", "band", "shared"
        )
        with_leader = HotKeys.detect(postings, "key", row_weight=HEAVY_ROW).with_totals(
            postings, "key", holders=count("*"), leader=F.max(struct("shared", "node"))
        )
        members = (
            with_leader.filter(col("holders") > 1)
            .groupBy(col("leader.node").alias("leader"), "band", "node")
            .count()
        )
        return members.withColumn("star", shiftleft("leader", 8) + col("band"))

    def _to_leaders(self) -> DataFrame:
        """Pair each node (`one`) with its most frequent leader (`other`), filtered by sketch Hamming distance."""
        followers = self._members.rows.filter(col("node") != col("leader")).groupBy(
            "node"
        )
        best_leader = F.max(struct("count", "leader", "band")).alias("best")
        pairs = Snapshot(followers.agg(best_leader).select("node", "best.*"))
        sketches = self._sketches.select("node", "band", "size", "bits")
        leader_sketches = sketches.toDF(
            "leader", "leader_band", "leader_size", "leader_bits"
        )
        hot_keys = HotKeys.detect(pairs.rows, "leader", pairs.count, HEAVY_ROW)
        joined = hot_keys.join(
            pairs.rows.join(sketches, ["node", "band"]), leader_sketches, "leader"
        )
        block_distances = zip_with(
            "bits", "leader_bits", lambda left, right: bit_count(left.bitwiseXOR(right))
        )
        distance = aggregate(
            block_distances, lit(0).cast("long"), lambda acc, x: acc + x
        )
        ratio = self._similarity.difference_ratio
        is_close = (
            distance * ratio.denominator
            <= (col("size") + col("leader_size")) * ratio.numerator
        )
        is_same_band = col("band") == col("leader_band")
        return (
            joined.filter(is_same_band & is_close)
            .select("node", "leader")
            .toDF("one", "other")
        )

    def _proposals(self, unresolved: DataFrame, limit: int) -> DataFrame:
        """Pair each node (`one`) with up to `limit` nearest nodes (`other`) from other components in its stars."""
        with_sketches = unresolved.join(
            self._sketches.select("node", "band", "size", "bits"), ["node", "band"]
        )
        spark = with_sketches.sparkSession
        queries = with_sketches.filter(col("label") != col("largest"))
        tile_rows = TILE_ROWS.value(spark)
        query_tiles, target_tiles = tiles(
            queries, with_sketches, "outsiders", "members", (tile_rows, tile_rows)
        )
        tiled = query_tiles.withColumn("asks", lit(True)).union(
            target_tiles.select(*query_tiles.columns, lit(False))
        )
        partitioned = tiled.repartition(
            shuffle_partitions(spark), "star", *TILE
        ).sortWithinPartitions("star", *TILE)
        similarity = self._similarity

        def generate_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            candidates = (
                _find_candidate_pairs(tile, similarity, limit)
                for tile in groups(batches, ["star", *TILE])
            )
            return coalesce_batches(filter(len, candidates), SLICE_BYTES)

        pairs = map_batches(
            partitioned, generate_candidates, "one bigint, other bigint, margin bigint"
        )
        distinct_pairs = pairs.groupBy("one", "other").agg(
            F.min("margin").alias("margin")
        )
        return top_k_per_group(distinct_pairs, "one", [desc("margin"), "other"], limit)

    def _confirmed(self, pairs: Snapshot) -> DataFrame:
        """Return the `pairs` whose exact shingle sets meet the similarity threshold."""
        similarity = self._similarity

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            cached_text, cached_shingles = None, set()
            for batch in slices(batches, "one_text"):
                is_similar = []
                for left_text, right_text in zip(
                    *columns_to_numpy(batch, "one_text", "other_text")
                ):
                    if right_text != cached_text:
                        cached_text = right_text
                        cached_shingles = similarity.shingles(right_text)
                    is_similar.append(
                        similarity.holds(
                            similarity.shingles(left_text), cached_shingles
                        )
                    )
                yield batch.select(["one", "other"]).filter(is_similar)

        with_left_text = pairs.rows.select("one", "other").join(
            self._texts.toDF("one", "one_text"), "one"
        )
        hot_keys = HotKeys.detect(pairs.rows, "other", pairs.count, HEAVY_ROW)
        with_both_texts = hot_keys.join(
            with_left_text, self._texts.toDF("other", "other_text"), "other"
        )
        return map_batches(with_both_texts, verify_pairs, "one bigint, other bigint")


def _find_unresolved_members(
    members: Snapshot, components: ConnectedComponents
) -> Snapshot:
    """Return the `members`, with `label`, of stars spanning multiple components. Resolved stars need no recheck."""
    members = members.advance(
        components.labelled(members.rows.select("star", "band", "node"))
    )
    stars = Snapshot(
        members.rows.groupBy("star", "label")
        .count()
        .groupBy("star")
        .agg(
            F.max(struct("count", "label"))["label"].alias("largest"),
            F.sum("count").alias("members"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter(col("outsiders") > 0)
    )
    return members.advance(
        lookup_join(
            members.rows, stars.rows, "star", "inner", stars.count, matches="members"
        )
    )


def _compute_sketches(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute `size`, `bits`, `keys` and the `shared` count for each node and band that passed the prefilter."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sketches = similarity.sketch(batch["text"])
            keys, counts = sketches.fullest_keys(overlap=1)
            yield pa.record_batch(
                {
                    "node": batch["node"].take(sketches.owners),
                    "shared": batch["shared"].take(sketches.owners),
                    "band": sketches.bands.astype(np.int8),
                    "size": sketches.sizes,
                    "bits": pa.ListArray.from_arrays(
                        sketches.offsets, sketches.bits.view(np.int64)
                    ),
                    "keys": pa.ListArray.from_arrays(sizes_to_offsets(counts), keys),
                }
            )

    sketches = map_batches(
        nodes.select("node", "shared", "text"), sketch_batches, _SKETCH_SCHEMA
    )
    return sketches.withColumn("shared", try_element_at("shared", "band")).filter(
        col("shared").isNotNull()
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, similarity: Similarity, limit: int
) -> pa.RecordBatch:
    """For each query node (`asks`), find up to `limit` nodes in other components within the Hamming distance bound."""
    nodes, labels, sizes, is_query = columns_to_numpy(
        tile, "node", "label", "size", "asks"
    )
    bits = tile["bits"].flatten().to_numpy().view(np.uint64).reshape(len(tile), -1)
    target_nodes = nodes[~is_query]
    target_labels = labels[~is_query]
    target_sizes = sizes[~is_query]
    target_bits = bits[~is_query]
    pairs = [np.empty((3, 0), np.int64)]
    for row in np.flatnonzero(is_query):
        distances = np.bitwise_count(target_bits ^ bits[row]).sum(
            axis=1, dtype=np.int64
        )
        margins = similarity.max_difference(target_sizes + sizes[row]) - distances
        candidates = np.flatnonzero((margins >= 0) & (target_labels != labels[row]))
        if len(candidates):
            top_k = candidates[np.argsort(-margins[candidates])[:limit]]
            pairs.append(
                np.stack(
                    [
                        np.full(len(top_k), nodes[row]),
                        target_nodes[top_k],
                        margins[top_k],
                    ]
                )
            )
    return pa.record_batch(
        list(np.concatenate(pairs, axis=1)), ["one", "other", "margin"]
    )
