"""Classifiers that predict file topics and patent fields from partial, manually assigned labels.

Scores are summed as integers, so the sums do not depend on row order and predictions are
deterministic across runs.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    log1p,
    lower,
    regexp_replace,
    struct,
)

from tallyweave.functions.columns import total
from tallyweave.graph.adjacency import Adjacency, Columns, stored, strongest
from tallyweave.graph.links import CitationGraph, to_bidirectional_edges, in_small_tasks
from tallyweave.learning.bags import BagOfWords
from tallyweave.learning.labels import Labels
from tallyweave.operators.ordering import add_row_numbers
from tallyweave.operators.skew import HotKeys, lookup_join
from tallyweave.operators.words import word_count
from tallyweave.storage.scratch import Snapshot

_TERM_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"

# Fixed-point scale: weights are stored in thousandths.
_UNIT = 1000

# Pseudocount added to each word's corpus frequency, to dampen the evidence from rare words.
_BACKGROUND_PRIOR = 3

# Maximum vote weight of a predicted label, relative to a training label.
_PSEUDO_LABEL_WEIGHT = 0.5


def classify_files(
    lines: DataFrame, topics: Labels, half_weight_words: int = 1000
) -> DataFrame:
    """Return a `predicted_topic` for every `file_name` in `lines`.

    Uses multinomial naive Bayes, interpolating each topic's word distribution equally with that of all
    topics. Only words observed in a topic need a weight, so the model is a sparse table of any size and
    scoring is a join. Files with only out-of-vocabulary words fall back to the most frequent topic.

    All words in a training file contribute, but longer files are downweighted so that no single file
    dominates a topic. Words in a file of length `half_weight_words` have half weight.
    """
    files = Snapshot(lines.select("file_name").distinct()).rows
    normalized = lines.select(
        "file_name", regexp_replace(lower("line"), _TERM_SEPARATOR, " ").alias("line")
    )
    bags = BagOfWords(word_count(normalized, by=["file_name"]))
    weights = _topic_weights(bags, topics.training(files), half_weight_words)
    weighted_counts = bags.common_words.join(bags.counts, weights, "word")
    votes = weighted_counts.select(
        "file_name", "label", (col("frequency") * col("weight")).alias("votes")
    )
    return _join_predictions(
        files, _select_top_labels(votes, "file_name"), topics, "predicted_topic"
    )


@in_small_tasks
def classify_patents(graph: CitationGraph, fields: Labels) -> DataFrame:
    """Return a `predicted_field` for every patent in the graph, using label propagation.

    Training patents keep their label. The rest take the weighted vote of their neighbours, iterating
    until no new patents are labelled. Votes are downweighted for nodes with a high degree or low
    confidence in their own label. Unreachable patents fall back to the most frequent field.
    """
    graph = graph.numbered
    patents = graph.ids.selectExpr("id AS patent")
    seeds = Snapshot(
        fields.training(patents).toDF("id", "field").join(graph.ids, "id").drop("id")
    )
    codes = Snapshot(
        add_row_numbers(seeds.rows.select("field").distinct(), ["field"], "code")
    )
    hot_fields = HotKeys.detect(seeds.rows, "field", seeds.count)
    seed_codes = hot_fields.join(seeds.rows, codes.rows, "field").select(
        "patent", col("code").alias("given")
    )
    weights = graph.degrees.select(
        "patent", (_UNIT * F.pow(col("citers") + col("refs"), -0.25)).alias("voice")
    )

    def build_votes(
        nodes: Columns, predicted: np.ndarray, confidence: np.ndarray
    ) -> Columns:
        """Compute each node's vote. `label` is the 1-based sorted field code minus 1; unlabelled nodes do not vote."""
        is_seed = nodes["given"] > 0
        weight = np.ceil(
            nodes["voice"]
            * np.where(is_seed, 1.0, _PSEUDO_LABEL_WEIGHT * confidence**2)
        ).astype(np.int64)
        label = np.where(is_seed, nodes["given"], predicted) - 1
        return {
            "label": label,
            "weight": weight,
            "reached": np.count_nonzero(label >= 0),
        }

    def update_labels(nodes: Columns, votes: Columns) -> Columns:
        top = strongest(votes["place"], votes["weight"])
        indices = votes["place"][top]
        predicted = np.zeros_like(nodes["node"])
        confidence = np.zeros(len(nodes["node"]))
        predicted[indices] = votes["label"][top] + 1
        confidence[indices] = (
            votes["weight"][top] / np.bincount(votes["place"], votes["weight"])[indices]
        )
        return build_votes(nodes, predicted, confidence)

    with Adjacency(
        to_bidirectional_edges(graph.links, "citing", "cited"),
        graph.num_patents,
        2 * graph.num_links,
    ) as adj:
        node_attrs = weights.join(seed_codes, "patent", "left").fillna(0)
        zero = np.zeros(1, np.int64)
        state = initial = stored(
            adj.state(lambda nodes: nodes | build_votes(nodes, zero, zero), node_attrs),
            "reached",
        )
        static_attrs, num_labelled = (
            initial.rows.filter(col("name").isin("voice", "given")),
            -1,
        )
        while state.metrics["reached"] > num_labelled:
            num_labelled = state.metrics["reached"]
            updated = adj.tally(
                state.rows.union(static_attrs),
                ["label", "weight"],
                update_labels,
                ["voice", "given"],
            )
            state = (
                stored(updated, "reached")
                if state is initial
                else state.advance(updated)
            )
        predicted_codes = adj.rows(state.rows, "label bigint").selectExpr(
            "patent", "label + 1 AS code"
        )
    predictions = graph.named(
        lookup_join(predicted_codes, codes.rows, "code", "inner", codes.count)
    )
    return _join_predictions(
        patents,
        predictions.selectExpr("patent", "field AS label"),
        fields,
        "predicted_field",
    )


def _topic_weights(
    bags: BagOfWords, training_labels: DataFrame, half_weight_words: int
) -> DataFrame:
    """Compute `weight` = ln(1 + P(word | topic) / P(word)) for each `word` and `label`."""
    examples = bags.long_files.join(
        bags.counts, training_labels.join(bags.files, "file_name"), "file_name"
    )
    scale = half_weight_words / (half_weight_words + col("length"))
    weighted_count = F.sum(ceil(_UNIT * scale * col("frequency"))).alias("mass")
    counts = Snapshot(
        examples.groupBy("word", "label").agg(weighted_count), mass=total("mass")
    )
    word_totals = counts.rows.groupBy("word").agg(F.sum("mass").alias("word_mass"))
    topic_totals = counts.rows.groupBy("label").agg(F.sum("mass").alias("topic_mass"))
    hot_topics = HotKeys.detect(counts.rows, "label", counts.count)
    joined = hot_topics.join(counts.rows, topic_totals, "label").join(
        word_totals, "word"
    )
    background_prob = (col("word_mass") + _UNIT * _BACKGROUND_PRIOR) / counts.metrics[
        "mass"
    ]
    weight = ceil(_UNIT * log1p(col("mass") / col("topic_mass") / background_prob))
    return joined.select("word", "label", weight.alias("weight"))


def _select_top_labels(votes: DataFrame, key: str) -> DataFrame:
    """Return the `label` with the most `votes` for each key, breaking ties by smallest label."""
    vote_totals = votes.groupBy(key, "label").agg(F.sum("votes").alias("votes"))
    top_label = F.min(struct((-col("votes")).alias("deficit"), "label"))["label"]
    return vote_totals.groupBy(key).agg(top_label.alias("label"))


def _join_predictions(
    items: DataFrame, predictions: DataFrame, labels: Labels, prediction_col: str
) -> DataFrame:
    label = coalesce("label", lit(labels.commonest(items)))
    return items.join(predictions, labels.key, "left").select(
        labels.key, label.alias(prediction_col)
    )
