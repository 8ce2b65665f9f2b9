"""Tests that the models recover known structure in synthetic data and generalize to held-out data."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tallyweave.graph.links import CitationGraph
from tallyweave.learning.classifiers import classify_files, classify_patents
from tallyweave.learning.labels import Labels
from tallyweave.learning.topics import discover_topics
from tallyweave.learning.word_vectors import nearest_words, word_vectors
from tallyweave.operators.words import word_count
from tallyweave.sources.dataset import EDGE_SCHEMA, load_table
from tests.helpers import assert_rows_equal, collect_sorted

LINE_SCHEMA = "file_name string, line string"
TOPICS = ("sea", "farm", "song")


def labels(spark, key_col, rows):
    return Labels(
        spark.createDataFrame(rows, f"{key_col} string, kind string, held_out boolean"),
        key_col,
        "kind",
    )


def make_topic_lines(spark):
    """Build a synthetic corpus in which each file mixes stop words with words from one topic."""
    rng = random.Random(5)

    def make_line(topic):
        return " ".join(
            rng.choice(["the", "of", *[f"{topic}-{rng.randrange(12)}"] * 4])
            for _ in range(40)
        )

    return spark.createDataFrame(
        [(f"{topic}-{n}", make_line(topic)) for topic in TOPICS for n in range(20)],
        LINE_SCHEMA,
    )


def get_topic(name):
    return name.partition("-")[0]


def test_files_without_known_words_default_to_majority_class(spark, as_if_large):
    texts = {
        "1": "Sail, sail! mast",
        "2": "plough barn",
        "3": "barn",
        "4": "MAST",
        "5": " ",
        "6": "unheard",
    }
    label_rows = [
        ("1", "sea", False),
        ("2", "farm", False),
        ("3", "farm", False),
        ("4", "song", True),
        ("5", None, False),
    ]
    unmatched_labels = [(name, "sea", False) for name in ("7", "8")]
    predictions = classify_files(
        spark.createDataFrame(texts.items(), LINE_SCHEMA),
        labels(spark, "file_name", label_rows + unmatched_labels),
    )
    assert_rows_equal(
        predictions, zip(texts, ["sea", "farm", "farm", "sea", "farm", "farm"])
    )


def test_length_weighting_applies_to_short_and_long_files(spark):
    texts = {
        "1": "both " * 50,
        "2": "sail",
        "3": "both",
        "4": "barn",
        "5": "both",
        "asked": "both",
    }
    train_labels = labels(
        spark,
        "file_name",
        [(name, "sea" if name < "3" else "farm", False) for name in "12345"],
    )
    for half_weight_words, topic in [(1000, "sea"), (1, "farm")]:
        predictions = classify_files(
            spark.createDataFrame(texts.items(), LINE_SCHEMA),
            train_labels,
            half_weight_words,
        )
        assert ("asked", topic) in predictions.collect()


def test_labels_propagate_along_edges_in_both_directions(spark, as_if_large):
    edges = [
        ("a", "b"),
        ("c", "b"),
        ("c", "d"),
        ("e", "d"),
        ("p", "q"),
        ("q", "r"),
        ("x", "y"),
    ]
    label_rows = [
        ("a", "optics", False),
        ("p", "cells", False),
        ("q", "cells", False),
        ("e", "cells", True),
    ]
    graph = CitationGraph(spark.createDataFrame(edges, EDGE_SCHEMA))
    predictions = classify_patents(graph, labels(spark, "patent", label_rows))
    assert_rows_equal(
        predictions,
        [
            *((patent, "optics") for patent in "abcde"),
            *((patent, "cells") for patent in "pqrxy"),
        ],
    )


def test_predictions_are_null_without_training_labels(spark):
    held_out = [("a", "x", True)]
    graph = CitationGraph(spark.createDataFrame([("a", "b")], EDGE_SCHEMA))
    assert_rows_equal(
        classify_patents(graph, labels(spark, "patent", held_out)),
        [("a", None), ("b", None)],
    )
    lines = spark.createDataFrame([("a", "word")], LINE_SCHEMA)
    assert_rows_equal(
        classify_files(lines, labels(spark, "file_name", held_out)), [("a", None)]
    )


def test_predictions_ignore_held_out_labels_and_row_order(spark, small_data):
    def predict(transform_labels, num_partitions):
        def read_table(name):
            return load_table(spark, small_data, name).repartition(num_partitions)

        topic_labels = Labels(
            transform_labels(read_table("file_topics"), "topic"), "file_name", "topic"
        )
        field_labels = Labels(
            transform_labels(read_table("patent_fields"), "tech_field"),
            "patent",
            "tech_field",
        )
        file_predictions = classify_files(read_table("corpus_lines"), topic_labels)
        return collect_sorted(file_predictions), collect_sorted(
            classify_patents(
                CitationGraph(read_table("patent_citations")), field_labels
            )
        )

    def overwrite_held_out(df, label_col):
        return df.withColumn(
            label_col, when(col("held_out"), "other").otherwise(col(label_col))
        )

    assert predict(lambda df, _: df, 1) == predict(overwrite_held_out, 5)


@pytest.mark.parametrize("seed", [0, 1])
def test_topic_model_recovers_ground_truth_topics(spark, as_if_large, seed):
    counts = word_count(make_topic_lines(spark), by=["file_name"])
    topics = discover_topics(counts, num_topics=3, words_per_topic=4, seed=seed)
    true_topics_by_id = defaultdict(set)
    for row in topics.words.collect():
        true_topics_by_id[row.topic].add(get_topic(row.word))
    assert sorted(map(tuple, true_topics_by_id.values())) == sorted(
        (topic,) for topic in TOPICS
    )
    topic_weights = topics.mixes.collect()
    assert len(topic_weights) == 60 * 3 and sum(
        row.weight for row in topic_weights
    ) == pytest.approx(60)
    assert all(
        (row.weight > 0.5) == (get_topic(row.file_name) in true_topics_by_id[row.topic])
        for row in topic_weights
    )


def test_similar_words_share_a_topic(spark, as_if_large):
    neighbors = [
        row
        for row in nearest_words(word_vectors(make_topic_lines(spark))).collect()
        if "-" in row.word
    ]
    assert len(neighbors) == 36 * 5
    assert all(
        row.word != row.similar_word
        and get_topic(row.word) == get_topic(row.similar_word)
        for row in neighbors
    )


def test_single_occurrence_word_appears_as_query_and_neighbor(spark):
    extra_rows = [
        ("extra", f"sea-1 sea-2 {word} sea-3 sea-4") for word in ("once", "sea-rare")
    ]
    neighbors = nearest_words(
        word_vectors(
            make_topic_lines(spark).union(
                spark.createDataFrame(extra_rows, LINE_SCHEMA)
            )
        )
    ).collect()
    assert [get_topic(row.similar_word) for row in neighbors if row.word == "once"] == [
        "sea"
    ] * 5
    assert ("sea-rare", 1, "once") in [row[:3] for row in neighbors]


def test_finds_similar_words_without_repeated_cooccurrences(spark):
    neighbors = nearest_words(
        word_vectors(
            spark.createDataFrame(
                [("f", "a b c"), ("f", "d e"), ("f", "alone")], LINE_SCHEMA
            )
        )
    )
    assert Counter(row.word for row in neighbors.collect()) == dict.fromkeys("abcde", 4)


@pytest.mark.parametrize(
    "size, block_size, min_recall", [(600, 600, 1.0), (600, 64, 0.9), (6000, 64, 0.9)]
)
def test_nearest_words_recall_against_brute_force(spark, size, block_size, min_recall):
    rng = np.random.default_rng(2)
    matrix = np.repeat(
        rng.normal(size=(30, 16)), size // 30, axis=0
    ) + 0.5 * rng.normal(size=(size, 16))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {
        (str(i), str(j))
        for i, vector in enumerate(matrix)
        for j in np.argpartition(-matrix @ vector, 6)[:6]
        if i != j
    }
    vectors = spark.createDataFrame(
        zip(map(str, range(size)), matrix.tolist()), "word string, vector array<double>"
    )
    actual = {
        (row.word, row.similar_word)
        for row in nearest_words(vectors, block_size=block_size).collect()
    }
    assert len(actual & expected) >= min_recall * len(expected)
