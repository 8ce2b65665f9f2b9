"""Tests for toxicity model accuracy on held-out documents and learning of pairwise term interactions."""

import random
import tracemalloc
from unittest.mock import Mock

import numpy as np
from pyspark.sql.functions import col

from tallyweave.llm import reports
from tallyweave.llm.factorization_machine import FactorizationMachine, SparseRows
from tallyweave.llm.toxicity import ToxicityModel
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text

LABEL_SCHEMA = "doc_id bigint, toxic int"


def accuracy(model, docs, labels) -> float:
    scored = docs.select("doc_id", model.score(col("text")).alias("score")).collect()
    return np.mean([(score >= 0.7) == labels[doc_id] for doc_id, score in scored])


def test_probabilities_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        *(rng.normal(0, 0.5, shape) for shape in (1, 6, (6, 3)))
    )
    feature_ids = [0, 2, 3, 5]
    interactions = sum(
        model.factors[i] @ model.factors[j]
        for i in feature_ids
        for j in feature_ids
        if i < j
    )
    expected = 1 / (
        1 + np.exp(-model.bias - model.weights[feature_ids].sum() - interactions)
    )
    assert np.allclose(
        model.probabilities(SparseRows.of([np.array(feature_ids)])), expected
    )


def test_learns_interactions_that_a_linear_model_cannot(spark):
    # Synthetic terms: each is toxic for one fictional group and harmless for the other.
    rng, rows, labels = random.Random(0), [], {}
    for doc_id in range(900):
        word, group = rng.randrange(2), rng.randrange(2)
        rows.append(
            (
                doc_id,
                f"{['Grub', 'snarf'][word]}, {random_text(doc_id, 20, 300)} “{['Zorks', 'Blims'][group]}”!",
            )
        )
        labels[doc_id] = int(word == group)
    docs = documents(spark, rows)
    train_labels = spark.createDataFrame(list(labels.items())[:600], LABEL_SCHEMA)
    held_out = docs.filter("doc_id >= 600")
    assert accuracy(ToxicityModel.fit(docs, train_labels), held_out, labels) > 0.97
    assert (
        accuracy(ToxicityModel.fit(docs, train_labels, rank=0), held_out, labels) < 0.65
    )


def test_learns_interactions_with_rare_individually_neutral_terms(spark):
    # Synthetic terms: each of 100 fictional groups appears in 1% of documents, and 1,000 other words are more frequent.
    rng, rows, labels = random.Random(1), [], {}
    for doc_id in range(7000):
        word, group = rng.randrange(2), rng.randrange(100)
        filler = (
            f"{random_text(doc_id, 30, 1000)} {random_text(doc_id + 7000, 10, 100_000)}"
        )
        rows.append((doc_id, f"{['Grub', 'snarf'][word]}, {filler} z{group}!"))
        labels[doc_id] = int(word == group % 2)
    docs = documents(spark, rows)
    train_labels = spark.createDataFrame(list(labels.items())[:6000], LABEL_SCHEMA)
    held_out = docs.filter("doc_id >= 6000")
    assert accuracy(ToxicityModel.fit(docs, train_labels), held_out, labels) > 0.97
    assert (
        accuracy(ToxicityModel.fit(docs, train_labels, rank=0), held_out, labels) < 0.65
    )


def test_held_out_auc_recall_and_false_positive_rate(spark, medium_data):
    scores = reports.toxicity_scores(spark, medium_data)
    rows = (
        scores.join(reports.load(spark, medium_data, "labels"), "doc_id")
        .filter("held_out")
        .collect()
    )
    toxic, clean = (
        np.array([row.score for row in rows if row.toxic == label]) for label in (1, 0)
    )
    assert (
        (toxic[:, None] > clean).mean() > 0.8
        and (toxic >= 0.7).mean() >= 0.4
        and (clean >= 0.7).mean() < 0.02
    )


def test_detects_insults_when_toxic_duplicates_skew_training_data(spark):
    # The twenty insults and the duplicated toxic document are synthetic.
    rows = [
        (n, random_text(n, 30, 600) + f" {n // 4 % 20}snarf" * (n % 4 == 0))
        for n in range(1200)
    ]
    duplicates = [
        (n, " ".join(f"{word}rant" for word in range(400))) for n in range(-400, 0)
    ]
    labels = [(n, int(n < 0 or n % 4 == 0)) for n in range(-400, 800)]
    docs = documents(spark, rows + duplicates)
    model = ToxicityModel.fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    filtered_df = model.drop_toxic(docs.filter("doc_id < 0 OR doc_id >= 800"))
    assert_rows_equal(
        filtered_df.select("doc_id"), [(n,) for n in range(800, 1200) if n % 4]
    )


def test_fit_deduplicates_examples_by_text(spark, either_plan):
    # "Snarfling" is a synthetic insult.
    rows = [
        (n, random_text(n, 30, 300) + " snarfling" * (n % 4 == 0)) for n in range(100)
    ]
    duplicates = [rows[0]] * 50 + [(n, rows[0][1]) for n in range(100, 900, 4)]
    labels = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(900)], LABEL_SCHEMA
    )
    baseline, with_duplicates = (
        ToxicityModel.fit(documents(spark, docs), labels, max_examples=80)
        for docs in (rows, rows + duplicates)
    )
    assert all(map(np.array_equal, baseline.machine, with_duplicates.machine))


def test_handles_edge_case_rows_and_labels(spark):
    # "Snarfling" is a synthetic insult. An inflected form at the end of a long document must still be detected.
    train_rows = [
        (n, random_text(n, 30, 300) + " snarfling" * (n % 4 == 0))
        for n in range(100, 500)
    ]
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *train_rows, (99, "filler " * 200_000 + "SNARFLINGS.")]
    )
    labels = [(n, int(n % 4 == 0)) for n, _ in train_rows] + [
        (100, 0),
        (101, None),
        (None, 1),
        (7, 0),
        (-8, 0),
    ]
    filtered_df = ToxicityModel.fit(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA), max_examples=300
    ).drop_toxic(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id"),
        [row[:1] for row in EDGE_CASE_ROWS] + [(n,) for n, _ in train_rows if n % 4],
    )


def test_handles_empty_labels_and_documents(spark, no_docs):
    model = ToxicityModel.fit(no_docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert_rows_equal(
        documents(spark, [(1, "any"), (2, None)]).select(model.score(col("text"))),
        [(0.5,), (0.5,)],
    )
    assert model.drop_toxic(no_docs).count() == 0


def test_training_features_are_not_held_in_memory(spark, monkeypatch):
    text_expr = "array_join(transform(sequence(1, 4000), n -> string(hash(id, n))), ' ') AS text"
    docs = spark.range(200, numPartitions=8).selectExpr(
        "id AS doc_id", text_expr, "id % 2 AS toxic"
    )

    def measure_memory(rows, *_):
        return tracemalloc.get_traced_memory()[0], sum(row.nbytes for row in rows)

    monkeypatch.setattr(
        "tallyweave.llm.toxicity.FactorizationMachine", Mock(fit=measure_memory)
    )
    tracemalloc.start()
    try:
        allocated_bytes, feature_bytes = ToxicityModel.fit(docs, docs).machine
    finally:
        tracemalloc.stop()
    assert allocated_bytes < feature_bytes / 2
