"""Tests that graph algorithms give the same results for any block count and avoid shuffling a row per edge per iteration."""

import math
import random
from itertools import product

import pytest

from tallyweave.graph import ranking
from tallyweave.learning.classifiers import classify_patents
from tallyweave.learning.labels import Labels
from tallyweave.operators.packs import PACKED_ROWS
from tallyweave.session import temporary_settings
from tallyweave.storage.scratch import Snapshot
from tests.brute_force import Graph
from tests.helpers import assert_rows_equal
from tests.test_graph import make_graph


def make_layered_citations():
    """Build citations for two technology fields with four layers each, plus a hub and a cycle."""
    rng = random.Random(2)
    citations = [("a0-0", "a1-0"), ("a1-0", "a0-0")]
    for field, layer, i in product("ab", (1, 2, 3), range(60)):
        cited_ids = [f"{field}{layer - 1}-{j}" for j in rng.sample(range(60), 20)]
        citations += [(f"{field}{layer}-{i}", cited) for cited in [*cited_ids, "hub"]]
    return citations


CITATIONS = make_layered_citations()


@pytest.fixture(autouse=True)
def several_blocks(spark):
    with temporary_settings(
        spark, {PACKED_ROWS.name: "40000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


def assert_matches_brute_force(spark, algorithm):
    assert_rows_equal(
        algorithm(make_graph(spark, CITATIONS)),
        getattr(Graph(CITATIONS), algorithm.__name__)(),
        tolerance=1e-8,
    )


def shuffle_records_per_edge(cost):
    return sum(cost("shuffleWriteRecords")) / len(CITATIONS)


def test_hubs_and_authorities(spark, cost):
    assert_matches_brute_force(spark, ranking.hubs_and_authorities)
    assert shuffle_records_per_edge(cost) < 1


def make_field_labels(spark):
    """Label each patent with the first letter of its ID, holding out all but the oldest layer."""
    rows = [
        (patent, patent[0], patent[1] != "0")
        for patent in Graph(CITATIONS).patents
        if patent != "hub"
    ]
    return Labels(
        spark.createDataFrame(rows, "patent string, field string, held_out boolean"),
        "patent",
        "field",
    )


def test_patent_classification(spark, cost):
    predictions = dict(
        classify_patents(
            make_graph(spark, CITATIONS), make_field_labels(spark)
        ).collect()
    )
    assert predictions.pop("hub") in "ab" and len(predictions) == 480
    assert all(field == patent[0] for patent, field in predictions.items())
    assert shuffle_records_per_edge(cost) < 2


def test_patent_classification_accuracy(spark, cost):
    field_labels = make_field_labels(spark)
    predictions = classify_patents(make_graph(spark, CITATIONS), field_labels)
    assert_rows_equal(
        field_labels.accuracy(predictions, "predicted_field"), [(360, 1.0, 0.5)]
    )
    assert shuffle_records_per_edge(cost) < 2
