"""Tests that graph algorithm cost scales with output size on graphs designed to trigger quadratic work."""

import random

import pytest

from tallyweave.graph import links, ranking
from tallyweave.graph.links import CitationGraph
from tallyweave.sources.dataset import EDGE_SCHEMA
from tallyweave.storage.scratch import Snapshot
from tests.brute_force import Graph
from tests.helpers import assert_rows_equal


def assert_matches_brute_force(spark, algorithm, citations, **options):
    actual = algorithm(
        CitationGraph(spark.createDataFrame(citations, EDGE_SCHEMA)), **options
    )
    assert_rows_equal(
        actual, getattr(Graph(citations), algorithm.__name__)(), tolerance=1e-8
    )


def record_row_counts(monkeypatch, module, name) -> list[int]:
    """Patch a function to record the number of rows returned by each call."""
    counts, original = [], getattr(module, name)

    def wrapper(*args, **kwargs):
        df = original(*args, **kwargs)
        counts.append(df.count())
        return df

    monkeypatch.setattr(module, name, wrapper)
    return counts


@pytest.fixture
def stored(monkeypatch):
    """Record snapshots and return a function that lists the row counts of those containing a given column."""
    snapshots, original_init = [], Snapshot.__init__

    def recording_init(snapshot, rows, **metrics):
        original_init(snapshot, rows, **metrics)
        snapshots.append(snapshot)

    monkeypatch.setattr(Snapshot, "__init__", recording_init)
    return lambda column: [
        snapshot.count for snapshot in snapshots if column in snapshot.rows.columns
    ]


def test_pagerank_iterates_only_over_active_edges(spark, stored):
    citations = [
        ("a", "b"),
        ("b", "a"),
        ("7", "a"),
        *((str(n), str(n // d)) for n in range(9, 300) for d in (5, 9)),
    ]
    assert_matches_brute_force(spark, ranking.pagerank, citations, block_links=40)
    assert stored("fresh")[-1] <= 3 and len(stored("fresh")) <= 8


def test_pagerank_does_not_reprocess_edges_downstream_of_cycle(spark, stored):
    citations = [
        ("a", "z"),
        ("z", "a"),
        *(("a", f"m{n}") for n in range(60)),
        *((f"m{n}", "old") for n in range(60)),
    ]
    assert_matches_brute_force(spark, ranking.pagerank, citations, block_links=40)
    assert max(stored("fresh")) == 2
