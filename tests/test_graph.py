"""Tests comparing the graph algorithms with brute-force reference implementations."""

import random
from itertools import combinations, pairwise

import pytest

from tallyweave.graph import ranking
from tallyweave.graph.links import CitationGraph
from tallyweave.sources.dataset import EDGE_SCHEMA
from tests.brute_force import Graph
from tests.helpers import assert_rows_equal

SCORES = [ranking.pagerank, ranking.hubs_and_authorities]


def parametrize_algorithms(algorithms):
    return pytest.mark.parametrize(
        "algorithm", algorithms, ids=lambda algorithm: algorithm.__name__
    )


def path(*ids):
    return list(pairwise(ids))


def make_edge_case_citations():
    """Build citations with high in- and out-degree nodes, chained cycles, a clique, disconnected components and invalid edges."""
    rng = random.Random(3)
    ids = [str(i) for i in range(40)]
    return [
        *((rng.choice(ids[:14]), rng.choice(ids)) for _ in range(60)),
        *((patent, "hub") for patent in ids),
        *((citing, patent) for citing in ("broad", "broader") for patent in ids[10:]),
        *path(
            "hub",
            "a1",
            "a2",
            "a3",
            "a1",
            "bridge",
            "b1",
            "b2",
            "b1",
            "c1",
            "c2",
            "c3",
            "c4",
            "c1",
            "end",
        ),
        *(
            (cycle_node, f"source {i}")
            for cycle_node in ("a1", "b1", "c1")
            for i in range(4)
        ),
        *combinations(["k1", "k2", "k3", "k4", "k5"], 2),
        *path("𝐚", "\uff21", " 7"),
        *[
            ("5", "5"),
            ("alone", "alone"),
            ("", "5"),
            ("5", ""),
            (None, "5"),
            ("5", None),
            ("0", "hub"),
            ("0", "hub"),
        ],
    ]


def make_graph(spark, citations):
    return CitationGraph(spark.createDataFrame(citations, EDGE_SCHEMA))


def test_pagerank_converges_on_cycle_with_no_outgoing_edges(spark):
    citations = path("in", "a", "b", "a")
    assert_rows_equal(
        ranking.pagerank(make_graph(spark, citations)),
        Graph(citations).pagerank(),
        tolerance=1e-8,
    )
