"""Tests for citation counts, citing lists and histograms."""

from tallyweave.operators import citations, histograms
from tallyweave.sources.dataset import EDGE_SCHEMA
from tests.helpers import assert_rows_equal

EDGES = [
    ('"CITING"', '"CITED"'),
    ("101", "9"),
    ("102", "9"),
    ("102", "9"),
    ("20", "10"),
    ("101", "10"),
    ("103", "7"),
]


def test_citing_lists_keep_duplicates_and_sort_lexicographically(spark):
    edges = spark.createDataFrame([*EDGES, ("", "7"), ("", "8")], EDGE_SCHEMA)
    assert_rows_equal(
        citations.citing_lists(edges),
        [
            ('"CITED"', '"CITING"'),
            ("10", "101,20"),
            ("7", "103"),
            ("8", ""),
            ("9", "101,102,102"),
        ],
    )


def test_counts_histogram_and_counters_are_consistent(spark):
    edges = spark.createDataFrame(EDGES, EDGE_SCHEMA)
    counts = citations.citation_counts(edges)
    assert_rows_equal(counts, [('"CITED"', 1), ("10", 2), ("7", 1), ("9", 3)])
    assert citations.citation_histogram(edges).collect() == [(1, 2), (2, 1), (3, 1)]
    assert_rows_equal(histograms.count_histogram(counts), [(1, 2), (2, 1), (3, 1)])
    assert_rows_equal(citations.citation_stats(edges), [(7, 4)])
    assert_rows_equal(histograms.histogram_stats(counts), [(4, 3)])


def test_null_cited_ids_form_one_zero_count_bucket(spark):
    edges = spark.createDataFrame([("1", None), ("2", None), (None, "3")], EDGE_SCHEMA)
    assert citations.citation_histogram(edges).collect() == [(0, 1), (1, 1)]


def test_concentration_does_not_overflow(spark):
    counts = spark.createDataFrame([(1,)] * 99 + [(10**18,)], "num_citations bigint")
    assert_rows_equal(
        histograms.concentration(counts), [(100, 10**18 + 99, 1, 1, 10**18, 1.0, 0.99)]
    )
