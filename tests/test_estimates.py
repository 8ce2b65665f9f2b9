"""Tests that approximate results stay within their documented error bounds."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, expr

from tallyweave.operators import estimates as operators
from tests.helpers import collect_sorted


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def is_near(estimate, expected, rel_tol):
    return abs(estimate - expected) <= max(2, rel_tol * expected)


def folded_words(line):
    return re.findall(r"[^ \t\n\r\f]+", line.lower())


def assert_percentiles(actual, distances):
    assert [pct for pct, _ in actual] == list(range(1, 100))
    rank_tolerance = len(distances) / 1000 + 1
    for pct, distance in actual:
        min_rank = bisect_left(distances, distance) + 1
        max_rank = bisect_right(distances, distance)
        assert (
            min_rank <= max_rank
            and min_rank - rank_tolerance
            <= pct * len(distances) / 100
            <= max_rank + rank_tolerance
        )


def test_percentiles_distinguish_distances_beyond_double_precision(spark):
    distances = range(2**63 - 600_001, 2**63 - 1, 2)
    stars = spark.range(len(distances)).select(
        (col("id") * distances.step + distances.start).alias("distance")
    )
    assert_percentiles(
        collect_sorted(operators.approximate_percentiles(stars)), distances
    )


def assert_frequent(estimates, exact_counts):
    total = exact_counts.total()
    assert {word for word, n in exact_counts.items() if n >= total / 1000} <= set(
        estimates
    )
    assert all(
        exact_counts[word] >= total / 2000 >= abs(estimate - exact_counts[word])
        for word, estimate in estimates.items()
    )


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    word = expr(
        "CASE WHEN id % 1000 = 0 THEN 'borderline' WHEN id % 2500 = 1 THEN 'rare' ELSE string(id) END"
    )
    lines = spark.range(0, 400_000, 1, 2).select(word.alias("line"))
    exact_counts = Counter(borderline=400, rare=160) + Counter(range(400_000 - 560))
    assert_frequent(dict(operators.frequent_words(lines).collect()), exact_counts)
