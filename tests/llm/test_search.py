"""Test that cover tree search matches brute force and prunes candidates on clustered data."""

import math
import operator

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallyweave.llm.cover_tree import CoverTree, DualTreeSearch
from tallyweave.llm.search import top_inner_products
from tests.helpers import assert_rows_equal


def brute_force(queries, vectors, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(operator.mul, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def make_clustered_vectors(seed, num_vectors, dim, spread):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-1000, 1000, (40, dim))
    return centres[rng.integers(0, 40, num_vectors)] + rng.integers(
        -spread, spread + 1, (num_vectors, dim)
    )


def search_block(points, k):
    ids = np.arange(len(points))
    lower_bounds = np.full(len(points), -np.inf)
    result = DualTreeSearch(
        CoverTree(points[::20]),
        ids[::20],
        lower_bounds[::20],
        CoverTree(points),
        ids,
        k,
    )
    rows = list(enumerate(points.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force(rows[::20], rows, k)
    ]
    assert (
        list(zip(20 * result.query_rows, result.data_rows, result.scores)) == expected
    )
    return result


def test_node_radius_covers_its_points():
    points = make_clustered_vectors(0, 500, 5, 2)
    tree = CoverTree(points)
    assert sorted(tree.centre[tree.num_children == 0]) == list(range(500))
    for centre, start, end, radius in zip(
        tree.centre, tree.start, tree.end, tree.radius
    ):
        assert np.linalg.norm(
            points[tree.order[start:end]] - points[centre], axis=1
        ).max() == pytest.approx(radius)


@pytest.mark.parametrize(
    "rows, width, spread",
    [(1, 3, 1), (5, 3, 1), (600, 2, 0), (600, 1, 1), (600, 32, 2000)],
)
def test_single_block_matches_brute_force(rows, width, spread):
    search_block(make_clustered_vectors(rows, rows, width, spread), k=10)


def test_most_pairs_of_clustered_vectors_are_pruned():
    assert (
        search_block(make_clustered_vectors(1, 3000, 8, 30), k=5).pairs_scored
        < 0.2 * 150 * 3000
    )


@pytest.mark.parametrize("seed", range(20))
def test_single_block_handles_ties_zero_vectors_and_duplicate_ids(seed):
    rng = np.random.default_rng(seed)
    points = rng.integers(-2, 3, (400, 1 + seed % 4))
    ids = rng.integers(0, 20 + 40 * seed, 400)
    queries, query_ids = points[:60], np.arange(60)
    result = DualTreeSearch(
        CoverTree(queries), query_ids, np.full(60, -np.inf), CoverTree(points), ids, 4
    )
    expected = brute_force(
        enumerate(queries.tolist()), list(zip(ids, points.tolist())), 4
    )
    assert list(zip(result.query_rows, ids[result.data_rows], result.scores)) == [
        (q, v, s) for q, _, v, s in expected
    ]


def test_duplicate_vectors_are_pruned():
    assert search_block(np.tile([3, -1, 4], (2000, 1)), k=10).pairs_scored < 100 * 20


def test_search_across_cells_and_blocks_handles_skew(spark):
    rows = list(
        enumerate(
            make_clustered_vectors(2, 800, 6, 50).tolist()
            + [[900, 0, 0, 0, 0, 7]] * 400
        )
    )
    vectors_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<int>"
    ).withColumn("cell", lit("extra"))
    actual_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, k=10, block_rows=50
    )
    assert_rows_equal(actual_df, brute_force(rows[::5], rows, 10))


def test_handles_edge_cases_and_skips_invalid_vectors(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [0.0, 0.0]),
        (3, [-1.5]),
        (4, []),
        (5, [0.5, 0.25, 8.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
    )
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, k=10),
        brute_force(valid_rows[1:], valid_rows, 10),
    )
    assert top_inner_products(vectors_df, vectors_df.limit(0), k=10).count() == 0


def test_rejects_vectors_whose_scores_could_overflow(spark):
    vectors_df = spark.createDataFrame(
        [(1, [2**40]), (2, [2**40])], "vec_id bigint, embedding array<bigint>"
    )
    with pytest.raises(Exception, match="64 bits"):
        top_inner_products(vectors_df, vectors_df, k=1)
