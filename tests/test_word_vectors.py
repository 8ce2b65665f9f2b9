"""Tests that word vectors and nearest neighbours are independent of tile and shard counts, with low shuffle volume."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from tallyweave.learning.word_vectors import nearest_words, word_vectors
from tallyweave.operators.packs import PACKED_ROWS
from tallyweave.session import temporary_settings
from tests.helpers import assert_rows_equal


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_df(spark, matrix):
    rows = [
        (f"{word_id:05d}", vector) for word_id, vector in enumerate(matrix.tolist())
    ]
    return spark.createDataFrame(rows, "word string, vector array<double>")


def test_vectors_match_dense_reference_without_shuffling_a_row_per_pair(spark, cost):
    rng = random.Random(1)
    words = [f"w{word_id}" for word_id in range(150)]
    lines = [rng.choices(range(140), k=rng.randrange(20)) for _ in range(600)] + [
        [0, n] for n in range(140, 150)
    ]
    cooccurrences = np.zeros((150, 150))
    for line in lines:
        for offset in range(1, 6):
            for word_id, context_id in zip(line, line[offset:]):
                cooccurrences[[word_id, context_id], [context_id, word_id]] += (
                    word_id != context_id
                )
    expected_counts = (
        np.outer(cooccurrences.sum(axis=0), cooccurrences.sum(axis=0))
        / cooccurrences.sum()
    )
    weights = np.log1p((cooccurrences / (expected_counts + 1)) ** 2) * np.log1p(
        cooccurrences
    )
    hashes = [xxhash64(lit(dim), "word") for dim in range(32)]
    expected_vectors = np.sign(
        spark.createDataFrame(zip(words), "word string").select(hashes).collect()
    )
    for _ in range(3):
        expected_vectors = l2_normalize(weights @ expected_vectors)
        expected_vectors = l2_normalize(
            expected_vectors - expected_vectors.mean(axis=0)
        )

    texts = [
        None,
        "alone",
        "echo echo",
        *(" ".join(words[word_id] for word_id in line) for line in lines),
    ]
    with temporary_settings(spark, {PACKED_ROWS.name: "20000"}):
        actual_vectors = dict(
            word_vectors(
                spark.createDataFrame(zip(texts), "line string").coalesce(1)
            ).collect()
        )
    assert actual_vectors.keys() == set(words)
    np.testing.assert_allclose(
        [actual_vectors[word] for word in words], expected_vectors, rtol=0, atol=1e-10
    )
    assert sum(cost("shuffleWriteRecords")) < np.count_nonzero(cooccurrences) / 4


@pytest.mark.parametrize("block_size", [128, 64])
def test_nearest_words_has_high_recall_and_bounded_io_on_random_vectors(
    spark, cost, block_size
):
    matrix = l2_normalize(np.random.default_rng(3).normal(size=(3000, 32)))
    exact_pairs = {
        (i, j)
        for i, vector in enumerate(matrix)
        for j in np.argsort(-matrix @ vector)[1:6]
    }
    neighbours = nearest_words(
        make_vectors_df(spark, matrix), block_size=block_size
    ).collect()
    assert len(
        {(int(row.word), int(row.similar_word)) for row in neighbours} & exact_pairs
    ) >= 0.95 * len(exact_pairs)
    assert (
        sum(cost("shuffleWriteBytes")) + sum(cost("outputBytes")) < 10 * matrix.nbytes
    )


@pytest.mark.parametrize("shards", [1, 4])
def test_ties_are_broken_lexicographically_for_any_shard_count(
    spark, as_if_large, shards
):
    matrix = l2_normalize(np.random.default_rng(4).normal(size=(400, 8)))
    matrix[::2] = matrix[0]
    similarities = (matrix @ matrix.T).round(6) - 3 * np.eye(400)
    expected = [
        (
            f"{word_id:05d}",
            rank,
            f"{neighbour_id:05d}",
            float(similarities[word_id, neighbour_id]),
        )
        for word_id in range(400)
        for rank, neighbour_id in enumerate(
            np.argsort(-similarities[word_id], kind="stable")[:5], 1
        )
    ]
    with temporary_settings(
        spark, {"spark.tallyweave.shardValues": str(matrix.size // shards)}
    ):
        assert_rows_equal(
            nearest_words(make_vectors_df(spark, matrix), block_size=64), expected
        )
