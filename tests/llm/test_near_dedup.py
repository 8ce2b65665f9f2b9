"""Test that near-duplicate groups match the connected components of the all-pairs similarity graph."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyweave.llm import near_dedup
from tallyweave.llm.block_sieve import find_candidates
from tallyweave.llm.components import ConnectedComponents
from tallyweave.llm.parity_sketch import Similarity
from tallyweave.storage.scratch import Snapshot
from tests.helpers import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    apply_random_edits,
    random_text,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def similar_pairs(shingle_sets, threshold):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if (overlap := len(a & b)) and overlap >= threshold * len(a | b)
    ]


def brute_force(rows, similarity):
    shingle_sets = [shingles(text, similarity.shingle_words) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in similar_pairs(shingle_sets, similarity.threshold):
        if groups[left] is not groups[right]:
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    min_ids = [min((rows[i] for i in group), key=by_id)[0] for group in groups]
    return [
        (row[0], len(shingle_set), min_id, len(group))
        for row, shingle_set, min_id, group in zip(rows, shingle_sets, min_ids, groups)
    ]


def make_near_duplicates():
    """Generate near-threshold duplicates of varying length, a chain of small edits and one large, loose cluster."""
    texts = [
        apply_random_edits(random_text(size, size), n, n * size // 150)
        for size in range(1, 200, 7)
        for n in range(6)
    ]
    texts += [
        random_text(size, size + n * size // 12)
        for size in range(4, 120, 5)
        for n in range(4)
    ]
    chain = [random_text(900, 100)]
    for step in range(60):
        chain.append(apply_random_edits(chain[-1], step, 1))
    return (
        texts
        + chain
        + [apply_random_edits(random_text(901, 120), n, n % 5) for n in range(250)]
    )


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_similar_texts_share_keys_and_have_bounded_hamming_distance(threshold):
    texts = make_near_duplicates()[:330]
    similarity = Similarity(3, threshold)
    shingle_sets = [shingles(text, 3) for text in texts]
    sketches = similarity.sketch(pa.array(texts))
    min_overlaps = similarity.sieve_overlaps()[sketches.bands]
    keys, counts = sketches.fullest_keys(min_overlaps)
    keys = np.split(keys, counts.cumsum())
    bits = np.split(sketches.bits, sketches.offsets[1:])
    by_band = [
        {sketches.bands[i]: i for i in np.flatnonzero(sketches.owners == text_idx)}
        for text_idx in range(len(texts))
    ]
    assert sketches.sizes.tolist() == [
        len(shingle_sets[text_idx]) for text_idx in sketches.owners
    ]
    for left, right in similar_pairs(shingle_sets, threshold):
        band = min(by_band[left].keys() & by_band[right].keys())
        i, j = by_band[left][band], by_band[right][band]
        assert len(set(keys[i]) & set(keys[j])) >= min_overlaps[i]
        assert np.bitwise_count(bits[i] ^ bits[j]).sum() <= len(
            shingle_sets[left] ^ shingle_sets[right]
        )


def test_shared_boilerplate_does_not_produce_candidates(spark):
    rows = [(n, f"{random_text(0, 60)} {random_text(n, 300)}") for n in range(1, 300)]
    texts_df = spark.createDataFrame(
        [*rows, (300, apply_random_edits(rows[0][1], 0, 3))],
        "row_id bigint, text string",
    )
    assert_rows_equal(
        find_candidates(texts_df, Similarity()).select("row_id").distinct(),
        [(1,), (300,)],
    )


def test_groups_match_brute_force_with_small_tiles(spark, without_broadcasts):
    rows = list(enumerate(make_near_duplicates()))
    similarity = Similarity(3, Fraction(9, 10))
    assert_rows_equal(
        near_dedup.find_near_duplicate_groups(documents(spark, rows), similarity),
        brute_force(rows, similarity),
    )


def test_groups_small_vocabulary_texts_without_good_representatives(spark):
    rows = [(n, random_text(n, 14, vocabulary=16)) for n in range(300)]
    similarity = Similarity(1, Fraction(4, 5))
    assert_rows_equal(
        near_dedup.find_near_duplicate_groups(documents(spark, rows), similarity),
        brute_force(rows, similarity),
    )


def test_groups_match_brute_force_on_edge_cases(odd_docs):
    assert_rows_equal(
        near_dedup.find_near_duplicate_groups(odd_docs),
        brute_force(EDGE_CASE_ROWS, Similarity()),
    )


def test_keeps_one_row_per_group_with_all_columns(odd_docs):
    deduped_df = near_dedup.drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id"),
        zip([1, 7, 7, None, 0, -8, 9, 10, 11, 12, 14, 15, 16, 17, 2**62]),
    )


def test_connected_components_merge_edges_across_tasks(spark):
    components = ConnectedComponents(links_per_task=150)
    components.add(spark.range(600).selectExpr("id AS one", "id + 3 AS other"))
    components.add(spark.range(1).selectExpr("1L AS one", "599L AS other"))
    by_label = components.labelled(spark.range(604).toDF("node")).groupBy("label")
    assert_rows_equal(
        by_label.agg(F.min("node"), count("*")).drop("label"),
        [(0, 201), (1, 402), (603, 1)],
    )


def test_members_of_resolved_stars_are_not_relabelled(spark):
    components = ConnectedComponents()
    components.add(spark.range(49).selectExpr("id AS one", "id + 1 AS other"))
    rows = [(star, 0, node) for star in range(20) for node in range(50)] + [
        (20, 0, 0),
        (20, 0, 99),
    ]
    members = Snapshot(
        spark.createDataFrame(rows, "star bigint, band tinyint, node bigint")
    )
    assert_rows_equal(
        near_dedup._find_unresolved_members(members, components).rows.select(
            "star", "node"
        ),
        [(20, 0), (20, 99)],
    )


def test_empty_table(no_docs):
    assert near_dedup.find_near_duplicate_groups(no_docs).count() == 0
