"""Test that data mixing meets per-source targets, caps document repetition and is deterministic."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tallyweave.llm import mixing
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents

CYCLE = mixing.cyclic_weights([1, 2, 3])

# Sorted by code point, the sources are "", "B", "a", "wordless", "é" and null.
ROWS = [
    *((n, "word " * (1 + n % 19), "") for n in range(400)),
    *((n, "word " * 10, "B") for n in range(400, 410)),
    *((500, "word " * 10, "a") for _ in range(200)),
    (600, None, "wordless"),
    *((None, f"text {n} " * 5, "é") for n in range(100)),
    *((n, "word " * 20, None) for n in range(700, 900)),
]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    rows = [
        (10, 3.0),
        (90, 2.0),
        (900, 1.0),
        (900, 3.0),
        (50, 0.0),
        (50, None),
        (0, 1.0),
    ]
    sources_df = spark.createDataFrame(rows, "source_size bigint, weight double")
    for budget, targets in [
        (1100, [30, 270, 200, 600, 0, 0, 0]),
        (10**6, [30, 270, 2700, 2700, 0, 0, 0]),
    ]:
        assert [
            row.target
            for row in mixing.allocate_source_targets(sources_df, budget, 3).collect()
        ] == pytest.approx(targets)


def test_sources_meet_targets_regardless_of_partitioning(spark, either_plan):
    plan_rows = mixing.build_mix_plan(documents(spark, ROWS), CYCLE).collect()
    by_source = defaultdict(list)
    for row in plan_rows:
        by_source[row.source_size, row.target].append(row)
    unit_target = (sum(size for size, _ in by_source) - 300) / 9
    expected = {
        3991: unit_target,
        100: 300,
        2000: 3 * unit_target,
        0: 0,
        1000: 2 * unit_target,
        4000: 3 * unit_target,
    }
    assert len(plan_rows) == len(ROWS) and dict(by_source.keys()) == pytest.approx(
        expected
    )
    for (_, target), rows in by_source.items():
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert max(row.copies for row in rows) <= min(
            3, 1 + min(row.copies for row in rows)
        )

    docs_df = documents(spark, ROWS[::-1], partitions=5)
    mixed_df = mixing.mix_documents(docs_df, CYCLE)
    assert mixed_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        mixed_df.select("doc_id"),
        [(row.doc_id,) for row in plan_rows for _ in range(row.copies)],
    )


def test_sampling_probability_scales_with_priority(spark):
    docs_df = documents(spark, [(n, "one word", "only") for n in range(6000)])
    weighting = mixing.listed_weights(
        spark.createDataFrame([("only", 1)], "source string, weight int")
    )
    plan_df = mixing.build_mix_plan(
        docs_df, weighting, share=0.3, priority=col("doc_id") % 3
    )
    sample_counts = Counter(
        row.doc_id % 3 for row in plan_df.filter("copies > 0").collect()
    )
    assert (
        sample_counts.total() == 1800
        and sample_counts[0] == 0
        and sample_counts[1] == pytest.approx(600, abs=60)
    )


def test_single_source_samples_each_edge_case_row_once(odd_docs):
    expected = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        mixing.build_mix_plan(odd_docs, CYCLE).select("doc_id", "taken"), expected
    )


def test_empty_table(no_docs):
    assert mixing.build_mix_plan(no_docs, CYCLE).count() == 0
