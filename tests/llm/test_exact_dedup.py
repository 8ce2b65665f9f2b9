"""Test exact deduplication against a reference implementation that groups by normalized text."""

import hashlib
import re
from collections import defaultdict

from tallyweave.llm import exact_dedup
from tests.helpers import assert_rows_equal, get_executed_plan
from tests.llm.corpora import EDGE_CASE_ROWS, by_id, documents


def reference_groups(rows) -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=by_id):
        groups[
            hashlib.sha256(
                re.sub("[\x20\x09-\x0d]+", " ", text or "").encode()
            ).hexdigest()
        ].append(doc_id)
    return groups


def test_duplicate_groups_match_reference_on_edge_cases(odd_docs, either_plan):
    expected = [
        (doc_id, ids[0], len(ids), i == 0, digest)
        for digest, ids in reference_groups(EDGE_CASE_ROWS).items()
        for i, doc_id in enumerate(ids)
    ]
    assert_rows_equal(exact_dedup.find_duplicate_groups(odd_docs), expected)


def test_keeps_one_row_per_group_with_all_columns(odd_docs):
    deduped_df = exact_dedup.drop_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "row"),
        [(ids[0], "extra") for ids in reference_groups(EDGE_CASE_ROWS).values()],
    )


def test_computes_full_hash_only_when_length_and_prefix_match(spark):
    docs_df = documents(
        spark,
        [
            (1, "same start, one"),
            (2, "same start, two"),
            (3, "other start one"),
            (4, "same start"),
        ],
    )
    assert_rows_equal(
        exact_dedup._find_duplicate_candidates(docs_df, prefix_characters=4).rows,
        [(1,), (2,)],
    )
    assert "sha2(" not in get_executed_plan(
        exact_dedup.find_duplicate_groups(docs_df).drop("text_sha256")
    )


def test_empty_table(no_docs):
    assert exact_dedup.find_duplicate_groups(no_docs).count() == 0
