"""Exact deduplication by progressive refinement.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space.
Documents are grouped by length, then those of equal length by a prefix hash, and only those that
match on both are hashed in full. Each step shuffles just a few pre-aggregated numbers per document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    xxhash64,
)

from tallyweave.llm.columns import (
    select_with_row_struct,
    id_order,
    row_id,
    text_or_empty,
)
from tallyweave.operators.skew import lookup_join
from tallyweave.storage.scratch import Snapshot

PREFIX_CHARACTERS = 64

# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in `text` to one space, without trimming."""
    return regexp_replace(text, _IRREGULAR_WHITESPACE, " ")


def find_duplicate_groups(
    docs: DataFrame, prefix_characters: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Return one row per document with `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Exactly one row per group is marked as kept, even among identical rows: the one with the smallest id, nulls
    last. Null and empty texts are treated as equal. `text_sha256` is the hex digest of the normalized text. For
    documents already found unique by length or prefix, it is computed only if the column is used.
    """
    candidate_ids = _find_duplicate_candidates(docs, prefix_characters)
    keyed_docs = docs.select("doc_id", row_id(), "text")
    text_sha256 = sha2(normalize_whitespace(text_or_empty()), 256).alias("text_sha256")
    unique_docs = lookup_join(
        keyed_docs, candidate_ids.rows, "row_id", "anti", candidate_ids.count
    )
    candidate_docs = lookup_join(
        keyed_docs, candidate_ids.rows, "row_id", "semi", candidate_ids.count
    )

    hashed_docs = Snapshot(
        candidate_docs.select(
            "doc_id", text_sha256, monotonically_increasing_id().alias("place")
        )
    ).rows
    groups = Snapshot(
        hashed_docs.groupBy("text_sha256").agg(
            F.min(id_order("place")).alias("first"), count("*").alias("group_size")
        )
    )
    grouped_docs = lookup_join(
        hashed_docs,
        groups.rows,
        "text_sha256",
        "inner",
        groups.count,
        matches="group_size",
    ).select(
        "doc_id",
        col("first.doc_id").alias("keep_id"),
        "group_size",
        (col("place") == col("first.place")).alias("kept"),
        "text_sha256",
    )
    return grouped_docs.union(
        unique_docs.select("doc_id", "doc_id", lit(1), lit(True), text_sha256)
    )


def drop_duplicates(
    docs: DataFrame, prefix_characters: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as kept, with all columns unchanged."""
    candidate_ids = _find_duplicate_candidates(docs, prefix_characters)
    keyed_docs = select_with_row_struct(docs, "doc_id", row_id())
    unique_docs = lookup_join(
        keyed_docs, candidate_ids.rows, "row_id", "anti", candidate_ids.count
    )
    candidate_docs = lookup_join(
        keyed_docs, candidate_ids.rows, "row_id", "semi", candidate_ids.count
    )
    by_text_hash = candidate_docs.groupBy(
        sha2(normalize_whitespace(text_or_empty("row.text")), 256)
    )
    return unique_docs.select("row.*").union(
        by_text_hash.agg(min_by("row", id_order()).alias("row")).select("row.*")
    )


def _find_duplicate_candidates(docs: DataFrame, prefix_characters: int) -> Snapshot:
    """Return the distinct `row_id` values of documents whose length and prefix hash match another document's."""
    texts = docs.select(row_id(), normalize_whitespace(text_or_empty()).alias("text"))
    prefix_hash = xxhash64(substring("text", 1, prefix_characters))
    candidates = Snapshot(
        texts.select(
            "row_id", octet_length("text").alias("length"), prefix_hash.alias("prefix")
        )
    ).rows
    for key_columns in (["length"], ["length", "prefix"]):
        duplicate_keys = Snapshot(
            candidates.groupBy(*key_columns)
            .count()
            .filter(col("count") > 1)
            .select(*key_columns)
        )
        candidates = lookup_join(
            candidates, duplicate_keys.rows, key_columns, "semi", duplicate_keys.count
        )
    return Snapshot(candidates.select("row_id").distinct())
