"""Test language model scores against reference models that process each text one symbol at a time."""

import math
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length

from tallyweave.llm import reports
from tallyweave.llm.ppm import ppm_scores
from tallyweave.llm.unigram import unigram_scores
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents

END_TOKEN = 256
TRAINING_TEXTS = [
    text or "" for doc_id, text in EDGE_CASE_ROWS if doc_id is not None and doc_id % 2
]
ROW_COUNTS = Counter((doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS)


def steps(text: str, order: int):
    symbols = (END_TOKEN,) * order + (*text.encode(), END_TOKEN)
    return (
        (symbols[i : i + order], symbols[i + order])
        for i in range(len(symbols) - order)
    )


def reference_ppm(order: int):
    trie = defaultdict(Counter)
    for text in TRAINING_TEXTS:
        for context, symbol in steps(text, order):
            for suffix_start in range(order + 1):
                trie[context[suffix_start:]][symbol] += 1

    @cache
    def probability(context: tuple, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for counts in filter(
            None, (trie[context[suffix_start:]] for suffix_start in range(order + 1))
        ):
            denominator = sum(
                count
                for candidate, count in counts.items()
                if candidate not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_prob * counts[symbol] / denominator
            escape_prob *= len(counts) / denominator
            excluded |= set(counts)
        return escape_prob / (257 - len(excluded))

    return probability


@pytest.mark.parametrize("order, broadcast_bytes", [(0, 0), (2, 3000), (4, 1 << 20)])
def test_ppm_scores_match_reference_on_edge_cases(odd_docs, order, broadcast_bytes):
    probability = reference_ppm(order)
    assert sum(
        probability(tuple(b" w12"[4 - order :]), symbol) for symbol in range(257)
    ) == pytest.approx(1)
    scores = ppm_scores(
        odd_docs, col("doc_id") % 2 == 1, order, broadcast_bytes
    ).collect()
    expected = [
        sum(math.log10(probability(*step)) for step in steps(text, order))
        for _, text in ROW_COUNTS
    ]
    assert sorted(row.score for row in scores) == pytest.approx(
        sorted(expected), rel=1e-9
    )
    expected_rows = [
        (doc_id, copies, round(score))
        for ((doc_id, _), copies), score in zip(ROW_COUNTS.items(), expected)
    ]
    assert Counter(
        (row.doc_id, row.copies, round(row.score)) for row in scores
    ) == Counter(expected_rows)


@pytest.mark.parametrize("broadcast_bytes", [0, 50_000])
def test_unigram_scores_match_reference_on_edge_cases(odd_docs, broadcast_bytes):
    def tokenize(text):
        return [*text.encode().lower().split(), END_TOKEN]

    counts = Counter(token for text in TRAINING_TEXTS for token in tokenize(text))
    total_tokens, expected = counts.total(), []
    for (doc_id, text), copies in ROW_COUNTS.items():
        frequencies = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (total_tokens + len(counts) + 1))
            for count in frequencies
        )
        expected.append(
            (
                doc_id,
                copies,
                len(frequencies),
                sum(map(bool, frequencies)),
                total_tokens,
                score,
            )
        )
    assert_rows_equal(
        unigram_scores(odd_docs, col("doc_id") % 2 == 1, broadcast_bytes).drop(
            "row_tag"
        ),
        expected,
    )


def test_held_out_cross_entropy_is_below_four_bits_per_byte(spark, small_data):
    docs_df = reports.load(spark, small_data, "documents")
    scores_df = reports.language_model_scores(spark, small_data).join(docs_df, "doc_id")
    bits_per_byte = -F.sum("score") / math.log10(2) / F.sum(octet_length("text"))
    cross_entropy = dict(scores_df.groupBy("held_out").agg(bits_per_byte).collect())
    assert cross_entropy[False] < cross_entropy[True] < 4


def test_empty_training_set_and_empty_table(spark, no_docs):
    scores_df = ppm_scores(documents(spark, [(1, "ab")]), lit(False), order=1)
    assert_rows_equal(scores_df.select("score"), [(-3 * math.log10(257),)])
    assert (
        ppm_scores(no_docs, lit(True)).count()
        == unigram_scores(no_docs, lit(True)).count()
        == 0
    )
