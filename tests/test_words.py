"""Tests for tokenization, case folding and skip patterns."""

import random
import re
from collections import Counter
from contextlib import suppress
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, regexp_replace

from tallyweave.functions.patterns import (
    validate_patterns,
    extract_required_literal,
    remove_patterns,
)
from tallyweave.operators import vocabulary, words
from tests.helpers import assert_rows_equal

TEXT = "The cat, the hat.\n\n  other\tCAT  cat\nthe end"
CASE_FOLDED_COUNTS = {"cat": 2, "cat,": 1, "end": 1, "hat.": 1, "other": 1, "the": 3}


def lines(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "line string")


@pytest.mark.parametrize(
    "case_sensitive, patterns, expected",
    [
        (
            True,
            [],
            {
                "CAT": 1,
                "The": 1,
                "cat": 1,
                "cat,": 1,
                "end": 1,
                "hat.": 1,
                "other": 1,
                "the": 2,
            },
        ),
        (False, [], CASE_FOLDED_COUNTS),
        (False, [r"\.", ","], {"cat": 3, "end": 1, "hat": 1, "other": 1, "the": 3}),
        (False, ["the"], {"cat": 2, "cat,": 1, "end": 1, "hat.": 1, "or": 1}),
        (False, ["The"], CASE_FOLDED_COUNTS),
        (
            True,
            ["The"],
            {"CAT": 1, "cat": 1, "cat,": 1, "end": 1, "hat.": 1, "other": 1, "the": 2},
        ),
        (False, ["^the"], CASE_FOLDED_COUNTS | {"the": 1}),
        (False, [r"\s"], {"othercatcat": 1, "thecat,thehat.": 1, "theend": 1}),
    ],
)
def test_clean_word_count_matches_for_multiline_and_split_input(
    spark, case_sensitive, patterns, expected
):
    for lines_df in (lines(spark, TEXT, None), lines(spark, *TEXT.split("\n"))):
        counts_df = words.clean_word_count(
            lines_df, case_sensitive=case_sensitive, patterns=patterns
        )
        assert_rows_equal(counts_df, expected.items())
    assert_rows_equal(
        words.word_stats(counts_df), [(sum(expected.values()), len(expected))]
    )


def test_tokenize_splits_on_only_five_whitespace_characters(spark):
    tokens_df = words.tokenize(
        lines(spark, " a\x0bb c\xa0d\te\x0cf\rg\nh\u3000i "), with_position=True
    )
    assert_rows_equal(
        tokens_df, enumerate(["a\x0bb", "c\xa0d", "e", "f", "g", "h\u3000i"], 1)
    )


@pytest.mark.parametrize(
    "line, patterns, expected",
    [
        ("abc", ["ab", "bc"], "c"),
        ("abc", ["bc", "ab"], "a"),
        ("aabb", ["ab", "ab"], "ab"),
        ("abc", [""], "abc"),
        ("aaa", ["aa"], "a"),
        ("a.b\\c$", [r"\.", r"\\", r"\$"], "abc"),
        ("a1\\d", [r"\d"], "a\\d"),
        ("a1\\d", [r"\\d"], "a1"),
        ("ab ab", ["ab "], "ab"),
        ("aÉb", [r"\p{Lu}++"], "ab"),
    ],
)
def test_patterns_apply_once_each_in_order(spark, line, patterns, expected):
    assert_rows_equal(
        words.strip_patterns(lines(spark, line), patterns=patterns), [(expected,)]
    )


def test_thousands_of_patterns_apply_in_order(spark):
    # Each removal creates the match for the next pattern, so skipping or reordering a pattern leaves extra text.
    indices = range(2000)
    line = "".join(f"<{i}" for i in reversed(indices)) + ">" * len(indices) + "kept"
    patterns = [f"<{i}>" if i % 2 else f"<{i}[>]" for i in indices]
    assert_rows_equal(
        words.strip_patterns(lines(spark, line), patterns=patterns), [("kept",)]
    )


@pytest.mark.parametrize(
    "pattern, text",
    [
        (r"https?://[^ \t]+", "http"),
        (r"^[Pp]age [0-9]+$", "age "),
        (r"\[\d+\]\.", "]."),
        ("ab*cde+", "cd"),
    ],
)
def test_extracts_required_literal(pattern, text):
    assert extract_required_literal(pattern) == text


@pytest.mark.parametrize(
    "pattern",
    ["cat|dog", "(?i)cat", "(cat)?", "cat{0}", r"\Qa\E", r"\x41", r"[\]ab]", "[]ab]"],
)
def test_required_literal_is_empty_for_unsupported_syntax(pattern):
    assert extract_required_literal(pattern) == ""


@pytest.mark.parametrize("seed", range(4))
def test_optimized_pattern_removal_matches_regexp_replace(spark, seed):
    rng = random.Random(seed)
    fragments = [*"aab-&]^$.|?*+ ()[", r"\.", "\\\\", r"\]", r"\b", r"\w", r"\Q"]
    fragments += ["[ab]", "[^a]", "[.-b]", "{0}", "(?i)", "𝐚"]
    lines_df = lines(
        spark,
        *(
            "".join(rng.choices("aAabb-&]^. \\𝐚", k=rng.randrange(12)))
            for _ in range(400)
        ),
    )
    patterns = []
    while len(patterns) < 150:
        with suppress(ValueError):
            patterns += validate_patterns(
                ["".join(rng.choices(fragments, k=rng.choice([1, 1, 2, 3, 5])))]
            )
    groups = [
        validate_patterns(patterns[start : start + 3])
        for start in range(0, len(patterns), 3)
    ]
    baseline_cols = [
        reduce(lambda acc, pattern: regexp_replace(acc, pattern, ""), group, "line")
        for group in groups
    ]
    optimized_cols = [remove_patterns(col("line"), group) for group in groups]
    assert (
        lines_df.select(array(*optimized_cols)).collect()
        == lines_df.select(array(*baseline_cols)).collect()
    )


def test_invalid_pattern_fails_even_on_empty_input(spark):
    with pytest.raises(ValueError, match="invalid skip pattern"):
        words.clean_word_count(lines(spark), patterns=["fine", "("])


def test_rejects_single_string_as_pattern_list(spark):
    with pytest.raises(TypeError):
        words.strip_patterns(lines(spark, "the"), patterns="the")


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(st.text("aAb. \t\f\x0bé𝐚", max_size=20), max_size=20),
    patterns=st.lists(
        st.sampled_from(["a", "ab", r"\.", " ", "^b", "[éb]+", "𝐚 "]), max_size=4
    ),
    partitions=st.integers(1, 5),
)
def test_clean_word_count_matches_python_reference_for_any_partitioning(
    session, texts, patterns, partitions
):
    expected = Counter()
    for text in texts:
        cleaned_text = text.lower()
        for pattern in dict.fromkeys(patterns):
            cleaned_text = re.sub(pattern, "", cleaned_text)
        expected.update(re.findall(r"[^ \t\f]+", cleaned_text))
    counts_df = words.clean_word_count(
        lines(session, *texts).repartition(partitions), patterns=patterns
    )
    assert_rows_equal(counts_df, expected.items())


def test_zipf_fit_recovers_exact_power_law_and_requires_two_distinct_frequencies(spark):
    def fit(*frequencies):
        counts_df = spark.createDataFrame(
            [(str(i), n) for i, n in enumerate(frequencies)],
            "word string, frequency long",
        )
        return vocabulary.zipf_fit(counts_df).select(
            "unique_words", "slope", "r_squared"
        )

    assert_rows_equal(fit(60, 30, 20, 15, 12, 10), [(6, -1.0, 1.0)])
    assert_rows_equal(fit(3, 3, 3), [(3, None, None)])
