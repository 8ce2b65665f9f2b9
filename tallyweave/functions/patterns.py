"""Skip patterns: Java regular expressions applied in order to remove matching text from a line.

Every pattern is a literal in the query plan and is compiled once per task. Most patterns match few lines,
so a cheap substring search for a required literal acts as a prefilter before the regex engine runs.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import groupby
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    length,
    lit,
    regexp_replace,
    sequence,
    struct,
    when,
)

_PATTERNS_PER_GROUP = 8

# Match a single literal character, or a character class that only lists literals.
_LITERAL = r"[^\\.^$|?*+()\[\]{}]|\\[\\.^$|?*+()\[\]{}]"
_SINGLE_CHARACTER = re.compile(
    rf"(?P<literal>{_LITERAL})|\[(?P<listed>[^\\^&\[\]-]+)\]"
)

# Tokenize a pattern without groups or alternation into required literal characters and other tokens.
_REGEX_TOKEN = re.compile(
    rf"(?P<literal>{_LITERAL})(?![?*+])|(?:{_LITERAL}|\[\^?[^\[\]^]+(?<!\\)\]|\\[bdstw]|[.^$])[?*+]*"
)


def validate_patterns(patterns: Iterable[str]) -> list[str]:
    """Validate and deduplicate `patterns`, preserving their order.

    Raises `ValueError` for an invalid pattern, so the job fails before it starts, regardless of the
    input data.
    """
    if isinstance(patterns, str):
        raise TypeError(
            "patterns must be a list of regular expressions, not a single string"
        )
    unique_patterns = list(dict.fromkeys(patterns))
    compile_java_regex = SparkSession.active()._jvm.java.util.regex.Pattern.compile
    for pattern in unique_patterns:
        try:
            compile_java_regex(pattern)
        except (IllegalArgumentException, Py4JJavaError) as error:
            raise ValueError(f"invalid skip pattern {pattern!r}: {error}") from None
    return unique_patterns


def remove_patterns(line: Column, patterns: Iterable[str]) -> Column:
    """Remove all matches of each distinct pattern from `line`, applying the patterns in order.

    Folding over groups of patterns keeps the expression tree shallow, however many patterns there are.
    """
    groups = list(
        _group_patterns(
            _merge_character_patterns(
                pattern for pattern in validate_patterns(patterns) if pattern
            )
        )
    )

    def apply_group(text: Column, index: int) -> Column:
        return when(
            _may_match(text, groups[index]),
            reduce(_remove_pattern, groups[index], text),
        ).otherwise(text)

    return _fold_steps(len(groups), line, apply_group)


def count_deletions_per_pattern(line: Column, patterns: Iterable[str]) -> Column:
    """Count the characters `remove_patterns` deletes from `line`, as an array of (`step`, `deleted`) structs.

    `step` is the zero-based index among the distinct patterns, and `deleted` is in code points. Patterns that
    delete nothing may be omitted.
    """
    unique_patterns = validate_patterns(patterns)

    def apply_pattern(state: Column, index: int) -> Column:
        before = state["text"]
        after = _remove_pattern(state["text"], unique_patterns[index])
        entry = struct(
            lit(index).alias("step"), (length(before) - length(after)).alias("deleted")
        )
        next_state = struct(
            after.alias("text"), concat(state["log"], array(entry)).alias("log")
        )
        return when(_may_match(before, [unique_patterns[index]]), next_state).otherwise(
            state
        )

    initial_state = struct(
        line.alias("text"),
        array().cast("array<struct<step int, deleted int>>").alias("log"),
    )
    return _fold_steps(len(unique_patterns), initial_state, apply_pattern)["log"]


def extract_required_literal(pattern: str) -> str:
    """Return the longest literal every match of a simple pattern must contain, or "" if none can be determined."""
    tokens = list(_REGEX_TOKEN.finditer(pattern))
    if "".join(token[0] for token in tokens) != pattern:
        return ""
    runs = groupby((token["literal"] for token in tokens), key=bool)
    return max(
        (
            "".join(literal[-1] for literal in run)
            for is_literal, run in runs
            if is_literal
        ),
        key=len,
        default="",
    )


def _merge_character_patterns(patterns: Iterable[str]) -> Iterator[str]:
    """Merge consecutive single-character patterns into one character class, since their order does not matter."""
    for is_single_char, run in groupby(
        patterns, key=lambda pattern: bool(_SINGLE_CHARACTER.fullmatch(pattern))
    ):
        if is_single_char:
            chars = "".join(
                match["listed"] or match["literal"][-1]
                for match in map(_SINGLE_CHARACTER.fullmatch, run)
            )
            yield "[" + "".join(
                rf"\x{{{ord(character):x}}}" for character in chars
            ) + "]"
        else:
            yield from run


def _group_patterns(patterns: Iterable[str]) -> Iterator[list[str]]:
    """Yield small groups of consecutive patterns, separating those that can be prefiltered from the rest."""
    for _, consecutive in groupby(
        patterns, key=lambda pattern: bool(extract_required_literal(pattern))
    ):
        run = list(consecutive)
        yield from (
            run[start : start + _PATTERNS_PER_GROUP]
            for start in range(0, len(run), _PATTERNS_PER_GROUP)
        )


def _may_match(text: Column, patterns: Sequence[str]) -> Column:
    return reduce(
        or_, (text.contains(extract_required_literal(pattern)) for pattern in patterns)
    )


def _remove_pattern(text: Column, pattern: str) -> Column:
    return regexp_replace(text, pattern, "")


def _fold_steps(
    num_steps: int, initial_state: Column, apply_step: Callable[[Column, int], Column]
) -> Column:
    """Fold `apply_step(state, index)` over the step indexes, dispatching to each step by binary search."""
    if not num_steps:
        return initial_state

    def dispatch(state: Column, index: Column, low: int, high: int) -> Column:
        if low == high:
            return apply_step(state, low)
        middle = (low + high) // 2
        lower_half = when(index <= middle, dispatch(state, index, low, middle))
        return lower_half.otherwise(dispatch(state, index, middle + 1, high))

    indexes = sequence(lit(0), lit(num_steps - 1))
    return aggregate(
        indexes,
        initial_state,
        lambda state, index: dispatch(state, index, 0, num_steps - 1),
    )
