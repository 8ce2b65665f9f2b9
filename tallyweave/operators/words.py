"""Text cleaning, tokenization and word counts."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    lower,
    posexplode,
    size,
    when,
)

from tallyweave.functions.columns import explode_rows, total
from tallyweave.functions.patterns import count_deletions_per_pattern, remove_patterns
from tallyweave.functions.text import split_into_lines, split_into_words


def tokenize(
    df: DataFrame, column: str = "line", with_position: bool = False
) -> DataFrame:
    """Explode `column` into one row per `word`. `with_position` adds the 1-based position `word_no`."""
    other_cols = df.drop(column).columns
    words = split_into_words(col(column))
    if not with_position:
        return df.select(*other_cols, explode(words).alias("word"))
    tokens = df.select(*other_cols, posexplode(words).alias("word_no", "word"))
    return tokens.withColumn("word_no", col("word_no").cast("long") + 1)


def fold_case(
    df: DataFrame, column: str = "line", case_sensitive: bool = False
) -> DataFrame:
    """Lowercase `column` unless `case_sensitive` is set."""
    return df if case_sensitive else df.withColumn(column, lower(column))


def strip_patterns(
    df: DataFrame, column: str = "line", patterns: Iterable[str] = ()
) -> DataFrame:
    """Remove the matches of each pattern from `column`, applying the patterns in order.

    Patterns are applied per line, so a multiline value is exploded into one row per line.
    """
    lines = df.withColumn(column, explode(split_into_lines(col(column))))
    return lines.withColumn(column, remove_patterns(col(column), patterns))


def clean_lines(
    df: DataFrame,
    column: str = "line",
    case_sensitive: bool = False,
    patterns: Iterable[str] = (),
) -> DataFrame:
    """Apply case folding, then remove skip pattern matches. The patterns themselves are not case-folded."""
    return strip_patterns(fold_case(df, column, case_sensitive), column, patterns)


def word_count(
    df: DataFrame, column: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the `frequency` of each `word` without normalization, optionally grouped by the `by` columns."""
    return (
        tokenize(df.select(*by, column), column)
        .groupBy(*by, "word")
        .agg(count("*").alias("frequency"))
    )


def clean_word_count(
    df: DataFrame,
    column: str = "line",
    case_sensitive: bool = False,
    patterns: Iterable[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Apply `clean_lines` and then `word_count`, using one scan and one shuffle of partial counts."""
    return word_count(clean_lines(df, column, case_sensitive, patterns), column, by)


def word_counters() -> list[Column]:
    """Return aggregate expressions over word counts: `input_words` (total occurrences) and `unique_words`."""
    return [
        total("frequency").alias("input_words"),
        count("word").alias("unique_words"),
    ]


def word_stats(word_counts: DataFrame) -> DataFrame:
    """Aggregate word counts into a single row of `word_counters`."""
    return word_counts.agg(*word_counters())


def stats_per_setting(lines: DataFrame, patterns: Iterable[str]) -> DataFrame:
    """Compute `word_counters` for each combination of `case_sensitive` and `with_patterns` in a single scan."""
    settings = explode_rows(
        *(
            {"case_sensitive": lit(case_sensitive), "with_patterns": lit(with_patterns)}
            for case_sensitive, with_patterns in product((False, True), repeat=2)
        )
    )
    group_cols = ["case_sensitive", "with_patterns"]
    line = col("line")
    variants = (
        lines.select(line, settings)
        .withColumn("line", when(col("case_sensitive"), line).otherwise(lower(line)))
        .withColumn(
            "line",
            when(col("with_patterns"), remove_patterns(line, patterns)).otherwise(line),
        )
    )
    all_settings = lines.sparkSession.range(1).select(settings)
    counts = word_count(variants, by=group_cols).unionByName(
        all_settings, allowMissingColumns=True
    )
    return counts.groupBy(*group_cols).agg(*word_counters())


def lines_per_file(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Compute `num_lines`, `blank_lines` (lines with no words) and `num_words` for each file."""
    words_per_line = lines.select(
        file_col, size(split_into_words(col("line"))).alias("words")
    )
    return words_per_line.groupBy(file_col).agg(
        count("*").alias("num_lines"),
        count_if(col("words") == 0).alias("blank_lines"),
        F.sum("words").alias("num_words"),
    )


def pattern_impact(lines: DataFrame, patterns: Mapping[str, int]) -> DataFrame:
    """Compute `lines_changed` and `chars_deleted` for each pattern when all are applied in order.

    `patterns` maps each regular expression to the `line_no` under which it is reported.
    """
    impact = (
        lines.select(inline(count_deletions_per_pattern(col("line"), patterns)))
        .filter(col("deleted") > 0)
        .groupBy("step")
        .agg(count("*").alias("lines_changed"), F.sum("deleted").alias("chars_deleted"))
    )
    rules = lines.sparkSession.createDataFrame(
        [
            (step, line_no, pattern)
            for step, (pattern, line_no) in enumerate(patterns.items())
        ],
        "step int, line_no bigint, regex_text string",
    )
    return (
        rules.join(impact, "step", "left")
        .drop("step")
        .fillna(0, ["lines_changed", "chars_deleted"])
    )
