"""Word count jobs that read text files and write sorted text output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tallyweave.functions.columns import total
from tallyweave.jobs.steps import JobResult, write_sorted
from tallyweave.operators.estimates import daily_word_summaries, vocabulary_by_month
from tallyweave.operators.words import (
    clean_word_count,
    fold_case,
    lines_per_file,
    word_count,
    word_counters,
)
from tallyweave.sources.text import read_lines, read_patterns, read_key_counts
from tallyweave.storage import paths


def word_count_job(spark: SparkSession, source: str, output: str) -> JobResult:
    """Count words without any normalization.

    `source` is a text file, directory or glob. `output` must not exist; results are written there as
    `word<TAB>frequency` lines, sorted by word in UTF-8 byte order.
    """
    paths.require_not_exists(spark, output)
    return _write_counts(word_count(read_lines(spark, source)), output)


def clean_word_count_job(
    spark: SparkSession,
    source: str,
    output: str,
    case_sensitive: bool = False,
    pattern_file: str | None = None,
) -> JobResult:
    """Count words after case folding and removing matches of the skip patterns in `pattern_file`.

    Input and output are the same as for `word_count_job`. An invalid pattern fails the job before it starts.
    """
    paths.require_not_exists(spark, output)
    patterns = read_patterns(spark, pattern_file) if pattern_file else []
    counts = clean_word_count(
        read_lines(spark, source), case_sensitive=case_sensitive, patterns=patterns
    )
    return _write_counts(counts, output)


def lines_per_file_job(spark: SparkSession, source: str, output: str) -> JobResult:
    """Count the lines in each text file and write sorted `file<TAB>lines` records. Empty files are omitted."""
    paths.require_not_exists(spark, output)
    line_counts = lines_per_file(
        read_lines(spark, source, with_file=True), "file"
    ).select("file", "num_lines")
    counters = write_sorted(
        line_counts,
        output,
        [count("*").alias("files"), total("num_lines").alias("lines")],
    )
    return JobResult(read_key_counts(spark, output, *line_counts.columns), counters)


def estimate_vocabulary(lines: DataFrame, summaries_path: str) -> JobResult:
    """Write compact daily summaries of the lowercased `lines` and estimate vocabulary size from them alone."""
    spark = lines.sparkSession
    paths.require_not_exists(spark, summaries_path)
    daily_summaries = daily_word_summaries(fold_case(lines))
    daily_summaries.write.parquet(summaries_path)
    return JobResult(
        vocabulary_by_month(
            spark.read.schema(daily_summaries.schema).parquet(summaries_path)
        )
    )


def _write_counts(counts: DataFrame, output: str) -> JobResult:
    counters = write_sorted(counts, output, word_counters())
    return JobResult(
        read_key_counts(counts.sparkSession, output, *counts.columns), counters
    )
