"""Word-level corpus reports. Cleaned text is lowercased, with matches of the basic skip patterns removed."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.operators import histograms, vocabulary, word_usage, words
from tallyweave.plans import sql_fragments as sql
from tallyweave.sinks.text import write_key_values
from tallyweave.sources.dataset import (
    BASIC_PATTERNS,
    load_patterns,
    load_table,
    load_text_table,
)
from tallyweave.sources.text import read_counts
from tallyweave.storage import scratch

FILES_PER_PAGE = 100


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the raw text."""
    return words.word_count(load_text_table(spark, data_dir))


WORD_COUNT_SQL = sql.word_counts("line")


def clean_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the cleaned text."""
    return words.word_count(_load_clean_corpus(spark, data_dir))


CLEAN_WORD_COUNT_SQL = sql.word_counts(sql.CLEAN_LINE)


def lines_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, blank lines and words in each file."""
    return words.lines_per_file(load_text_table(spark, data_dir))


LINES_PER_FILE_SQL = f"""
SELECT file_name, count(*) AS num_lines, count(*) FILTER (n = 0) AS blank_lines, sum(n)::BIGINT AS num_words
FROM (SELECT file_name, len({sql.words("line")}) AS n FROM corpus_lines) GROUP BY 1
"""


def word_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a positional index of raw words, with file name, line number and position in the line."""
    return words.tokenize(
        load_text_table(spark, data_dir).select("file_name", "line_no", "line"),
        with_position=True,
    )


WORD_OCCURRENCES_SQL = f"""
SELECT file_name, line_no, unnest(range(1, len(words) + 1)) AS word_no, unnest(words) AS word
FROM (SELECT *, {sql.words("line")} AS words FROM corpus_lines)
"""


def clean_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned lines used as input to `clean_word_count`."""
    return (
        _load_clean_corpus(spark, data_dir)
        .select("file_name", "line_no", "line")
        .withColumnRenamed("line", "clean_line")
    )


CLEAN_CORPUS_LINES_SQL = (
    f"SELECT file_name, line_no, {sql.CLEAN_LINE} AS clean_line FROM corpus_lines"
)


def word_count_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and distinct words, with and without case folding and skip patterns."""
    return words.stats_per_setting(
        load_text_table(spark, data_dir), load_patterns(spark, data_dir)
    )


WORD_COUNT_COUNTERS_SQL = " UNION ALL ".join(
    f"""SELECT {case_sensitive} AS case_sensitive, {with_patterns} AS with_patterns,
        coalesce(sum(frequency), 0)::BIGINT AS input_words, count(*) AS unique_words FROM ({sql.word_counts(text_expr)})"""
    for case_sensitive, with_patterns, text_expr in [
        (True, False, "line"),
        (True, True, sql.strip_patterns("line")),
        (False, False, "lower(line)"),
        (False, True, sql.CLEAN_LINE),
    ]
)


def skip_pattern_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much text each skip pattern removes, to identify unused or overly broad rules."""
    return words.pattern_impact(
        words.fold_case(load_text_table(spark, data_dir)),
        load_patterns(spark, data_dir),
    )


SKIP_PATTERN_IMPACT_SQL = f"""
WITH RECURSIVE rules AS (
    SELECT regex_text, min(line_no) AS line_no, row_number() OVER (ORDER BY min(line_no)) AS step
    FROM skip_patterns WHERE file_name = '{BASIC_PATTERNS}' GROUP BY 1),
passes(step, rest, length_before) AS (
    SELECT 0::BIGINT, lower(line), 0::BIGINT FROM corpus_lines
    UNION ALL
    SELECT rules.step, regexp_replace(rest, regex_text, '', 'g'), length(rest)
    FROM passes JOIN rules ON rules.step = passes.step + 1)
SELECT line_no, regex_text, count(*) FILTER (length(rest) < length_before) AS lines_changed,
    coalesce(sum(length_before - length(rest)), 0)::BIGINT AS chars_deleted
FROM rules LEFT JOIN passes USING (step) GROUP BY ALL
"""


def document_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned words per language across multi-line documents."""
    documents = load_text_table(spark, data_dir, "documents")
    return words.clean_word_count(
        documents, "text", patterns=load_patterns(spark, data_dir), by=["lang"]
    )


DOCUMENT_WORD_COUNTS_SQL = sql.word_counts(
    sql.CLEAN_LINE,
    by="lang",
    table=r"(SELECT lang, unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS line FROM documents)",
)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent cleaned words and their relative frequencies."""
    return vocabulary.most_frequent(clean_word_count(spark, data_dir))


TOP_WORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY frequency DESC, word) AS place, *, frequency / sum(frequency) OVER () AS share
FROM ({CLEAN_WORD_COUNT_SQL}) QUALIFY place <= 100
"""


def word_frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write word counts as text, read them back and build a histogram of the frequencies."""
    counts_path = scratch.new_scratch_path(spark, "word-counts")
    write_key_values(word_count(spark, data_dir), counts_path, "word", "frequency")
    return histograms.count_histogram(read_counts(spark, counts_path)).toDF(
        "occurrences", "num_words"
    )


WORD_FREQUENCY_HISTOGRAM_SQL = f"""
SELECT frequency AS occurrences, count(*) AS num_words FROM ({WORD_COUNT_SQL}) GROUP BY 1
"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all lowercased words by frequency and compute the cumulative corpus coverage at each rank."""
    return vocabulary.rank_coverage(
        words.clean_word_count(load_text_table(spark, data_dir))
    )


WORD_RANK_COVERAGE_SQL = f"""
SELECT *, row_number() OVER by_rank AS word_rank, sum(frequency) OVER by_rank / sum(frequency) OVER () AS coverage
FROM ({sql.word_counts("lower(line)")}) WINDOW by_rank AS (ORDER BY frequency DESC, word)
"""


def word_zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law to lowercased words with a log-log regression of frequency on rank."""
    return vocabulary.zipf_fit(words.clean_word_count(load_text_table(spark, data_dir)))


WORD_ZIPF_FIT_SQL = f"""
SELECT count(*) AS unique_words,
    CASE WHEN min(y) < max(y) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(y) < max(y) THEN regr_intercept(y, x) END AS intercept,
    CASE WHEN min(y) < max(y) THEN regr_r2(y, x) END AS r_squared
FROM (SELECT ln(frequency) AS y, ln(row_number() OVER (ORDER BY frequency DESC)) AS x
      FROM ({sql.word_counts("lower(line)")}))
"""


def word_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with multiple case variants and report the most frequent variant of each."""
    return vocabulary.case_variants(word_count(spark, data_dir))


WORD_CASE_VARIANTS_SQL = f"""
SELECT lower(word) AS folded_word, count(*) AS num_spellings, sum(n)::BIGINT AS frequency,
    first(word ORDER BY n DESC, word) AS top_spelling, max(n) AS top_frequency
FROM ({WORD_COUNT_SQL}) spellings(word, n) GROUP BY 1 HAVING count(*) > 1
"""


def word_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each cleaned word to a sorted list of the files containing it."""
    return word_usage.file_index(
        words.word_count(_load_clean_corpus(spark, data_dir), by=["file_name"])
    )


WORD_FILE_INDEX_SQL = f"""
SELECT word, sum(frequency)::BIGINT AS frequency, count(*) AS num_files,
    list(file_name ORDER BY file_name) AS file_names
FROM ({sql.word_counts(sql.CLEAN_LINE, by="file_name")}) GROUP BY 1
"""


def word_file_index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index of cleaned words in pages of 100 file names, so each list fits in one task."""
    counts = words.word_count(_load_clean_corpus(spark, data_dir), by=["file_name"])
    return word_usage.file_index_pages(counts, FILES_PER_PAGE)


WORD_FILE_INDEX_PAGES_SQL = f"""
SELECT word, (place - 1) // {FILES_PER_PAGE} + 1 AS page, list(file_name ORDER BY file_name) AS file_names
FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY file_name) AS place
      FROM ({sql.word_counts(sql.CLEAN_LINE, by="file_name")}))
GROUP BY 1, 2
"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cleaned words in each file by TF-IDF score."""
    num_files = (
        load_table(spark, data_dir, "corpus_lines")
        .select("file_name")
        .distinct()
        .count()
    )
    return word_usage.keywords(
        words.word_count(_load_clean_corpus(spark, data_dir), by=["file_name"]),
        num_files,
    )


FILE_KEYWORDS_SQL = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY round(score, 9) DESC, word) AS place,
    word, frequency, score
FROM (SELECT *, frequency * ln((SELECT count(DISTINCT file_name) FROM corpus_lines)
                               / count(*) OVER (PARTITION BY word)) AS score
      FROM ({sql.word_counts(sql.CLEAN_LINE, by="file_name")}))
QUALIFY place <= 5
"""


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and lift of each bigram in the cleaned text."""
    return word_usage.pair_lift(_load_clean_corpus(spark, data_dir))


WORD_PAIR_COUNTS_SQL = f"""
SELECT *, frequency::DOUBLE * sum(frequency) OVER ()
    / (sum(frequency) OVER (PARTITION BY first_word) * sum(frequency) OVER (PARTITION BY second_word)) AS lift
FROM (SELECT first_word, second_word, count(*) AS frequency
      FROM (SELECT unnest(words) AS first_word, unnest(words[2:]) AS second_word
            FROM (SELECT {sql.words(sql.CLEAN_LINE)} AS words FROM corpus_lines))
      WHERE second_word IS NOT NULL GROUP BY ALL)
"""


def _load_clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return words.clean_lines(
        load_text_table(spark, data_dir), patterns=load_patterns(spark, data_dir)
    )
