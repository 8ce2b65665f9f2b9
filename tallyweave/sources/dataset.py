"""Readers for the reports' input dataset: a directory with one `NAME.parquet` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweave.storage import paths

EDGE_SCHEMA = "citing string, cited string"
STAR_SCHEMA = "name string, distance bigint"

# Timestamps are in UTC. The `*_lines` tables contain raw text files, one row per line.
SCHEMAS = {
    "corpus_lines": "file_name string, line_no bigint, line string, written_at timestamp_ntz",
    "skip_patterns": "file_name string, line_no bigint, regex_text string",
    "file_topics": "file_name string, topic string, held_out boolean",
    "documents": "doc_id bigint, text string, lang string",
    "patent_citations": EDGE_SCHEMA,
    "citation_lines": "file_name string, line_no bigint, line string",
    "citation_feed": (
        "event_id bigint, citing string, cited string, cited_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "patent_fields": "patent string, tech_field string, held_out boolean",
    "count_lines": "file_name string, line_no bigint, line string",
    "star_lines": "file_name string, line_no bigint, line string, written_at timestamp_ntz",
    "star_catalog": STAR_SCHEMA,
}

# Rule sets in `skip_patterns`. Basic removes links, markup and punctuation; extended then also removes words.
BASIC_PATTERNS = "basic.txt"
EXTENDED_PATTERNS = "extended.txt"

# Patterns are embedded in the query plan, so larger rule sets are rejected.
MAX_PATTERNS = 100_000


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        paths.join(data_dir, f"{table_name}.parquet")
    )


def load_text_table(
    spark: SparkSession, data_dir: str, table_name: str = "corpus_lines"
) -> DataFrame:
    """Read a table and apply `ensure_min_parallelism`, since its rows are expensive to process."""
    return ensure_min_parallelism(load_table(spark, data_dir, table_name))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it has fewer partitions; otherwise return it unchanged."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def load_patterns(
    spark: SparkSession, data_dir: str, rule_set: str = BASIC_PATTERNS
) -> dict[str, int]:
    """Map each distinct pattern in `rule_set` to its first line number, in the order the patterns are applied."""
    rules = load_table(spark, data_dir, "skip_patterns").filter(
        col("file_name") == rule_set
    )
    rows = rules.select("line_no", "regex_text").take(MAX_PATTERNS + 1)
    if len(rows) > MAX_PATTERNS:
        raise ValueError(f"{rule_set} has more than {MAX_PATTERNS} patterns")
    first_line_by_pattern: dict[str, int] = {}
    for line_no, pattern in sorted(rows):
        first_line_by_pattern.setdefault(pattern, line_no)
    return first_line_by_pattern
