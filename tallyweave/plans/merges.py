"""Reports that load an initial table, merge an incremental batch into it and return the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyweave.jobs.merges import (
    StoredCitationCounts,
    StoredStarCatalog,
    StoredWordCounts,
)
from tallyweave.plans import sql_fragments as sql
from tallyweave.sources.dataset import load_table, load_text_table
from tallyweave.storage import scratch

NEW_TEXT_SINCE = "2025-03-01 00:00:00"


def word_counts_merge(
    spark: SparkSession, data_dir: str, since: str = NEW_TEXT_SINCE
) -> DataFrame:
    """Return stored word counts after incrementally merging text written at or after `since` (UTC)."""
    lines = load_text_table(spark, data_dir)
    is_new = col("written_at") >= lit(since).cast("timestamp_ntz")
    counts = StoredWordCounts(spark, scratch.new_scratch_path(spark, "word-counts"))
    counts.load(lines.filter(~is_new))
    counts.merge(1, lines.filter(is_new))
    return counts.table.read()


WORD_COUNTS_MERGE_SQL = f"""
SELECT word, count(*) AS frequency, count(*) FILTER (written_at >= TIMESTAMP '{NEW_TEXT_SINCE}') AS added
FROM (SELECT written_at, unnest({sql.words("line")}) AS word FROM corpus_lines) GROUP BY 1
"""


def citation_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored citation counts after merging feed events, skipping citations that are already loaded."""
    edges = load_table(spark, data_dir, "patent_citations")
    counts = StoredCitationCounts(
        spark, scratch.new_scratch_path(spark, "citation-counts")
    )
    counts.load(edges)
    counts.merge(1, load_table(spark, data_dir, "citation_feed"), loaded=edges)
    return counts.table.read()


CITATION_COUNTS_UPSERT_SQL = """
SELECT cited, count(*) AS num_citations, count(event_id) AS added
FROM (SELECT cited, NULL AS event_id FROM patent_citations
      UNION ALL
      SELECT DISTINCT cited, event_id FROM citation_feed ANTI JOIN patent_citations USING (citing, cited)
      WHERE citing IS NOT NULL)
WHERE cited IS NOT NULL GROUP BY 1
"""


def star_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored catalog after upserting the latest raw reading for each star name."""
    catalog = StoredStarCatalog(spark, scratch.new_scratch_path(spark, "star-catalog"))
    catalog.load(load_table(spark, data_dir, "star_catalog"))
    catalog.merge(1, load_table(spark, data_dir, "star_lines"))
    return catalog.table.read()


STAR_CATALOG_UPSERT_SQL = f"""
WITH winners AS (
    SELECT name, distance FROM {sql.PARSED_STARS} WHERE name IS NOT NULL AND distance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY written_at DESC, file_name DESC, line_no DESC) = 1)
SELECT *, 'kept' AS outcome FROM star_catalog ANTI JOIN winners USING (name)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN star_catalog USING (name)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN star_catalog USING (name)
"""
