"""Reports on citation rows and raw citation lines. Duplicates and invalid IDs are counted as is."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.operators import audits, citations, histograms
from tallyweave.plans import sql_fragments as sql
from tallyweave.session import small_tasks
from tallyweave.sinks.catalog import publish_table
from tallyweave.sources.dataset import load_table
from tallyweave.sources.text import COUNT_FORMAT, EDGE_FORMAT
from tallyweave.storage.scratch import Snapshot

IDS_PER_PAGE = 1000


def citation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the citations received by each patent."""
    return citations.citation_counts(_load_edges(spark, data_dir))


CITATION_COUNTS_SQL = f"SELECT * FROM {sql.CITATION_COUNTS}"


def citation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of patents for each citation count."""
    return citations.citation_histogram(_load_edges(spark, data_dir))


CITATION_HISTOGRAM_SQL = """
SELECT num_citations, count(*) AS frequency
FROM (SELECT count(cited) AS num_citations FROM patent_citations GROUP BY cited) GROUP BY 1
"""


def citation_histogram_catalog_table(
    spark: SparkSession,
    data_dir: str,
    database: str = "citations",
    location: str | None = None,
) -> DataFrame:
    """The citation histogram, published as the managed table `citation_histogram`. A rerun replaces its rows.

    A new `database` is made at `location`, by default in the session's warehouse.
    """
    return publish_table(
        citation_histogram(spark, data_dir), database, "citation_histogram", location
    )


CITATION_HISTOGRAM_CATALOG_TABLE_SQL = CITATION_HISTOGRAM_SQL


def citation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the citations and distinct cited patents in the edge table."""
    return citations.citation_stats(_load_edges(spark, data_dir))


CITATION_STATS_SQL = """
SELECT count(cited) AS total_citations, count(DISTINCT cited) AS cited_patents FROM patent_citations
"""


def histogram_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid rows in `count_lines` and the histogram buckets they populate."""
    lines = load_table(spark, data_dir, "count_lines")
    return histograms.histogram_stats(COUNT_FORMAT.parse(lines, skip_malformed=True))


HISTOGRAM_STATS_SQL = f"""
SELECT count(*) AS input_rows, count(DISTINCT num_citations) AS buckets FROM {sql.STRICT_COUNTS}
"""


def reverse_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw citations into edges from the cited patent to the citing one, skipping malformed lines."""
    lines = load_table(spark, data_dir, "citation_lines")
    return citations.reverse_edges(EDGE_FORMAT.parse(lines, skip_malformed=True))


REVERSE_EDGES_SQL = f"SELECT cited AS src, citing AS dst FROM {sql.STRICT_EDGES}"


def citing_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patents citing each patent in pages of 1,000 IDs, to bound row size for storage and serving."""
    return citations.paginate_citing_lists(
        _load_edges(spark, data_dir).dropna(subset="cited"), IDS_PER_PAGE
    )


CITING_LIST_PAGES_SQL = f"""
SELECT cited, if(citer IS NULL, 1, (place - 1) // {IDS_PER_PAGE} + 1) AS page,
    coalesce(string_agg(citer, ',' ORDER BY citer), '') AS citing_list
FROM (SELECT cited, nullif(citing, '') AS citer, row_number() OVER (PARTITION BY cited ORDER BY citer) AS place
      FROM patent_citations WHERE cited IS NOT NULL)
GROUP BY 1, 2
"""


def most_cited_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most cited patents, with counts of citations and distinct citing patents."""
    return citations.most_cited(_load_edges(spark, data_dir))


MOST_CITED_PATENTS_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, cited) AS place, cited,
    count(*) AS num_citations, count(DISTINCT citing) AS num_citers
FROM patent_citations WHERE cited IS NOT NULL GROUP BY cited QUALIFY place <= 100
"""


def patent_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patent's in-degree and out-degree, including patents that are never cited."""
    edges = _load_edges(spark, data_dir)
    with small_tasks(spark, edges.count()):
        return Snapshot(citations.citation_degrees(edges)).rows


PATENT_DEGREES_SQL = """
SELECT patent, coalesce(received.n, 0) AS times_cited, coalesce(made.n, 0) AS times_citing,
    coalesce(received.partners, 0) AS distinct_citers, coalesce(made.partners, 0) AS distinct_references
FROM (SELECT cited, count(*), count(DISTINCT citing) FROM patent_citations GROUP BY 1) received(patent, n, partners)
FULL JOIN (SELECT citing, count(*), count(DISTINCT cited) FROM patent_citations GROUP BY 1) made(patent, n, partners)
USING (patent) WHERE patent IS NOT NULL
"""


def citation_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure citation concentration across cited patents: percentiles, top 1% share and Gini coefficient."""
    return histograms.concentration(citation_counts(spark, data_dir))


CITATION_CONCENTRATION_SQL = f"""
SELECT count(*) AS cited_patents, coalesce(sum(x), 0)::BIGINT AS total_citations,
    max(x) FILTER (i = ceil(n / 2)) AS median_citations, max(x) FILTER (i = ceil(99 * n / 100)) AS p99_citations,
    max(x) AS max_citations, sum(x) FILTER (i > n - ceil(n / 100)) / sum(x) AS top_percent_share,
    sum((2 * i - n - 1) * x) / (count(*) * sum(x)) AS gini
FROM (SELECT num_citations AS x, row_number() OVER (ORDER BY x) AS i, count(*) OVER () AS n FROM {sql.CITATION_COUNTS})
"""


def citation_power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law to the tail of the citation histogram for several lower cutoffs."""
    return histograms.fit_power_law(citation_counts(spark, data_dir))


CITATION_POWER_LAW_FIT_SQL = f"""
SELECT start::BIGINT AS min_citations, count(*) AS tail_patents,
    1 + count(*) / sum(ln(num_citations / (start - 0.5))) AS exponent, (exponent - 1) / sqrt(count(*)) AS std_error
FROM {sql.CITATION_COUNTS} JOIN unnest({list(histograms.TAIL_STARTS)}) starts(start) ON num_citations >= start
GROUP BY start
"""


def citation_job_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected counters of the count and histogram jobs from the raw citation lines."""
    return audits.citation_line_counters(load_table(spark, data_dir, "citation_lines"))


CITATION_JOB_COUNTERS_SQL = f"""
SELECT (SELECT count(*) FROM citation_lines) AS input_lines,
    (SELECT count(*) FROM {sql.CITATION_FIELDS} WHERE len(fields) < 2) AS malformed_lines,
    coalesce(sum(n), 0)::BIGINT AS total_citations, count(*) AS cited_patents, count(DISTINCT n) AS buckets
FROM (SELECT count(*) AS n FROM {sql.STRICT_EDGES} GROUP BY cited)
"""


def citation_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit raw citation files for lines that would fail the strict jobs or load with nulls or non-numeric IDs."""
    return audits.audit_citation_files(load_table(spark, data_dir, "citation_lines"))


CITATION_LINE_AUDIT_SQL = rf"""
SELECT file_name, count(*) AS num_lines, count(*) FILTER (len(fields) < 2) AS malformed_lines,
    count(*) FILTER (len(fields) > 2) AS extra_field_lines,
    count(*) FILTER (len(fields) >= 2
        AND NOT (regexp_full_match(fields[1], '[0-9]+') AND regexp_full_match(fields[2], '[0-9]+'))) AS odd_id_lines,
    count(*) FILTER (NOT contains(line, ',') OR fields[2] = '\N') AS null_cited_lines
FROM {sql.CITATION_FIELDS} GROUP BY 1
"""


def citation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate citations, self-citations and mutual citations, which inflate counts or should not exist."""
    return audits.find_suspect_citations(_load_edges(spark, data_dir))


CITATION_ANOMALIES_SQL = """
WITH pairs AS (
    SELECT citing, cited, count(*) AS num_rows FROM patent_citations
    WHERE citing IS NOT NULL AND cited IS NOT NULL GROUP BY ALL)
SELECT pairs.*, pairs.citing = pairs.cited AS is_self, NOT is_self AND back.citing IS NOT NULL AS is_mutual
FROM pairs LEFT JOIN pairs back ON back.citing = pairs.cited AND back.cited = pairs.citing
WHERE pairs.num_rows > 1 OR is_self OR is_mutual
"""


def _load_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "patent_citations")
