"""Path-based CLI wrappers for the jobs that take DataFrames."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.jobs import merges, stars
from tallyweave.jobs.steps import JobResult, counted
from tallyweave.plans import reports
from tallyweave.sources.dataset import SCHEMAS
from tallyweave.sources.text import read_lines, read_patterns
from tallyweave.storage import paths
from tallyweave.streaming import citations as citation_streams
from tallyweave.streaming.base import stream_lines, stream_rows
from tallyweave.streaming.stars import ClosestStarsStream
from tallyweave.streaming.words import DailyTopWordsStream, WordCountStream

# Stream name -> (job class, table that defines its Parquet input schema). None means text input.
STREAMS = {
    "word-counts": (WordCountStream, None),
    "daily-top-words": (DailyTopWordsStream, "corpus_lines"),
    "citation-ingest": (citation_streams.CitationIngestStream, "citation_lines"),
    "citation-counts": (citation_streams.CitationCountStream, "citation_feed"),
    "citation-histogram": (citation_streams.CitationHistogramStream, "citation_feed"),
    "weekly-citations": (citation_streams.WeeklyCitationStream, "citation_feed"),
    "citation-milestones": (citation_streams.CitationMilestoneStream, "citation_feed"),
    "closest-stars": (ClosestStarsStream, None),
}


def export_stars_job(
    spark: SparkSession,
    catalog: str,
    output: str,
    quarantine: str,
    replace: bool = False,
) -> JobResult:
    """Export a Parquet star table as delimited text, quarantining rows that cannot be encoded."""
    return stars.export_stars(
        _read_parquet(spark, catalog, "star_catalog"), output, quarantine, replace
    )


def sort_stars_job(spark: SparkSession, catalog: str, output: str) -> JobResult:
    """Sort a Parquet star table by distance into ordered, numbered files."""
    return stars.sort_stars(_read_parquet(spark, catalog, "star_catalog"), output)


def merge_word_counts_job(
    spark: SparkSession, folder: str, batch: int, source: str
) -> JobResult:
    """Merge word counts from text files into the counts stored in a folder. Batches are numbered from 0."""
    counts = merges.StoredWordCounts(spark, folder)
    counts.merge(batch, read_lines(spark, source))
    return _result_with_row_count(counts.table.read())


def merge_citation_counts_job(
    spark: SparkSession, folder: str, batch: int, edges: str, events: str
) -> JobResult:
    """Merge Parquet citation events into the stored counts of an edge table. Batches are numbered from 1."""
    edges_df = _read_parquet(spark, edges, "patent_citations")
    counts = merges.StoredCitationCounts(spark, folder)
    counts.load(edges_df)
    counts.merge(
        _validate_incremental_batch(batch),
        _read_parquet(spark, events, "citation_feed"),
        edges_df,
    )
    return _result_with_row_count(counts.table.read())


def merge_edges_job(
    spark: SparkSession, folder: str, batch: int, edges: str, export: str
) -> JobResult:
    """Merge raw citation files into the stored copy of an edge table. Batches are numbered from 1."""
    stored_edges = merges.StoredEdges(spark, folder)
    stored_edges.load(_read_parquet(spark, edges, "patent_citations"))
    stored_edges.merge(_validate_incremental_batch(batch), export)
    return _result_with_row_count(stored_edges.table.read())


def merge_star_readings_job(
    spark: SparkSession, folder: str, batch: int, catalog: str, readings: str
) -> JobResult:
    """Merge Parquet star readings into the stored copy of a catalog. Batches are numbered from 1."""
    stored_catalog = merges.StoredStarCatalog(spark, folder)
    stored_catalog.load(_read_parquet(spark, catalog, "star_catalog"))
    stored_catalog.merge(
        _validate_incremental_batch(batch), _read_parquet(spark, readings, "star_lines")
    )
    return _result_with_row_count(stored_catalog.table.read())


def stream_job(
    spark: SparkSession,
    stream: str,
    inbox: str,
    folder: str,
    available_now: bool = False,
    max_files_per_batch: int | None = None,
    pattern_file: str | None = None,
) -> JobResult:
    """Start or resume a streaming job that reads new files from `inbox` and stores its tables in `folder`.

    Runs until stopped or, with `available_now`, until all available input is processed. The two word streams
    accept a `pattern_file`.
    """
    job_class, table = STREAMS[stream]
    job = job_class(
        spark,
        folder,
        **({"patterns": read_patterns(spark, pattern_file)} if pattern_file else {})
    )
    if table is None:
        input_df = stream_lines(spark, inbox, max_files_per_batch)
    else:
        input_df = stream_rows(spark, inbox, SCHEMAS[table], max_files_per_batch)
    job.start(input_df, available_now).awaitTermination()
    return _result_with_row_count(job.result.read())


def report_job(
    spark: SparkSession, report: str, data_dir: str, output: str
) -> JobResult:
    """Run a report on the Parquet dataset and write it as Parquet. The output path must not already exist."""
    paths.require_not_exists(spark, output)
    report_df, observation = counted(reports()[report](spark, data_dir), "rows")
    report_df.write.parquet(output)
    return JobResult(
        spark.read.schema(report_df.schema).parquet(output), observation.get
    )


def _read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def _validate_incremental_batch(batch: int) -> int:
    if batch < 1:
        raise ValueError("batch 0 is the starting table, so merges are numbered from 1")
    return batch


def _result_with_row_count(df: DataFrame) -> JobResult:
    return JobResult(df, {"rows": df.count()})
