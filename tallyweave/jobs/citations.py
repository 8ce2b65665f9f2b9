"""Jobs that build citation lists, counts and histograms from raw text files.

Output and quarantine directories must not already exist. A malformed line fails the job unless a
`quarantine` directory is provided.
"""

import logging
from contextlib import nullcontext

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallyweave.functions.columns import total
from tallyweave.functions.fields import COMMA, TAB
from tallyweave.jobs.steps import (
    Counters,
    JobResult,
    read_records,
    write_in_order,
    write_sorted,
)
from tallyweave.operators.citations import (
    citation_counts,
    citation_histogram,
    paginate_citing_lists,
    citing_lists,
)
from tallyweave.operators.cleanup import (
    HEADER,
    MISSING_ID,
    accepted_pairs,
    repair_citation_lines,
)
from tallyweave.operators.histograms import count_histogram, histogram_counters
from tallyweave.operators.skew import HotKeys
from tallyweave.sinks.sequence import overwrite_sequence_table
from tallyweave.sinks.text import write_delimited, write_key_values
from tallyweave.sources.dataset import EDGE_SCHEMA
from tallyweave.sources.text import (
    COUNT_FORMAT,
    EDGE_FORMAT,
    STORABLE_EDGE_FORMAT,
    LineFormat,
    external_table,
    read_delimited,
    read_lines,
    read_key_counts,
)
from tallyweave.storage import paths
from tallyweave.storage.scratch import Snapshot
from tallyweave.storage.stage import Stage

logger = logging.getLogger(__name__)

HISTOGRAM_SCHEMA = "num_citations bigint, frequency bigint"


def citation_cleanup_job(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> JobResult:
    """Clean a raw export into deduplicated, unquoted `citing,cited` lines that pass strict parsing.

    Headers and lines with a missing id are written unchanged to `quarantine` as `reason<TAB>line`. The
    result contains the written pairs, with the number of source lines for each in `num_lines`.
    """
    paths.require_not_exists(spark, output, quarantine)
    repaired = repair_citation_lines(read_lines(spark, source))
    reason = col("reason")
    rejected = Observation()
    metrics = [
        count_if(reason == code).alias(f"{code}_lines") for code in (MISSING_ID, HEADER)
    ]
    write_key_values(
        repaired.filter(reason.isNotNull()).observe(rejected, *metrics),
        quarantine,
        "reason",
        "line",
    )
    pairs = Snapshot(accepted_pairs(repaired), lines=total("num_lines"))
    write_delimited(pairs.rows.select("citing", "cited"), output, COMMA)
    return JobResult(
        pairs.rows,
        {"pairs": pairs.count, "accepted_lines": pairs.metrics["lines"]} | rejected.get,
    )


def citing_lists_job(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str | None = None,
    ids_per_line: int | None = None,
) -> JobResult:
    """Build an inverted index of `citing,cited` files as sorted `cited<TAB>citing,citing,...` lines.

    A line is limited to 2 GB. If `ids_per_line` is set, longer lists are split across consecutive lines
    with the same cited id, so no task has to hold an entire list in memory.
    """
    paths.require_not_exists(spark, output, quarantine)
    edges, read_counters = read_records(spark, source, EDGE_FORMAT, quarantine)
    # Detecting and splitting hot keys takes several passes, so materialize the edges to parse the text only once.
    parsed = Snapshot(edges)
    if ids_per_line is None:
        lists = citing_lists(
            parsed.rows, HotKeys.detect(parsed.rows, "cited", parsed.count)
        )
        write_counters = write_in_order(
            lists, output, [count("*").alias("cited_patents")]
        )
    else:
        lists = paginate_citing_lists(parsed.rows, ids_per_line)
        write_counters = write_sorted(
            lists, output, [count_if(col("page") == 1).alias("cited_patents")]
        )
    return JobResult(
        lists, {"total_citations": parsed.count} | write_counters | read_counters
    )


def citation_counts_job(
    spark: SparkSession, source: str, output: str, quarantine: str | None = None
) -> JobResult:
    """Count `citing,cited` lines per cited id and write sorted `cited<TAB>count` lines."""
    counters = _count_citations(spark, source, output, quarantine, EDGE_FORMAT)
    return JobResult(read_key_counts(spark, output, "cited", "num_citations"), counters)


def count_histogram_job(
    spark: SparkSession, source: str, output: str, quarantine: str | None = None
) -> JobResult:
    """Aggregate `id<TAB>count` files into numerically sorted `count<TAB>frequency` lines."""
    paths.require_not_exists(spark, output, quarantine)
    counts, read_counters = read_records(spark, source, COUNT_FORMAT, quarantine)
    write_counters = write_sorted(count_histogram(counts), output, histogram_counters())
    return JobResult(
        read_delimited(spark, output, HISTOGRAM_SCHEMA, TAB),
        write_counters | read_counters,
    )


def counts_to_histogram_job(
    spark: SparkSession,
    source: str,
    counts: str,
    histogram: str,
    quarantine: str | None = None,
) -> JobResult:
    """Write citation counts to `counts` and their histogram to `histogram`, as two resumable stages.

    Completed stages are skipped, and partial output is never read. A directory that this job did not
    write, or wrote from a different `source` path, is rejected and left untouched. The same applies to
    an existing histogram whose counting stage is incomplete.
    """
    if not Stage(spark, counts, source).is_finished:
        paths.require_not_exists(spark, histogram)
    histogram_stage = Stage(spark, histogram, source)
    counters = run_counting_stage(spark, source, counts, quarantine)
    if not histogram_stage.is_finished:
        with histogram_stage.writing() as output_dir:
            counters |= count_histogram_job(spark, counts, output_dir).counters
    return JobResult(read_delimited(spark, histogram, HISTOGRAM_SCHEMA, TAB), counters)


def run_counting_stage(
    spark: SparkSession, source: str, counts: str, quarantine: str | None = None
) -> Counters:
    """Run the first stage of `counts_to_histogram_job`. Lines with a tab in the cited id count as malformed."""
    stage = Stage(spark, counts, source)
    if stage.is_finished:
        logger.info("reusing the finished stage in %s", counts)
        return {}
    quarantine_context = (
        nullcontext()
        if quarantine is None
        else Stage(spark, quarantine, source).writing()
    )
    with stage.writing() as output_dir, quarantine_context as quarantine_dir:
        return _count_citations(
            spark, source, output_dir, quarantine_dir, STORABLE_EDGE_FORMAT
        )


def histogram_table_job(
    spark: SparkSession, location: str, warehouse: str
) -> JobResult:
    """Replace the SequenceFile table `citation_histogram` with the histogram of raw citation files.

    The files at `location` become the table `raw_citations`, which reads bad fields as null.
    """
    edges = external_table(spark, "raw_citations", location, EDGE_SCHEMA, COMMA)
    return JobResult(
        overwrite_sequence_table(
            citation_histogram(edges), warehouse, "citation_histogram"
        )
    )


def _count_citations(
    spark: SparkSession,
    source: str,
    output: str,
    quarantine: str | None,
    line_format: LineFormat,
) -> Counters:
    paths.require_not_exists(spark, output, quarantine)
    edges, read_counters = read_records(spark, source, line_format, quarantine)
    metrics = [
        total("num_citations").alias("total_citations"),
        count("*").alias("cited_patents"),
    ]
    return write_sorted(citation_counts(edges), output, metrics) | read_counters
