"""Shared steps for file-based jobs: reading with optional quarantine, and writing sorted text with counters."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyweave.operators.ordering import sort_by_key
from tallyweave.sinks.text import write_key_values
from tallyweave.sources.text import LineFormat, read_lines

logger = logging.getLogger(__name__)

Counters = dict[str, int]


@dataclass(frozen=True)
class JobResult:
    """The output `rows` and exact `counters` of a successful job. Failed jobs raise an exception instead."""

    rows: DataFrame
    counters: Counters = field(default_factory=dict)


def counted(df: DataFrame, metric_name: str) -> tuple[DataFrame, Observation]:
    """Return `df` and an observation that reports its row count as `metric_name` once it is written."""
    observation = Observation()
    return df.observe(observation, count("*").alias(metric_name)), observation


def read_records(
    spark: SparkSession, path: str, line_format: LineFormat, quarantine: str | None
) -> tuple[DataFrame, Counters]:
    """Parse the text files at `path`.

    Malformed lines are counted and written unchanged to the `quarantine` directory. If `quarantine` is
    None, the first malformed line fails the job.
    """
    lines = read_lines(spark, path)
    if quarantine is None:
        return line_format.parse(lines), {}
    malformed, observation = counted(line_format.malformed(lines), "malformed_lines")
    malformed.write.text(quarantine)
    return line_format.parse(lines, skip_malformed=True), observation.get


def write_sorted(df: DataFrame, output: str, metrics: Sequence[Column]) -> Counters:
    """Sort by all columns but the last, write the first and last as `key<TAB>value`, and collect `metrics`.

    Metrics are observed after the sort, because a sort reads its input twice.
    """
    return write_in_order(sort_by_key(df, *df.columns[:-1]), output, metrics)


def write_in_order(df: DataFrame, output: str, metrics: Sequence[Column]) -> Counters:
    """Write an already sorted DataFrame in the same format as `write_sorted`, and collect `metrics`."""
    observation = Observation()
    write_key_values(
        df.observe(observation, *metrics), output, df.columns[0], df.columns[-1]
    )
    logger.info("wrote %s: %s", output, observation.get)
    return observation.get
