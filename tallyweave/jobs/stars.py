"""Jobs that generate, load, export and rank star tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweave.functions.fields import is_unencodable
from tallyweave.jobs.steps import JobResult, counted
from tallyweave.operators.stars import CLOSEST_COUNT, closest_stars, rank_by_distance
from tallyweave.sinks.sequence import overwrite_sequence_table
from tallyweave.sinks.text import write_delimited
from tallyweave.sources.dataset import STAR_SCHEMA
from tallyweave.sources.generated import (
    DEFAULT_SEED,
    DEFAULT_STAR_COUNT,
    generate_stars,
)
from tallyweave.sources.sequence import open_sequence_table
from tallyweave.sources.text import external_table, read_delimited, read_lines
from tallyweave.storage import paths


def generate_stars_job(
    spark: SparkSession,
    output: str,
    count: int = DEFAULT_STAR_COUNT,
    seed: int = DEFAULT_SEED,
    replace: bool = False,
) -> JobResult:
    """Write random stars as `name<U+0001>distance` lines. Rows are deterministic for a given count and seed."""
    write_delimited(generate_stars(spark, count, seed), output, replace=replace)
    return JobResult(read_delimited(spark, output, STAR_SCHEMA), {"stars": count})


def load_stars_job(spark: SparkSession, location: str, warehouse: str) -> JobResult:
    """Overwrite the SequenceFile table `stars_data` with the rows from raw star files.

    The files at `location` are registered as the external table `raw_stars`; malformed fields read as null.
    """
    stars = external_table(spark, "raw_stars", location, STAR_SCHEMA)
    return JobResult(overwrite_sequence_table(stars, warehouse, "stars_data"))


def closest_stars_job(
    spark: SparkSession, location: str, warehouse: str, k: int = CLOSEST_COUNT
) -> JobResult:
    """Load raw star files into `stars_data`, then overwrite the table `closest_stars` with the `k` closest."""
    load_stars_job(spark, location, warehouse)
    return rank_stars_job(spark, warehouse, k=k)


def rank_stars_job(
    spark: SparkSession,
    warehouse: str,
    table: str = "stars_data",
    k: int = CLOSEST_COUNT,
) -> JobResult:
    """Overwrite the table `closest_stars` with the `k` closest stars from another existing `table`."""
    if table == "closest_stars":
        raise ValueError(
            "closest_stars cannot be both the table to rank and the result"
        )
    stars = open_sequence_table(spark, warehouse, table)
    return JobResult(
        overwrite_sequence_table(closest_stars(stars, k), warehouse, "closest_stars")
    )


def export_stars(
    stars: DataFrame, output: str, quarantine: str, replace: bool = False
) -> JobResult:
    """Export `stars` as text that round-trips losslessly. The result contains the written lines.

    Rows whose name cannot be encoded are written to `quarantine` as Parquet. Fails if either
    directory already exists, unless `replace` is set.
    """
    spark = stars.sparkSession
    if not replace:
        paths.require_not_exists(spark, output, quarantine)
    has_invalid_name = is_unencodable([col("name")])
    rejected, quarantine_observation = counted(
        stars.filter(has_invalid_name), "unfit_rows"
    )
    with paths.new_output(spark, quarantine, replace) as quarantine_dir:
        rejected.write.parquet(quarantine_dir)
    exported, export_observation = counted(
        stars.filter(~has_invalid_name).select("name", "distance"), "lines"
    )
    write_delimited(exported, output, replace=replace)
    return JobResult(
        read_lines(spark, output), export_observation.get | quarantine_observation.get
    )


def sort_stars(stars: DataFrame, output: str) -> JobResult:
    """Write all `stars` with their rank (`place`) to Parquet, globally sorted by distance in file name order."""
    spark = stars.sparkSession
    paths.require_not_exists(spark, output)
    ranked, observation = counted(rank_by_distance(stars), "stars")
    ranked.write.parquet(output)
    return JobResult(spark.read.schema(ranked.schema).parquet(output), observation.get)
