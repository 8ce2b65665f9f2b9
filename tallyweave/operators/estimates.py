"""Approximate aggregations using sketches and sampling, each computed in a single pass with bounded memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_format,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    posexplode,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyweave.functions.columns import explode_rows, total
from tallyweave.functions.text import split_into_words
from tallyweave.operators.citations import citation_counts
from tallyweave.operators.histograms import count_histogram
from tallyweave.operators.stars import filter_known_distance
from tallyweave.operators.words import tokenize
from tallyweave.storage.scratch import Snapshot

# HyperLogLog precision (log2 of the bucket count). The standard errors are 0.8% and 0.4%, respectively.
_VOCABULARY_PRECISION = 14
_COUNTER_PRECISION = 16

# KLL sketch size. Keeps the rank error below 0.02%.
_QUANTILE_SKETCH_SIZE = 16_384

# Partial sketches are first merged into this many groups, so no single task receives all of them.
_MERGE_GROUPS = 256


def approximate_percentiles(stars: DataFrame) -> DataFrame:
    """Return an observed `distance` for each percentile `pct` from 1 to 99, with a rank error within 0.1%.

    The KLL sketch preserves 64-bit integers, whereas `percentile_approx` would convert them to doubles.
    """
    partial_sketch = kll_sketch_agg_bigint("distance", _QUANTILE_SKETCH_SIZE).alias(
        "sketch"
    )
    merged = _aggregate_by_merge_group(
        filter_known_distance(stars), partial_sketch
    ).agg(
        kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
        count("*").alias("groups"),
    )
    values = kll_sketch_get_quantile_bigint(
        "sketch", lit([percent / 100 for percent in range(1, 100)])
    )
    percentiles = merged.select(
        posexplode(when(col("groups") > 0, values)).alias("index", "distance")
    )
    return percentiles.select((col("index") + 1).alias("pct"), "distance")


def daily_word_summaries(lines: DataFrame) -> DataFrame:
    """Return the exact `input_words` count and an HLL `sketch` of the words (about 16 kB) per `day` of `written_at`."""
    words = lines.select(
        col("written_at").cast("date").alias("day"),
        explode_outer(split_into_words(col("line"))).alias("word"),
    )
    return words.groupBy("day").agg(
        count("word").alias("input_words"),
        hll_sketch_agg("word", _VOCABULARY_PRECISION).alias("sketch"),
    )


def vocabulary_by_month(summaries: DataFrame) -> DataFrame:
    """Roll up `daily_word_summaries` into total and estimated distinct word counts per `span` (a month or `all`)."""
    aggregations = [
        total("input_words").alias("input_words"),
        hll_sketch_estimate(hll_union_agg("sketch", True)).alias("unique_words"),
    ]
    monthly = summaries.groupBy(date_format("day", "yyyy-MM").alias("span")).agg(
        *aggregations
    )
    return monthly.union(summaries.agg(lit("all").alias("span"), *aggregations))


def frequent_words(lines: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return every word accounting for at least 1 / `one_in` of all occurrences, with its estimated `frequency`.

    Frequent-items sketches keep the error below a quarter of that threshold, so words below half the
    threshold are never reported.
    """
    top_words = call_function(
        "approx_top_k", col("word"), lit(8 * one_in), lit(24 * one_in)
    )
    summaries = Snapshot(
        _aggregate_by_merge_group(
            tokenize(lines.select("line")),
            top_words.alias("leaders"),
            count("*").alias("words"),
        ),
        words=total("words"),
    )
    estimates = summaries.rows.select(inline("leaders")).groupBy(
        col("item").alias("word")
    )
    min_frequency = 0.75 * summaries.metrics["words"] / one_in
    return estimates.agg(F.sum("count").alias("frequency")).filter(
        col("frequency") >= min_frequency
    )


def distinct_citation_counters(edges: DataFrame) -> DataFrame:
    """Return a distinct-count `estimate` for non-null `citing` ids, `cited` ids, `patents` (their union) and `pairs`."""
    has_citing = col("citing").isNotNull()
    has_cited = col("cited").isNotNull()
    # Hash the ids first, because HLL sketches ignore empty strings.
    hashes = {
        "citing": when(has_citing, xxhash64("citing")),
        "cited": when(has_cited, xxhash64("cited")),
        "pairs": when(has_citing & has_cited, xxhash64("citing", "cited")),
    }
    partial_sketches = [
        hll_sketch_agg(value, _COUNTER_PRECISION).alias(name)
        for name, value in hashes.items()
    ]
    merged = _aggregate_by_merge_group(edges, *partial_sketches).agg(
        *(hll_union_agg(name, True).alias(name) for name in hashes)
    )
    sketches = {name: col(name) for name in hashes} | {
        "patents": hll_union("citing", "cited", True)
    }
    rows = [
        {"counter": lit(name), "estimate": hll_sketch_estimate(sketch)}
        for name, sketch in sketches.items()
    ]
    return merged.select(explode_rows(*rows))


def sampled_citation_histogram(
    edges: DataFrame, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the citation histogram by scaling up a 1 / `one_in` sample of the cited patents.

    Sampling is by hash of the id, so it keeps either all or none of a patent's rows, is deterministic
    across runs, and drops unsampled rows before the shuffle.
    """
    sample = edges.filter(pmod(xxhash64(lit(seed), "cited"), lit(one_in)) == 0)
    return count_histogram(citation_counts(sample)).withColumn(
        "frequency", col("frequency") * one_in
    )


def _aggregate_by_merge_group(df: DataFrame, *aggregations: Column) -> DataFrame:
    return (
        df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_group")
        .agg(*aggregations)
    )
