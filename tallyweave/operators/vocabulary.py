"""Vocabulary statistics. Each function takes word counts with `word` and `frequency` columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log,
    lower,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    struct,
    when,
)

from tallyweave.functions.columns import total
from tallyweave.operators.ordering import add_running_totals, top_k
from tallyweave.session import shuffle_partitions
from tallyweave.storage.scratch import Snapshot

_RANKS_PER_RUN = 100_000


def most_frequent(word_counts: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` most frequent words with their `share` of all occurrences, breaking ties by word."""
    counts = Snapshot(word_counts, occurrences=total("frequency"))
    top_words = top_k(counts.rows, [desc("frequency"), "word"], k)
    return top_words.withColumn(
        "share", col("frequency") / counts.metrics["occurrences"]
    )


def rank_coverage(word_counts: DataFrame) -> DataFrame:
    """Add each word's frequency rank (`word_rank`) and cumulative share of all occurrences (`coverage`)."""
    counts = Snapshot(word_counts, occurrences=total("frequency"))
    sort_keys = [desc("frequency"), "word"]
    ranked = add_running_totals(
        counts.rows, sort_keys, word_rank=lit(1), coverage=col("frequency")
    )
    return ranked.withColumn(
        "coverage", col("coverage") / counts.metrics["occurrences"]
    )


def case_variants(word_counts: DataFrame) -> DataFrame:
    """Return the case-folded words that have multiple case variants, each with its most frequent variant."""
    top_variant = F.min(struct((-col("frequency")).alias("rarity"), "word"))
    variant_stats = word_counts.groupBy(lower("word").alias("folded_word")).agg(
        count("*").alias("num_spellings"),
        F.sum("frequency").alias("frequency"),
        top_variant["word"].alias("top_spelling"),
        F.max("frequency").alias("top_frequency"),
    )
    return variant_stats.filter(col("num_spellings") > 1)


def zipf_fit(word_counts: DataFrame) -> DataFrame:
    """Fit `ln(frequency) = intercept + slope * ln(rank)` by least squares, with one point per word.

    Words of equal frequency have consecutive ranks, so the points are derived from the frequency
    histogram without sorting the vocabulary. N occurrences yield at most sqrt(2N) distinct frequencies.
    The fit is null unless there are at least two distinct frequencies.
    """
    histogram = word_counts.groupBy("frequency").agg(count("*").alias("words"))
    rank_ranges = histogram.withColumn(
        "last", F.sum("words").over(Window.orderBy(desc("frequency")))
    )
    chunk_starts = sequence(
        col("last") - col("words") + 1, col("last"), lit(_RANKS_PER_RUN)
    )
    num_partitions = shuffle_partitions(word_counts.sparkSession)
    chunks = rank_ranges.withColumn("start", explode(chunk_starts)).repartition(
        num_partitions, "start"
    )
    ranks = sequence("start", least("last", col("start") + _RANKS_PER_RUN - 1))
    points = chunks.withColumn("rank", explode(ranks))
    y, x = log("frequency"), log("rank")
    has_variance = F.min("frequency") < F.max("frequency")
    return points.agg(
        count("*").alias("unique_words"),
        when(has_variance, regr_slope(y, x)).alias("slope"),
        when(has_variance, regr_intercept(y, x)).alias("intercept"),
        when(has_variance, regr_r2(y, x)).alias("r_squared"),
    )
