"""Histograms of counts, and statistics derived from them.

Counts that sum to at most N have fewer than sqrt(2N) distinct values: about three million for five
trillion citations. Window functions over a histogram are therefore cheap and avoid a global sort of all ids.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from tallyweave.functions.columns import total

TAIL_STARTS = (1, 2, 5, 10, 20, 50, 100)


def count_histogram(counts: DataFrame, column: str = "num_citations") -> DataFrame:
    """Count the rows for each value of `column` as `frequency`. Empty buckets are omitted."""
    return counts.groupBy(column).agg(F.count("*").alias("frequency"))


def histogram_counters() -> list[Column]:
    """Return aggregate expressions for a histogram's total frequency (`input_rows`) and number of `buckets`."""
    return [total("frequency").alias("input_rows"), F.count("*").alias("buckets")]


def histogram_stats(counts: DataFrame) -> DataFrame:
    """Return one row with the `histogram_counters` for the given citation counts."""
    return count_histogram(counts).agg(*histogram_counters())


def concentration(counts: DataFrame) -> DataFrame:
    """Return one row of statistics on how concentrated citations are among the patents in `counts`.

    The median and 99th percentile use the nearest-rank method. `top_percent_share` is the share of
    citations received by the top 1% of patents (patent count rounded up), and `gini` is the Gini coefficient.
    """
    count = col("num_citations")
    frequency = col("frequency")
    cumulative_window = Window.orderBy(count)
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = count_histogram(counts).withColumns(
        {
            "last": F.sum(frequency).over(cumulative_window),
            "patents": F.sum(frequency).over(full_window),
        }
    )
    last_rank = col("last")
    num_patents = col("patents")

    def percentile(percent: int) -> Column:
        return F.min(when(last_rank * 100 >= num_patents * percent, count))

    total_citations = total(count * frequency)
    num_in_top_percent = greatest(
        lit(0), least(frequency, last_rank - num_patents + ceil(num_patents / 100))
    )
    # Over a bucket's ranks i, the mean of 2i - n - 1 is 2 * last_rank - frequency - n.
    # Cast to decimal because the products can overflow 64 bits.
    rank_weighted_sum = F.sum(
        (count * frequency).cast("decimal(19,0)")
        * (2 * last_rank - frequency - num_patents)
    )
    return buckets.agg(
        total(frequency).alias("cited_patents"),
        total_citations.alias("total_citations"),
        percentile(50).alias("median_citations"),
        percentile(99).alias("p99_citations"),
        F.max(count).alias("max_citations"),
        try_divide(F.sum(count * num_in_top_percent), total_citations).alias(
            "top_percent_share"
        ),
        try_divide(
            rank_weighted_sum.cast("double"),
            total(frequency).cast("double") * total_citations,
        ).alias("gini"),
    )


def fit_power_law(
    counts: DataFrame, tail_starts: Sequence[int] = TAIL_STARTS
) -> DataFrame:
    """Fit a power-law `exponent` to the citation counts at or above each threshold in `tail_starts`.

    Uses the maximum-likelihood estimator for discrete data from Clauset, Shalizi and Newman (2009).
    """
    x_min = col("min_citations")
    thresholds = explode(lit(list(tail_starts)).cast("array<bigint>"))
    tails = (
        count_histogram(counts)
        .withColumn("min_citations", thresholds)
        .filter(col("num_citations") >= x_min)
    )
    tail_sums = tails.groupBy(x_min).agg(
        F.sum("frequency").alias("tail_patents"),
        F.sum(col("frequency") * log(col("num_citations") / (x_min - 0.5))).alias(
            "log_sum"
        ),
    )
    tail_index = col("tail_patents") / col("log_sum")
    return tail_sums.select(
        x_min,
        "tail_patents",
        (1 + tail_index).alias("exponent"),
        (tail_index / sqrt("tail_patents")).alias("std_error"),
    )
