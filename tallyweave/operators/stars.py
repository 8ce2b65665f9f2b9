"""Rankings and summary statistics for star records with `name` and `distance` columns.

Distances use all 64 bits, so they are never cast to double, which would lose precision.
"""

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode, shiftright

from tallyweave.functions.fields import decode_row
from tallyweave.operators.ordering import add_row_numbers, top_k, top_k_per_group
from tallyweave.sources.dataset import STAR_SCHEMA
from tallyweave.storage.scratch import Snapshot

# Sort by ascending distance, breaking ties by name. Nulls come first in both columns.
BY_DISTANCE = ("distance", "name")
CLOSEST_COUNT = 100

# Distance bin widths in bits. The full bigint range spans 512 and 4,096 bins, respectively.
_REPORT_BAND_BITS = 55
_SEARCH_BAND_BITS = 52


def parse_stars(lines: DataFrame) -> DataFrame:
    """Add `name` and `distance` columns parsed from each raw `line`. Unparseable fields become null."""
    return lines.select("*", *decode_row(col("line"), STAR_SCHEMA))


def filter_known_distance(stars: DataFrame) -> DataFrame:
    """Return the stars with a non-null distance."""
    return stars.filter(col("distance").isNotNull())


def closest_stars(stars: DataFrame, k: int = CLOSEST_COUNT) -> DataFrame:
    """Return the `k` closest stars in order, without a full sort. Null distances sort first."""
    return stars.select("name", "distance").orderBy(*BY_DISTANCE).limit(k)


def closest_with_known_distance(
    stars: DataFrame, k: int = CLOSEST_COUNT, per: str | None = None
) -> DataFrame:
    """Return the `k` closest stars with a non-null distance and their rank (`place`), optionally grouped by `per`."""
    if per is None:
        return top_k(
            filter_known_distance(stars).select("name", "distance"), BY_DISTANCE, k
        )
    return top_k_per_group(
        filter_known_distance(stars).select(per, "name", "distance"),
        per,
        BY_DISTANCE,
        k,
    )


def rank_by_distance(stars: DataFrame) -> DataFrame:
    """Rank all stars by distance, adding the row number as `place`."""
    return add_row_numbers(
        stars.select("name", "distance"), BY_DISTANCE, "place"
    ).select("place", "name", "distance")


def distance_bands(stars: DataFrame) -> DataFrame:
    """Count stars per distance bin (`band`) of width 2^55, with the cumulative count in `stars_within`."""
    histogram = (
        filter_known_distance(stars)
        .groupBy(shiftright("distance", _REPORT_BAND_BITS).alias("band"))
        .agg(
            count("*").alias("num_stars"),
            F.min("distance").alias("min_distance"),
            F.max("distance").alias("max_distance"),
        )
    )
    cumulative_count = (
        F.sum("num_stars").over(Window.orderBy("band")).alias("stars_within")
    )
    return histogram.select(
        "band", "num_stars", cumulative_count, "min_distance", "max_distance"
    )


def distance_percentiles(stars: DataFrame) -> DataFrame:
    """Compute the exact nearest-rank percentile of `distance` for each `pct` from 0 to 100.

    A first pass builds a histogram of at most 4,096 bins to find the bin containing each percentile.
    Only those bins are sorted: about 5% of the table when distances are uniformly distributed.
    """
    distances = filter_known_distance(stars).select("distance")
    bin_id = shiftright("distance", _SEARCH_BAND_BITS)
    target_bins, target_ranks = _locate_percentiles(
        sorted(distances.groupBy(bin_id).count().collect())
    )
    ranked = add_row_numbers(
        Snapshot(distances.filter(bin_id.isin(target_bins))).rows, ["distance"], "place"
    )
    percentile_ranks = posexplode(lit(target_ranks).cast("array<bigint>")).alias(
        "pct", "wanted"
    )
    candidates = ranked.filter(col("place").isin(target_ranks)).select(
        "*", percentile_ranks
    )
    return candidates.filter(col("place") == col("wanted")).select("pct", "distance")


def _locate_percentiles(
    bin_sizes: list[tuple[int, int]],
) -> tuple[list[int], list[int]]:
    """Return the bins that contain a percentile, and each percentile's rank among the rows of those bins."""
    if not bin_sizes:
        return [], []
    cumulative_counts = list(accumulate(size for _, size in bin_sizes))
    ranks = [
        max(1, (percent * cumulative_counts[-1] + 99) // 100) for percent in range(101)
    ]
    bin_indices = [bisect_left(cumulative_counts, rank) for rank in ranks]
    skipped_rows = list(
        accumulate(
            0 if index in bin_indices else size
            for index, (_, size) in enumerate(bin_sizes)
        )
    )
    target_bins = [bin_sizes[index][0] for index in sorted(set(bin_indices))]
    return target_bins, [
        rank - skipped_rows[index] for rank, index in zip(ranks, bin_indices)
    ]
