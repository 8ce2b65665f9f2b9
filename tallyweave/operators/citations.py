"""Counts and adjacency lists over citation edges (`citing`, `cited`).

Ids are opaque strings compared by exact match. Unless stated otherwise, every row is counted,
including duplicates and self-citations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    nullif,
    when,
)

from tallyweave.functions.columns import explode_rows, total
from tallyweave.functions.fields import COMMA
from tallyweave.operators.histograms import count_histogram
from tallyweave.operators.lists import (
    paginate_lists,
    collect_sorted_runs,
    collect_runs_in_order,
)
from tallyweave.operators.ordering import range_partition_by_key, sort_by_key, top_k
from tallyweave.operators.skew import HotKeys


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse each edge, so that `src` is the cited patent and `dst` is the citing patent."""
    return edges.select(col("cited").alias("src"), col("citing").alias("dst"))


def citation_counts(edges: DataFrame) -> DataFrame:
    """Count the rows for each non-null `cited` id as `num_citations`."""
    return (
        edges.filter(col("cited").isNotNull())
        .groupBy("cited")
        .agg(count("*").alias("num_citations"))
    )


def citation_stats(edges: DataFrame) -> DataFrame:
    """Return one row with `total_citations` and `cited_patents`, the number of distinct cited ids.

    Rows with a null `cited` are excluded from both counts.
    """
    return citation_counts(edges).agg(
        total("num_citations").alias("total_citations"),
        count("*").alias("cited_patents"),
    )


def citation_histogram(edges: DataFrame) -> DataFrame:
    """Return the number of patents (`frequency`) for each `num_citations` value, in ascending order.

    Rows with a null `cited` are grouped as a single patent with no citations, producing the row (0, 1).
    """
    counts = edges.groupBy("cited").agg(count("cited").alias("num_citations"))
    return sort_by_key(count_histogram(counts), "num_citations")


def citing_lists(edges: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Return each `cited` id, in order, with `citing_list`: its non-empty citing ids, sorted and comma-separated.

    Sorted runs are joined into strings and range-partitioned first, so a long list is assembled only in
    its final partition and is never shuffled whole.
    """
    runs = collect_sorted_runs(
        _nullify_empty_citers(edges), "cited", "citing", "citers", hot=hot
    )
    run_strings = runs.withColumn(
        "citers", nullif(array_join("citers", COMMA), lit(""))
    )
    citing_list = array_join(collect_runs_in_order("citers"), COMMA).alias(
        "citing_list"
    )
    return (
        range_partition_by_key(run_strings, "cited")
        .groupBy("cited")
        .agg(citing_list)
        .sortWithinPartitions("cited")
    )


def paginate_citing_lists(edges: DataFrame, ids_per_page: int) -> DataFrame:
    """Return `citing_lists` split into numbered `page` rows, for lists too large for a single value."""
    pages = paginate_lists(
        _nullify_empty_citers(edges), "cited", "citing", "citers", ids_per_page
    )
    return pages.select(
        "cited", "page", array_join("citers", COMMA).alias("citing_list")
    )


def most_cited(edges: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` most cited patents with their distinct citer count, `num_citers`. Ties are broken by id.

    Distinct citers are counted only for the top `k` patents, so the remaining rows are never shuffled.
    """
    top_patents = top_k(citation_counts(edges), [desc("num_citations"), "cited"], k)
    return (
        edges.join(broadcast(top_patents), "cited")
        .groupBy("place", "cited", "num_citations")
        .agg(count_distinct("citing").alias("num_citers"))
    )


def citation_degrees(edges: DataFrame) -> DataFrame:
    """Return each non-null id's in-degree, out-degree and number of distinct non-null neighbors in each direction."""
    pair_counts = edges.groupBy("citing", "cited").agg(count("*").alias("copies"))
    endpoints = explode_rows(
        {
            "patent": col("cited"),
            "is_cited": lit(True),
            "has_partner": col("citing").isNotNull(),
        },
        {
            "patent": col("citing"),
            "is_cited": lit(False),
            "has_partner": col("cited").isNotNull(),
        },
    )
    is_cited = col("is_cited")
    has_neighbor = col("has_partner")
    return (
        pair_counts.select(endpoints, "copies")
        .filter(col("patent").isNotNull())
        .groupBy("patent")
        .agg(
            total(when(is_cited, col("copies"))).alias("times_cited"),
            total(when(~is_cited, col("copies"))).alias("times_citing"),
            count_if(is_cited & has_neighbor).alias("distinct_citers"),
            count_if(~is_cited & has_neighbor).alias("distinct_references"),
        )
    )


def _nullify_empty_citers(edges: DataFrame) -> DataFrame:
    return edges.select("cited", nullif(col("citing"), lit("")).alias("citing"))
