"""Single-pass summaries of the citation graph."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, flatten, lit, try_divide

from tallyweave.functions.columns import explode_rows, total
from tallyweave.graph.links import CitationGraph
from tallyweave.operators.lists import (
    paginate_lists,
    collect_sorted_runs,
    collect_runs_in_order,
)
from tallyweave.operators.skew import HotKeys


def build_adjacency_lists(graph: CitationGraph) -> DataFrame:
    """Build sorted `cites` and `cited_by` adjacency lists for each patent. Lists are never null."""
    cites, cited_by = (
        collect_sorted_runs(links, "patent", "other", name, hot=hubs)
        for name, links, hubs in _links_by_direction(graph)
    )
    runs = cites.unionByName(cited_by, allowMissingColumns=True)
    return runs.groupBy("patent").agg(
        *(
            flatten(collect_runs_in_order(name)).alias(name)
            for name in ("cites", "cited_by")
        )
    )


def paginate_adjacency_lists(graph: CitationGraph, page_size: int) -> DataFrame:
    """Split non-empty adjacency lists into rows of `patent`, `direction`, `page` and up to `page_size` `patents`."""
    cites, cited_by = (
        paginate_lists(links, "patent", "other", "patents", page_size, hubs).withColumn(
            "direction", lit(name)
        )
        for name, links, hubs in _links_by_direction(graph)
    )
    return cites.union(cited_by).select("patent", "direction", "page", "patents")


def degree_distribution(degrees: DataFrame) -> DataFrame:
    """Compute `num_patents` per `direction` and `degree`, and the share of patents with at least that degree.

    The window runs over the histogram, which has at most sqrt(2 * links) rows per direction.
    """
    directions = explode_rows(
        {"direction": lit("in"), "degree": col("citers")},
        {"direction": lit("out"), "degree": col("refs")},
    )
    histogram = (
        degrees.select(directions)
        .groupBy("direction", "degree")
        .agg(count("*").alias("num_patents"))
    )
    cumulative_window = Window.partitionBy("direction").orderBy(desc("degree"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    patent_count = F.sum("num_patents")
    return histogram.withColumn(
        "share_at_least",
        patent_count.over(cumulative_window) / patent_count.over(full_window),
    )


def field_flows(graph: CitationGraph, fields: DataFrame) -> DataFrame:
    """Count links per `citing_field` and `cited_field`, with their `share` of the citing field's links.

    `fields` has one `tech_field` per `patent`; patents without one are grouped under null. Links are
    pre-aggregated per cited patent before the second join, which reduces each hub to one row per field.
    """

    def build_field_lookup(side: str) -> DataFrame:
        return fields.select(
            col("patent").alias(side), col("tech_field").alias(f"{side}_field")
        )

    flows = (
        graph.citing_hubs.join(
            graph.links, build_field_lookup("citing"), "citing", "left"
        )
        .groupBy("cited", "citing_field")
        .agg(count("*").alias("num_links"))
        .join(build_field_lookup("cited"), "cited", "left")
        .groupBy("citing_field", "cited_field")
        .agg(F.sum("num_links").alias("num_links"))
    )
    return flows.withColumn(
        "share",
        col("num_links") / F.sum("num_links").over(Window.partitionBy("citing_field")),
    )


def field_diversity(graph: CitationGraph, fields: DataFrame) -> DataFrame:
    """Count each patent's `labelled_citers` and `labelled_references`, and compute their Gini-Simpson diversity.

    `generality` is the probability that two labelled citers, sampled with replacement, differ in field;
    `originality` is the same for references. Each is null when its count is zero. `fields` has one `tech_field`
    per `patent`. To mitigate skew, joins are salted on hubs and links are pre-aggregated per field.
    """
    labels = fields.filter(col("tech_field").isNotNull())

    def get_neighbour_fields(
        patent_col: str, join_key: str, hubs: HotKeys
    ) -> DataFrame:
        labelled = hubs.join(
            graph.links,
            labels.select(col("patent").alias(join_key), "tech_field"),
            join_key,
            "left",
        )
        return labelled.select(
            col(patent_col).alias("patent"),
            "tech_field",
            lit(join_key == "citing").alias("is_citer"),
        )

    def gini_simpson_index(count_col: str) -> Column:
        field_count = col(count_col).cast("double")
        total_count = F.sum(count_col).cast("double")
        return 1 - try_divide(
            F.sum(field_count * field_count), total_count * total_count
        )

    is_labelled = col("tech_field").isNotNull()
    is_citer = col("is_citer")
    field_counts = (
        get_neighbour_fields("cited", "citing", graph.citing_hubs)
        .union(get_neighbour_fields("citing", "cited", graph.cited_hubs))
        .groupBy("patent", "tech_field")
        .agg(
            count_if(is_labelled & is_citer).alias("citers"),
            count_if(is_labelled & ~is_citer).alias("refs"),
        )
    )
    return field_counts.groupBy("patent").agg(
        total("citers").alias("labelled_citers"),
        total("refs").alias("labelled_references"),
        gini_simpson_index("citers").alias("generality"),
        gini_simpson_index("refs").alias("originality"),
    )


def _links_by_direction(graph: CitationGraph) -> list[tuple[str, DataFrame, HotKeys]]:
    """Return a (name, links, hubs) tuple per direction, with the link columns renamed to `patent` and `other`."""
    return [
        ("cites", graph.links.toDF("patent", "other"), graph.citing_hubs),
        ("cited_by", graph.links.toDF("other", "patent"), graph.cited_hubs),
    ]
