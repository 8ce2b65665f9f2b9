"""Citation graph reports. Edges are deduplicated and exclude self-loops and empty IDs."""

from pyspark.sql import DataFrame, SparkSession

from tallyweave.graph import (
    cohesion,
    communities,
    components,
    cycles,
    influence,
    ranking,
    similarity,
    summaries,
)
from tallyweave.graph.links import CitationGraph, distinct_links, link_degrees
from tallyweave.plans import sql_fragments as sql
from tallyweave.plans.citations import IDS_PER_PAGE
from tallyweave.session import small_tasks
from tallyweave.sources.dataset import load_table
from tallyweave.storage.scratch import Snapshot


def patent_link_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sorted outgoing and incoming adjacency lists per patent, for lookups in both directions."""
    return summaries.build_adjacency_lists(_load_graph(spark, data_dir))


PATENT_LINK_LISTS_SQL = f"""
WITH {sql.LINKS}
SELECT patent, coalesce(cites, []) AS cites, coalesce(cited_by, []) AS cited_by
FROM (SELECT citing AS patent, list(cited ORDER BY cited) AS cites FROM links GROUP BY 1)
FULL JOIN (SELECT cited AS patent, list(citing ORDER BY citing) AS cited_by FROM links GROUP BY 1) USING (patent)
"""


def patent_link_list_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each patent's adjacency lists into pages of 1,000 IDs, so each list fits in one task."""
    return summaries.paginate_adjacency_lists(
        _load_graph(spark, data_dir), IDS_PER_PAGE
    )


PATENT_LINK_LIST_PAGES_SQL = f"""
WITH {sql.LINKS}
SELECT patent, direction, (place - 1) // {IDS_PER_PAGE} + 1 AS page, list(other ORDER BY other) AS patents
FROM (SELECT *, row_number() OVER (PARTITION BY patent, direction ORDER BY other) AS place
      FROM (SELECT citing AS patent, 'cites' AS direction, cited AS other FROM links
            UNION ALL SELECT cited, 'cited_by', citing FROM links))
GROUP BY 1, 2, 3
"""


def citation_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-degree and out-degree histograms, including degree zero and the share at or above each degree."""
    citations = load_table(spark, data_dir, "patent_citations")
    with small_tasks(spark, citations.count()):
        return Snapshot(
            summaries.degree_distribution(link_degrees(distinct_links(citations)))
        ).rows


CITATION_DEGREE_DISTRIBUTION_SQL = f"""
WITH {sql.LINKS}, {sql.DEGREES}
SELECT direction, degree, count(*) AS num_patents,
    sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC) / (SELECT count(*) FROM degrees) AS share_at_least
FROM (SELECT 'in' AS direction, citers AS degree FROM degrees UNION ALL SELECT 'out', refs FROM degrees) GROUP BY 1, 2
"""


def field_citation_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate citations within and between technical fields."""
    return summaries.field_flows(
        _load_graph(spark, data_dir), load_table(spark, data_dir, "patent_fields")
    )


FIELD_CITATION_FLOWS_SQL = f"""
WITH {sql.LINKS}
SELECT a.tech_field AS citing_field, b.tech_field AS cited_field, count(*) AS num_links,
    count(*) / sum(count(*)) OVER (PARTITION BY a.tech_field) AS share
FROM links LEFT JOIN patent_fields a ON a.patent = citing LEFT JOIN patent_fields b ON b.patent = cited GROUP BY 1, 2
"""


def patent_generality_originality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the technical field diversity of each patent's citers (generality) and references (originality)."""
    return summaries.field_diversity(
        _load_graph(spark, data_dir), load_table(spark, data_dir, "patent_fields")
    )


PATENT_GENERALITY_ORIGINALITY_SQL = f"""
WITH {sql.LINKS}, ends AS (
    SELECT cited AS patent, citing AS other, true AS is_citer FROM links
    UNION ALL SELECT citing, cited, false FROM links
), per_field AS (
    SELECT ends.patent, count(tech_field) FILTER (is_citer) AS citers, count(tech_field) FILTER (NOT is_citer) AS refs
    FROM ends LEFT JOIN patent_fields ON patent_fields.patent = other GROUP BY ends.patent, tech_field
)
SELECT patent, sum(citers)::BIGINT AS labelled_citers, sum(refs)::BIGINT AS labelled_references,
    1 - sum(citers ** 2) / nullif(sum(citers), 0) ** 2 AS generality,
    1 - sum(refs ** 2) / nullif(sum(refs), 0) ** 2 AS originality
FROM per_field GROUP BY 1
"""


def co_cited_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of patents that are co-cited at least twice."""
    return similarity.co_cited_pairs(_load_graph(spark, data_dir))


CO_CITED_PAIRS_SQL = f"""
WITH {sql.LINKS}, sized AS (SELECT *, count(*) OVER (PARTITION BY cited) AS citers FROM links)
SELECT a.cited AS patent_a, b.cited AS patent_b, count(*) AS shared_citers,
    count(*) / sqrt(a.citers * b.citers) AS strength
FROM sized a JOIN sized b ON a.citing = b.citing AND a.cited < b.cited
GROUP BY a.cited, b.cited, a.citers, b.citers HAVING count(*) >= 2
"""


def similar_patents_by_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of patents whose reference sets have high Jaccard similarity."""
    return similarity.similar_by_references(_load_graph(spark, data_dir))


SIMILAR_PATENTS_BY_REFERENCES_SQL = f"""
WITH {sql.LINKS}, sized AS (SELECT *, count(*) OVER (PARTITION BY citing) AS refs FROM links)
SELECT a.citing AS patent_a, b.citing AS patent_b, count(*) AS shared_references,
    count(*) / (a.refs + b.refs - count(*)) AS similarity
FROM sized a JOIN sized b ON a.cited = b.cited AND a.citing < b.citing
GROUP BY a.citing, b.citing, a.refs, b.refs HAVING count(*) >= 3 AND similarity >= 0.5
"""


def second_generation_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each patent's indirect influence by counting its two-hop citers."""
    return influence.second_generation(_load_graph(spark, data_dir))


SECOND_GENERATION_CITATIONS_SQL = f"""
WITH {sql.LINKS}, {sql.DEGREES}, indirect AS (
    SELECT a.citing, b.cited FROM links a JOIN links b ON a.cited = b.citing AND a.citing <> b.cited
    EXCEPT SELECT * FROM links)
SELECT patent, citers AS direct_citers, count(citing) AS indirect_citers
FROM degrees LEFT JOIN indirect ON cited = patent WHERE citers > 0 GROUP BY 1, 2
"""


def citation_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patent's triangle count and local clustering coefficient."""
    return cohesion.triangles(_load_graph(spark, data_dir))


CITATION_TRIANGLES_SQL = f"""
WITH {sql.LINKS}, pairs AS (SELECT DISTINCT least(citing, cited) AS low, greatest(citing, cited) AS high FROM links),
corners AS (
    SELECT unnest([a.low, a.high, b.high]) AS patent
    FROM pairs a JOIN pairs b ON a.high = b.low JOIN pairs c ON c.low = a.low AND c.high = b.high)
SELECT patent, neighbours, coalesce(found, 0) AS triangles,
    if(neighbours < 2, 0, triangles / (neighbours * (neighbours - 1) / 2)) AS clustering
FROM (SELECT patent, count(*) AS neighbours FROM (SELECT unnest([low, high]) AS patent FROM pairs) GROUP BY 1)
LEFT JOIN (SELECT patent, count(*) AS found FROM corners GROUP BY 1) USING (patent)
"""


def citation_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patent's core number in the k-core decomposition of the graph."""
    return cohesion.core_numbers(_load_graph(spark, data_dir))


def patent_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank score of each patent."""
    return ranking.pagerank(_load_graph(spark, data_dir))


def patent_hubs_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HITS hub and authority scores of each patent."""
    return ranking.hubs_and_authorities(_load_graph(spark, data_dir))


def citation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the citation graph."""
    return components.connected_components(_load_graph(spark, data_dir))


def citation_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all transitive citers of the most cited patent, each with its hop count and a path back to it."""
    return influence.generations(_load_graph(spark, data_dir))


def citation_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of patents that form citation cycles, which chronological order should rule out."""
    return cycles.cycle_groups(_load_graph(spark, data_dir))


def citation_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of the longest chain of references starting at each patent."""
    return cycles.chain_depths(_load_graph(spark, data_dir))


def citation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the citation graph to identify technical areas."""
    return communities.communities(_load_graph(spark, data_dir))


def _load_graph(spark: SparkSession, data_dir: str) -> CitationGraph:
    return CitationGraph(load_table(spark, data_dir, "patent_citations"))
