"""Citation graph representation: links (edges), patents (nodes) and hubs (high-degree nodes)."""

from collections.abc import Callable
from functools import cached_property, wraps

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
)

from tallyweave.functions.columns import explode_rows
from tallyweave.operators.ordering import add_row_numbers
from tallyweave.operators.packs import num_buckets, packed_join, packed_sums
from tallyweave.operators.skew import HotKeys, tiled_join
from tallyweave.session import small_tasks
from tallyweave.storage.scratch import Snapshot


def distinct_links(citations: DataFrame) -> DataFrame:
    """Return distinct (`citing`, `cited`) pairs, excluding self-citations and null or empty ids."""
    return _filter_valid_links(citations).distinct()


def link_degrees(links: DataFrame) -> DataFrame:
    """Compute the in-degree (`citers`) and out-degree (`refs`) of each `patent` in `links`."""
    endpoints = explode_rows(
        {"patent": col("cited"), "incoming": lit(True)},
        {"patent": col("citing"), "incoming": lit(False)},
    )
    incoming = col("incoming")
    return (
        links.select(endpoints)
        .groupBy("patent")
        .agg(count_if(incoming).alias("citers"), count_if(~incoming).alias("refs"))
    )


def to_bidirectional_edges(pairs: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Expand each pair into two (`src`, `dst`) edges, one in each direction. Other columns are preserved."""
    edges = explode_rows(
        {"src": col(col_a), "dst": col(col_b)}, {"src": col(col_b), "dst": col(col_a)}
    )
    return pairs.select(edges, *pairs.drop(col_a, col_b).columns)


class CitationGraph:
    """The `distinct_links` of a citation table, materialized once for reuse across algorithms.

    Links, degrees and hubs are computed lazily, which scans `citations` more than once.
    A hub is a patent with too many links for one task; the algorithms salt joins on hubs to mitigate skew.
    """

    def __init__(self, citations: DataFrame):
        self.spark = citations.sparkSession
        self._citations = citations

    @cached_property
    def num_citations(self) -> int:
        """The number of input rows, before filtering and deduplication."""
        return self._citations.count()

    @cached_property
    def _stored(self) -> Snapshot:
        return Snapshot(distinct_links(self._citations))

    @property
    def links(self) -> DataFrame:
        """One row per link: `citing` and `cited`."""
        return self._stored.rows

    @property
    def num_links(self) -> int:
        """The number of `links`."""
        return self._stored.count

    @cached_property
    def numbered(self) -> "NumberedGraph":
        """The same graph with patent ids encoded as integer indexes."""
        links = _filter_valid_links(self._citations)
        return NumberedGraph(
            Snapshot(
                links
                if num_buckets(self.spark, self.num_citations) > 1
                else links.coalesce(1)
            )
        )

    @cached_property
    def degrees(self) -> DataFrame:
        """One row per `patent`, with its in-degree (`citers`) and out-degree (`refs`)."""
        return Snapshot(link_degrees(self.links)).rows

    @property
    def patents(self) -> DataFrame:
        """One row per `patent`."""
        return self.degrees.select("patent")

    @cached_property
    def neighbour_pairs(self) -> DataFrame:
        """Distinct undirected edges, with endpoints ordered as `low` and `high`."""
        endpoints = least("citing", "cited").alias("low"), greatest(
            "citing", "cited"
        ).alias("high")
        return Snapshot(self.links.select(*endpoints).distinct()).rows

    @cached_property
    def citing_hubs(self) -> HotKeys:
        """Hot keys for patents with a high out-degree."""
        return HotKeys.detect(self.links, "citing", self.num_links)

    @cached_property
    def cited_hubs(self) -> HotKeys:
        """Hot keys for patents with a high in-degree."""
        return HotKeys.detect(self.links, "cited", self.num_links)

    @property
    def hubs(self) -> HotKeys:
        """Hot keys for patents with a high in-degree or out-degree."""
        return self.citing_hubs + self.cited_hubs

    def attach(
        self,
        df: DataFrame,
        patent_df: DataFrame,
        on: str,
        how: str = "inner",
        **columns: str
    ) -> DataFrame:
        """Join `patent_df`, keyed by `patent`, to `df` on column `on`. Selects `columns`, given as alias=source."""
        lookup = patent_df.select(
            col("patent").alias(on),
            *(col(old).alias(new) for new, old in columns.items())
        )
        return self.hubs.join(df, lookup, on, how)

    def follow(self, links: DataFrame, next_hops: DataFrame) -> DataFrame:
        """Extend `links` by one hop, using a tiled join with `next_hops` on `cited`.

        `next_hops` is scanned more than once and must include `citers`, the in-degree of its `cited` patent.
        """
        key_counts = next_hops.groupBy("cited", "citers").agg(count("*").alias("steps"))
        incoming, outgoing = (
            self.hubs.join(side, key_counts, "cited")
            for side in (links, next_hops.drop("citers"))
        )
        return tiled_join(
            incoming, outgoing, "cited", left_size="citers", right_size="steps"
        )


class NumberedGraph(CitationGraph):
    """A graph with patents indexed from 0 in id order. `ids` maps each `patent` index to its original `id`.

    Integers can index arrays and pack compactly, which benefits algorithms that shuffle the links repeatedly.
    """

    def __init__(self, citations: Snapshot):
        """Take ownership of the `citations` snapshot, which must contain only valid links but may have duplicates."""
        links = citations.rows
        key_cols = ["citing", "cited"]
        ids = Snapshot(
            packed_sums(
                links.select(explode(array(*key_cols)).alias("id")),
                ["id"],
                citations.count,
            )
        )
        ids = ids.advance(
            add_row_numbers(ids.rows, ["id"], "patent").withColumn(
                "patent", col("patent") - 1
            )
        )
        self.ids, self.num_patents = ids.rows, ids.count
        for key in key_cols:
            lookup = self.ids.withColumnRenamed("id", key)
            hot_keys = HotKeys.detect(citations.rows, key, citations.count)
            joined = packed_join(
                links, lookup, [key], "inner", citations.count, hot_keys
            )
            links = joined.withColumn(key, col("patent")).select(*key_cols)
        self._stored = citations.advance(packed_sums(links, key_cols, citations.count))
        super().__init__(self.links)

    @cached_property
    def degrees(self) -> DataFrame:
        """One row per `patent`, with its in-degree (`citers`) and out-degree (`refs`)."""
        endpoints = explode_rows(
            {"patent": col("cited"), "citers": lit(1), "refs": lit(0)},
            {"patent": col("citing"), "citers": lit(0), "refs": lit(1)},
        )
        return Snapshot(
            packed_sums(self.links.select(endpoints), ["patent"], self.num_links)
        ).rows

    @cached_property
    def neighbour_pairs(self) -> DataFrame:
        """Distinct undirected edges, with endpoints ordered as `low` and `high`."""
        endpoints = least("citing", "cited").alias("low"), greatest(
            "citing", "cited"
        ).alias("high")
        return Snapshot(
            packed_sums(self.links.select(*endpoints), ["low", "high"], self.num_links)
        ).rows

    def attach_packed(
        self,
        df: DataFrame,
        patent_df: DataFrame,
        on: str,
        how: str = "inner",
        **columns: str
    ) -> DataFrame:
        """Like `attach`, but uses a packed join. Intended for a `df` with roughly one row per link."""
        lookup = patent_df.select(
            col("patent").alias(on),
            *(col(old).alias(new) for new, old in columns.items())
        )
        return packed_join(
            df, lookup, [on], how, self.num_links + self.num_patents, self.hubs
        )

    def named(
        self, df: DataFrame, column: str = "patent", hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Map the indexes in `column` back to patent ids, salting any `hot_keys`. Unmatched rows are dropped."""
        ids = self.ids.select(col("patent").alias(column), col("id").alias("_id"))
        joined = hot_keys.join(df, ids, column) if hot_keys else df.join(ids, column)
        return joined.withColumn(column, col("_id")).select(*df.columns)


def in_small_tasks(algorithm: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a graph algorithm to run and materialize its result inside the `small_tasks` context."""

    @wraps(algorithm)
    def wrapper(graph: CitationGraph, *args: object, **kwargs: object) -> DataFrame:
        with small_tasks(graph.spark, graph.num_citations):
            return Snapshot(algorithm(graph, *args, **kwargs)).rows

    return wrapper


def _filter_valid_links(citations: DataFrame) -> DataFrame:
    citing, cited = col("citing"), col("cited")
    return citations.filter((citing != "") & (cited != "") & (citing != cited)).select(
        citing, cited
    )
