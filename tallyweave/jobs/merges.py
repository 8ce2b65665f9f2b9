"""Persistent tables that are updated incrementally in batches.

Each table has its own directory. `load` writes the initial rows as batch 0, and `merge` applies batches
1, 2 and so on. Both are idempotent: they skip committed batches, so an interrupted run is safe to retry.
A merge writes only the changed keys, except when it compacts earlier batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from tallyweave.functions.fields import COMMA, decode_row
from tallyweave.operators.citations import citation_counts
from tallyweave.operators.merges import (
    filter_complete_pairs,
    match_pairs,
    find_new_events,
    label_pair_origins,
    build_star_upserts,
)
from tallyweave.operators.skew import HotKeys
from tallyweave.operators.stars import parse_stars
from tallyweave.operators.words import word_count
from tallyweave.sources.dataset import EDGE_SCHEMA, SCHEMAS, STAR_SCHEMA
from tallyweave.sources.text import read_lines
from tallyweave.storage import paths
from tallyweave.storage.batch_table import BATCH, IS_LAST, BatchTable, summed_by


class StoredWordCounts:
    """Running word counts, without normalization. `added` is the increment from the latest batch."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "word string, frequency bigint, added bigint"
        self.table = BatchTable(
            spark,
            paths.join(folder, "counts"),
            schema,
            summed_by("word", last_only="added"),
        )

    def load(self, lines: DataFrame) -> None:
        """Compute and store the word counts of the initial corpus."""
        self.table.replace(0, word_count(lines).withColumn("added", lit(0)))

    def merge(self, batch_id: int, lines: DataFrame) -> None:
        """Add the word counts of new `lines` without reading earlier text or counts."""
        self.table.append(
            batch_id, word_count(lines).withColumn("added", col("frequency"))
        )


class StoredCitationCounts:
    """Running citation counts per cited patent. `added` is the increment from the latest batch.

    The `counted` table records every applied event, so that events are deduplicated across batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = "cited string, num_citations bigint, added bigint"
        self.table = BatchTable(
            spark,
            paths.join(folder, "counts"),
            schema,
            summed_by("cited", last_only="added"),
        )
        self.counted = BatchTable(
            spark,
            paths.join(folder, "events"),
            "event_id bigint, cited string",
            cluster_by="event_id",
        )

    def load(self, edges: DataFrame) -> None:
        """Compute and store the citation counts of the initial edge table."""
        self.counted.create()
        self.table.replace(0, citation_counts(edges).withColumn("added", lit(0)))

    def merge(self, batch_id: int, events: DataFrame, loaded: DataFrame) -> None:
        """Count new events, skipping those already applied and those whose pair was counted in the `loaded` edges."""
        if not self.table.needs(batch_id):
            return
        if self.counted.needs(batch_id):
            self.counted.append(
                batch_id, find_new_events(events, self.counted.read(), loaded)
            )
        counts = citation_counts(self.counted.written_with(batch_id))
        self.table.append(batch_id, counts.withColumn("added", col("num_citations")))


class StoredEdges:
    """Deduplicated (citing, cited) pairs. Merges are insert-only and never rewrite existing pairs."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.table = BatchTable(spark, paths.join(folder, "edges"), EDGE_SCHEMA)
        self.last_export = BatchTable(
            spark, paths.join(folder, "last_export"), f"{EDGE_SCHEMA}, is_known boolean"
        )
        self.quarantine = BatchTable(
            spark, paths.join(folder, "quarantine"), "line string"
        )

    def load(self, edges: DataFrame) -> None:
        """Store the distinct pairs of an edge table."""
        self.quarantine.create()
        self.last_export.create()
        self.table.append(
            0, filter_complete_pairs(edges).select("citing", "cited").distinct()
        )

    def merge(self, batch_id: int, export_path: str) -> None:
        """Insert new pairs from the text files at `export_path`. Lines with a null id are quarantined."""
        if not self.table.needs(batch_id):
            return
        parsed = read_lines(self._spark, export_path).select(
            "line", *decode_row(col("line"), EDGE_SCHEMA, COMMA)
        )
        self.quarantine.append(
            batch_id, parsed.filter(col("citing").isNull() | col("cited").isNull())
        )
        self.last_export.replace(batch_id, match_pairs(self.table.read(), parsed))
        self.table.append(batch_id, self.last_export.read().filter(~col("is_known")))

    def origins(self) -> DataFrame:
        """Return each pair with its origin in the latest merge: `found_in` is `table`, `export` or `both`."""
        batch_id = max(self.table.next_batch() - 1, 1)
        return label_pair_origins(
            self.table.read(before=batch_id), self.last_export.read(before=batch_id + 1)
        )


class StoredStarCatalog:
    """The star catalog, maintained by upserts. `outcome` records how the latest batch affected each row."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BatchTable(
            spark,
            paths.join(folder, "catalog"),
            f"{STAR_SCHEMA}, outcome string",
            _latest_stars,
        )
        self.quarantine = BatchTable(
            spark, paths.join(folder, "quarantine"), SCHEMAS["star_lines"]
        )

    def load(self, stars: DataFrame) -> None:
        """Store the initial catalog unchanged."""
        self.table.replace(0, stars.withColumn("outcome", lit("kept")))
        self.quarantine.create()

    def merge(self, batch_id: int, lines: DataFrame) -> None:
        """Upsert the latest raw reading for each name. Lines with a null name or distance are quarantined."""
        if not self.table.needs(batch_id):
            return
        parsed = parse_stars(lines)
        is_valid = col("name").isNotNull() & col("distance").isNotNull()
        self.quarantine.append(batch_id, parsed.filter(~is_valid))
        self.table.append(
            batch_id, build_star_upserts(self.table.read(), parsed.filter(is_valid))
        )


def _latest_stars(rows: DataFrame) -> DataFrame:
    """Drop rows superseded by a later batch. Duplicate names in the initial catalog can skew the join."""
    latest_changes = (
        rows.filter(col("outcome") != "kept")
        .groupBy("name")
        .agg(F.max(BATCH).alias("changed_in"))
    )
    joined = HotKeys.detect(rows, "name").join(rows, latest_changes, "name", "left")
    outcome = when(col(IS_LAST), col("outcome")).otherwise("kept")
    return joined.filter(col(BATCH) >= zeroifnull("changed_in")).withColumn(
        "outcome", outcome
    )
