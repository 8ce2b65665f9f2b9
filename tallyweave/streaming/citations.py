"""Streaming jobs for raw citation lines and citation events."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    lit,
    make_dt_interval,
    max_by,
    pmod,
    weekday,
    when,
    xxhash64,
)

from tallyweave.functions.columns import explode_rows
from tallyweave.operators.ordering import add_row_numbers_per_group
from tallyweave.operators.skew import HotKeys
from tallyweave.sources.dataset import EDGE_SCHEMA, SCHEMAS
from tallyweave.sources.text import EDGE_FORMAT
from tallyweave.storage.batch_table import summed_by, upserted_by
from tallyweave.storage.scratch import Snapshot
from tallyweave.streaming.base import StreamJob

LATE_AFTER_HOURS = 168
MILESTONES = tuple(10**power for power in range(19))

_ARRIVAL_ORDER = ("arrived_at", "event_id")

# Task-local property that Spark sets to the micro-batch ID.
_BATCH_ID_PROPERTY = "streaming.sql.batchId"

# Number of hash buckets for merging a batch's partial counts. A task holds one bucket in memory at a time.
_BUCKETS = 512


class CitationIngestStream(StreamJob):
    """Append each raw line exactly once to the edge table, or to the quarantine table if malformed."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.result = self._table(
            "edges", f"file_name string, line_no bigint, {EDGE_SCHEMA}"
        )
        self.quarantine = self._table("quarantine", SCHEMAS["citation_lines"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.result.append(batch_id, EDGE_FORMAT.parse(batch_df, skip_malformed=True))
        self.quarantine.append(batch_id, EDGE_FORMAT.malformed(batch_df))


class FeedStream(StreamJob):
    """Base class for jobs that deduplicate citation events by `event_id`.

    Events can be redelivered at any time, so IDs are kept in state without a watermark. Duplicates
    within an Arrow batch are dropped before the shuffle, so a burst of them does not skew one task.
    """

    is_stateful = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.take(
                    np.unique(batch["event_id"].to_numpy(), return_index=True)[1]
                )

        return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(
            ["event_id"]
        )


class CitationCountStream(FeedStream):
    """Maintain each patent's citation count and its first and last citation dates.

    Running totals are kept in Spark's state store, and each batch upserts only those that changed.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.result = self._table(
            "counts",
            "cited string, num_citations bigint, first_cited_on date, last_cited_on date",
            upserted_by("cited"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = super().prepare(stream.filter(col("cited").isNotNull()))
        cited_on = col("cited_at").cast("date")
        return events.groupBy("cited").agg(
            count("*").alias("num_citations"),
            F.min(cited_on).alias("first_cited_on"),
            F.max(cited_on).alias("last_cited_on"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.result.append(batch_id, batch_df)


class WeeklyCitationStream(FeedStream):
    """Count citations per patent and event-time week, with weeks starting on Monday.

    Late events update their original week. Events missing `cited` or `cited_at` are quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.result = self._table(
            "weekly_counts",
            "week_start date, cited string, num_citations bigint, num_late bigint",
            summed_by("week_start", "cited"),
            cluster_by="week_start",
        )
        self.quarantine = self._table("quarantine", SCHEMAS["citation_feed"])

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("cited").isNotNull() & col("cited_at").isNotNull()
        is_late = col("arrived_at") > col("cited_at") + make_dt_interval(
            hours=lit(LATE_AFTER_HOURS)
        )
        cited_on = col("cited_at").cast("date")
        weekly_counts = (
            batch_df.filter(is_valid)
            .groupBy(date_sub(cited_on, weekday(cited_on)).alias("week_start"), "cited")
            .agg(count("*").alias("num_citations"), count_if(is_late).alias("num_late"))
        )
        self.result.append(batch_id, weekly_counts)
        self.quarantine.append(batch_id, batch_df.filter(~is_valid))


class CitationHistogramStream(FeedStream):
    """Update the citation histogram incrementally by moving newly cited patents to their new buckets."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.result = self._table("histogram", "num_citations bigint, frequency bigint")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _count_changes(
            super().prepare(
                stream.filter(col("cited").isNotNull()).select("event_id", "cited")
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.select(
            explode_rows(
                {"num_citations": col("before"), "frequency": lit(-1)},
                {"num_citations": col("after"), "frequency": lit(1)},
            )
        )
        buckets = (
            self.result.read()
            .union(deltas)
            .groupBy("num_citations")
            .agg(F.sum("frequency").alias("frequency"))
        )
        self.result.replace(batch_id, buckets.filter(col("frequency") > 0))


class CitationMilestoneStream(FeedStream):
    """Append one alert each time a patent's citation count reaches a power of ten (1, 10, 100, ...).

    Batches must be ordered by `arrived_at` and `event_id`; order within a batch does not matter. A new
    event that sorts before the end of an earlier batch fails the stream, since the alerts would be wrong.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.result = self._table(
            "alerts", "cited string, milestone bigint, event_id bigint"
        )
        self._latest = self._table(
            "latest_event", "arrived_at timestamp_ntz, event_id bigint"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Union the deduplicated events with the resulting count changes, which have a null `event_id`."""
        events = super().prepare(
            stream.filter(col("cited").isNotNull()).select("cited", *_ARRIVAL_ORDER)
        )
        return events.unionByName(_count_changes(events), allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        old_count = col("before")
        new_count = col("after")
        events = batch_df.filter(col("event_id").isNotNull()).select(
            "cited", *_ARRIVAL_ORDER
        )
        self._require_in_order(events, batch_id)
        reaches_milestone = new_count >= coalesce(
            *(when(old_count < milestone, milestone) for milestone in MILESTONES)
        )
        hot_keys = HotKeys.detect(events, "cited")
        candidates = Snapshot(
            hot_keys.join(
                events,
                batch_df.filter(reaches_milestone).select("cited", old_count),
                "cited",
            )
        ).rows
        numbered_df = add_row_numbers_per_group(
            candidates, "cited", _ARRIVAL_ORDER, "number", hot_keys
        )
        alerts = numbered_df.withColumn("milestone", old_count + col("number")).filter(
            col("milestone").isin(*MILESTONES)
        )
        self.result.append(batch_id, alerts)

    def _require_in_order(self, events: DataFrame, batch_id: int) -> None:
        previous_df = self._latest.read(before=batch_id)
        last_seen = previous_df.first()
        first_event = events.select(*_ARRIVAL_ORDER).orderBy(*_ARRIVAL_ORDER).first()
        if last_seen and first_event and first_event < last_seen:
            raise ValueError(
                f"event {first_event.event_id} is out of order: it arrived before event {last_seen.event_id}"
            )
        self._latest.replace(
            batch_id,
            previous_df.union(events.select(*_ARRIVAL_ORDER))
            .orderBy(*map(desc, _ARRIVAL_ORDER))
            .limit(1),
        )


def _count_changes(events: DataFrame) -> DataFrame:
    """Return the `before` and `after` counts for each `cited` in a micro-batch of an update-mode stream.

    Counts are kept in the state store, so a batch updates only its own patents. Events are pre-aggregated
    before the shuffle to reduce hot-key skew, then merged per hash bucket into one row per patent per
    batch. Subtracting that latest row from the running total gives the count before the batch.
    """

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                batch["cited"].value_counts().flatten(), ["cited", "added"]
            )

    def merge_partial_counts(table: pa.Table) -> pa.Table:
        sums = table.group_by("cited", use_threads=False).aggregate([("added", "sum")])
        batch_id = int(TaskContext.get().getLocalProperty(_BATCH_ID_PROPERTY))
        return pa.table(
            {
                "cited": sums["cited"],
                "added": sums["added_sum"],
                "batch": np.full(len(sums), batch_id),
            }
        )

    partial_counts = events.mapInArrow(
        compute_partial_counts, "cited string, added bigint"
    )
    buckets = partial_counts.withColumn(
        "bucket", pmod(xxhash64("cited"), lit(_BUCKETS))
    ).groupBy("bucket")
    batch_counts = buckets.applyInArrow(
        merge_partial_counts, "cited string, added bigint, batch bigint"
    )
    total = F.sum("added")
    return batch_counts.groupBy("cited").agg(
        (total - max_by("added", "batch")).alias("before"), total.alias("after")
    )
