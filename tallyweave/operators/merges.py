"""Compute the changes needed to merge an incoming batch into an existing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from tallyweave.operators.skew import HotKeys
from tallyweave.storage.scratch import Snapshot

_PAIR = ["citing", "cited"]


def filter_complete_pairs(edges: DataFrame) -> DataFrame:
    """Return the rows where both `citing` and `cited` are non-null."""
    return edges.filter(col("citing").isNotNull() & col("cited").isNotNull())


def find_new_events(
    events: DataFrame, processed_events: DataFrame, loaded_edges: DataFrame
) -> DataFrame:
    """Return distinct complete `events` whose id is not in `processed_events` and whose pair is not in `loaded_edges`.

    The batch is materialized first so that its size and id range are known. If it is small, Spark filters
    both tables during their scans; otherwise `loaded_edges` is deduplicated before the join.
    """
    event_id = col("event_id")
    deduplicated = filter_complete_pairs(events).select(event_id, *_PAIR).distinct()
    batch = Snapshot(deduplicated, first=F.min(event_id), last=F.max(event_id))
    in_range = processed_events.filter(
        event_id.between(batch.metrics["first"], batch.metrics["last"])
    )
    unprocessed = batch.rows.join(
        in_range.select(event_id).join(batch.rows, "event_id", "semi"),
        "event_id",
        "anti",
    )
    existing_pairs = (
        loaded_edges.select(*_PAIR)
        .distinct()
        .join(batch.rows.select(*_PAIR).distinct(), _PAIR, "semi")
    )
    hot = HotKeys.detect(batch.rows, "citing", batch.count) + HotKeys.detect(
        batch.rows, "cited", batch.count
    )
    return hot.join(unprocessed, existing_pairs, _PAIR, "anti")


def match_pairs(target: DataFrame, export: DataFrame) -> DataFrame:
    """Return the distinct complete pairs in `export`, with `is_known` flagging those already in `target`.

    `target` must be deduplicated. The export is materialized first so that its size is known. If it is
    small, `target` is scanned without a shuffle.
    """
    export_pairs = Snapshot(
        filter_complete_pairs(export).select(*_PAIR).distinct()
    ).rows
    existing_pairs = target.join(export_pairs, _PAIR, "semi").withColumn(
        "is_known", lit(True)
    )
    return export_pairs.join(existing_pairs, _PAIR, "left").fillna({"is_known": False})


def label_pair_origins(target: DataFrame, matched: DataFrame) -> DataFrame:
    """Return each pair in `target` or its `match_pairs` result once, with `found_in` as `table`, `export` or `both`."""
    in_both = matched.filter("is_known").select(*_PAIR, lit("both").alias("found_in"))
    export_only = matched.filter(~col("is_known")).select(
        *_PAIR, lit("export").alias("found_in")
    )
    return (
        target.join(in_both, _PAIR, "left")
        .fillna({"found_in": "table"})
        .union(export_only)
    )


def build_star_upserts(catalog: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the latest reading per name, with `outcome` set to `updated` if it is in `catalog`, else `inserted`.

    Readings are ordered by `written_at`, `file_name` and `line_no`.
    """
    latest_distance = max_by("distance", struct("written_at", "file_name", "line_no"))
    latest_readings = Snapshot(
        readings.groupBy("name").agg(latest_distance.alias("distance"))
    ).rows
    existing_names = (
        catalog.select("name")
        .distinct()
        .join(latest_readings.select("name"), "name", "semi")
    )
    return latest_readings.join(
        existing_names.withColumn("outcome", lit("updated")), "name", "left"
    ).fillna({"outcome": "inserted"})
