"""Tests for idempotent batch merges into stored tables."""

from datetime import datetime

import pytest

from tallyweave.jobs import merges
from tallyweave.sources.dataset import EDGE_SCHEMA, SCHEMAS, STAR_SCHEMA
from tests.helpers import assert_rows_equal, write_text


def test_word_count_merge_is_idempotent(spark, tmp_path):
    def make_lines(line):
        return spark.createDataFrame([(line,)], "line string")

    for _ in range(2):
        counts = merges.StoredWordCounts(spark, str(tmp_path))
        counts.load(make_lines("a a b"))
        counts.merge(1, make_lines("a c"))
        counts.merge(2, make_lines("a A"))
        assert_rows_equal(
            counts.table.read(), [("a", 4, 1), ("b", 1, 0), ("c", 1, 0), ("A", 1, 1)]
        )
    assert_rows_equal(counts.table.written_with(2), [("a", 1, 1), ("A", 1, 1)])


def test_only_new_citations_are_added(spark, tmp_path):
    edges = spark.createDataFrame(
        [("1", "x"), ("1", "x"), (None, "y"), ("2", None)], EDGE_SCHEMA
    )
    events = spark.createDataFrame(
        [
            (1, "1", "x"),
            (2, "2", "x"),
            (2, "2", "x"),
            (3, "2", "x"),
            (4, None, "y"),
            (5, "", ""),
        ],
        f"event_id bigint, {EDGE_SCHEMA}",
    )
    for _ in range(2):
        counts = merges.StoredCitationCounts(spark, str(tmp_path))
        counts.load(edges)
        counts.merge(1, events, edges)
        assert_rows_equal(counts.table.read(), [("x", 4, 2), ("y", 1, 0), ("", 1, 1)])


def test_events_are_deduplicated_across_batches_and_retries(
    spark, tmp_path, monkeypatch
):
    def make_events(*ids):
        return spark.createDataFrame(
            [(event_id, "2", "x") for event_id in ids],
            f"event_id bigint, {EDGE_SCHEMA}",
        )

    edges = spark.createDataFrame([("1", "x"), ("1", "y")], EDGE_SCHEMA)
    counts = merges.StoredCitationCounts(spark, str(tmp_path))
    counts.load(edges)
    for batch_id in (1, 2):
        counts.merge(batch_id, make_events(1, 2), edges)
    assert_rows_equal(counts.table.read(), [("x", 3, 0), ("y", 1, 0)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(counts.table, "append", lambda *_: 1 / 0)
        counts.merge(3, make_events(2, 3), edges)
    counts.merge(3, make_events(2, 3), edges)
    assert_rows_equal(counts.table.read(), [("x", 4, 1), ("y", 1, 0)])
    assert_rows_equal(counts.table.written_with(3), [("x", 1, 1)])


def test_edge_merge_recovers_from_failure_between_writes(spark, tmp_path, monkeypatch):
    export_path = write_text(
        tmp_path / "export.csv", ["1,2", "1,2,x", "3,", "4", "\\N,5"]
    )
    edges = merges.StoredEdges(spark, str(tmp_path / "edges"))
    edges.load(
        spark.createDataFrame(
            [("1", "2"), ("7", "7"), ("7", "7"), ("8", None)], EDGE_SCHEMA
        )
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(edges.table, "append", lambda *_: 1 / 0)
        edges.merge(1, export_path)
    for _ in range(2):
        edges.merge(1, export_path)
        assert_rows_equal(
            edges.origins(),
            [("1", "2", "both"), ("7", "7", "table"), ("3", "", "export")],
        )
        assert_rows_equal(edges.quarantine.read(), [("4",), ("\\N,5",)])
    edges.merge(2, write_text(tmp_path / "next.csv", ["3,", "9,9"]))
    assert_rows_equal(
        edges.table.read(), [("1", "2"), ("7", "7"), ("3", ""), ("9", "9")]
    )
    assert_rows_equal(
        edges.origins(),
        [
            ("1", "2", "table"),
            ("7", "7", "table"),
            ("3", "", "both"),
            ("9", "9", "export"),
        ],
    )


def test_star_merge_upserts_latest_valid_reading(spark, tmp_path):
    earlier_ts = datetime(2025, 1, 1)
    later_ts = datetime(2025, 1, 2)
    readings = [
        ("z", 9, "A\x011", earlier_ts),
        ("b", 1, "A\x012", later_ts),
        ("b", 2, "A\x013", later_ts),
        ("a", 3, "A\x014", later_ts),
        ("c", 1, "A\x01junk", later_ts),
        ("c", 2, "N\x015", later_ts),
    ]
    for _ in range(2):
        catalog = merges.StoredStarCatalog(spark, str(tmp_path))
        catalog.load(
            spark.createDataFrame(
                [("A", 8), ("A", 9), (None, 1), (None, 1)], STAR_SCHEMA
            )
        )
        catalog.merge(1, spark.createDataFrame(readings, SCHEMAS["star_lines"]))
        assert_rows_equal(
            catalog.table.read(),
            [("A", 3, "updated"), ("N", 5, "inserted"), *[(None, 1, "kept")] * 2],
        )
        assert_rows_equal(catalog.quarantine.read(), [readings[4]])
    catalog.merge(
        2, spark.createDataFrame([("d", 1, "N\x016", later_ts)], SCHEMAS["star_lines"])
    )
    assert_rows_equal(
        catalog.table.read(),
        [("A", 3, "kept"), ("N", 6, "updated"), *[(None, 1, "kept")] * 2],
    )
    assert_rows_equal(catalog.table.written_with(2), [("N", 6, "updated")])
