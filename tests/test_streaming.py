"""Tests that streaming jobs produce correct tables, including after a mid-batch failure."""

from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallyweave.sources.dataset import SCHEMAS
from tallyweave.storage import paths
from tallyweave.streaming import citations
from tallyweave.streaming.base import stream_lines, stream_rows
from tallyweave.streaming.stars import ClosestStarsStream
from tallyweave.streaming.words import DailyTopWordsStream, WordCountStream
from tests.helpers import assert_rows_equal, write_text

SUNDAY = datetime(2025, 1, 5, 23, 59, 59)
MONDAY = datetime(2025, 1, 6)


def event(event_id, cited, cited_at=MONDAY):
    return event_id, None, cited, cited_at, MONDAY + timedelta(hours=168)


FEED = [
    [event(2, "a"), event(1, "a"), event(1, "a"), event(3, None)],
    [
        *(event(event_id, "a") for event_id in range(20, 10, -1)),
        event(21, "", cited_at=None),
    ],
    [
        event(1, "a"),
        event(3, None),
        event(22, "a", SUNDAY),
        event(23, "b", SUNDAY),
        event(24, ""),
    ],
]


@pytest.fixture(params=["before the first commit", "after the first commit"])
def run(request, spark, tmp_path, monkeypatch):
    """Run a job on three batches, failing the second once just before or after its first table commit."""
    input_dir = tmp_path / "inbox"
    mark_complete = paths.mark_complete

    def inject_failure(session, batch_dir):
        if request.param == "after the first commit":
            mark_complete(session, batch_dir)
        else:
            paths.move_to_backup(
                session, paths.join(batch_dir, paths.SUCCESS_MARKER), "lost"
            )
        raise RuntimeError("crash for the test")

    def run_batches(job_factory, table_name, batches):
        def process_available():
            job = job_factory(spark, str(tmp_path / "job"))
            stream = (
                stream_rows(spark, str(input_dir), SCHEMAS[table_name])
                if table_name
                else stream_lines(spark, str(input_dir))
            )
            job.start(stream, available_now=True).awaitTermination()
            return job

        for batch_id, rows in enumerate(batches):
            if table_name:
                spark.createDataFrame(rows, SCHEMAS[table_name]).write.parquet(
                    str(input_dir / str(batch_id))
                )
            else:
                write_text(input_dir / f"{batch_id}.txt", rows)
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="crash for the test"
                ):
                    patch.setattr(paths, "mark_complete", inject_failure)
                    process_available()
            else:
                completed_job = process_available()
        return completed_job

    return run_batches


def test_word_counts(run):
    job = run(WordCountStream, None, [["A a", "b"], ["A a", ""], ["c b"]])
    assert_rows_equal(job.result.read(), [("a", 4), ("b", 2), ("c", 1)])


def test_late_lines_update_top_words_for_their_event_date(run):
    batches = [
        [("f", 1, "a a a b b c", SUNDAY)],
        [("g", 1, "y x.", MONDAY)],
        [("h", 1, "C c. c", SUNDAY)],
    ]
    job = run(
        partial(DailyTopWordsStream, patterns=[r"\."], k=2), "corpus_lines", batches
    )
    sunday, monday = SUNDAY.date(), MONDAY.date()
    assert_rows_equal(
        job.result.read(),
        [
            (sunday, 1, "c", 4),
            (sunday, 2, "a", 3),
            (monday, 1, "x", 1),
            (monday, 2, "y", 1),
        ],
    )


def test_every_line_is_ingested_or_quarantined_exactly_once(run):
    batches = [[("f", 1, "1,2")], [("f", 2, "1,2"), ("f", 3, "1,")], [("g", 1, "")]]
    job = run(citations.CitationIngestStream, "citation_lines", batches)
    assert_rows_equal(job.result.read(), [("f", 1, "1", "2"), ("f", 2, "1", "2")])
    assert_rows_equal(job.quarantine.read(), [("f", 3, "1,"), ("g", 1, "")])


def test_citation_counts(run):
    sunday, monday = SUNDAY.date(), MONDAY.date()
    job = run(citations.CitationCountStream, "citation_feed", FEED)
    assert_rows_equal(
        job.result.read(),
        [("a", 13, sunday, monday), ("b", 1, sunday, sunday), ("", 2, monday, monday)],
    )


def test_patents_move_between_histogram_buckets(run):
    job = run(citations.CitationHistogramStream, "citation_feed", FEED)
    assert_rows_equal(job.result.read(before=2), [(1, 1), (12, 1)])
    assert_rows_equal(job.result.read(), [(1, 1), (2, 1), (13, 1)])


def test_late_events_are_counted_in_their_event_time_week(run):
    week_1 = date(2024, 12, 30)
    week_2 = date(2025, 1, 6)
    job = run(citations.WeeklyCitationStream, "citation_feed", FEED)
    assert_rows_equal(
        job.result.read(),
        [
            (week_1, "a", 1, 1),
            (week_1, "b", 1, 1),
            (week_2, "a", 12, 0),
            (week_2, "", 1, 0),
        ],
    )
    assert_rows_equal(job.quarantine.read().select("event_id"), [(3,), (21,)])


def test_each_milestone_emits_one_alert(run, as_if_large):
    job = run(citations.CitationMilestoneStream, "citation_feed", FEED)
    assert_rows_equal(job.result.read(before=1), [("a", 1, 1)])
    assert_rows_equal(
        job.result.read(), [("a", 1, 1), ("a", 10, 18), ("", 1, 21), ("b", 1, 23)]
    )


def process_events(spark, job_factory, base_dir, events):
    spark.createDataFrame(events, SCHEMAS["citation_feed"]).write.mode(
        "append"
    ).parquet(str(base_dir / "inbox"))
    job = job_factory(spark, str(base_dir / "job"))
    query = job.start(
        stream_rows(spark, str(base_dir / "inbox"), SCHEMAS["citation_feed"]),
        True,
        partitions=2,
    )
    query.awaitTermination()
    return job, query.lastProgress["stateOperators"]


def test_batch_updates_only_affected_counts_and_few_duplicates_reach_state_store(
    spark, tmp_path
):
    process_events(
        spark,
        citations.CitationHistogramStream,
        tmp_path,
        [event(n, str(n)) for n in range(100)],
    )
    job, state_operators = process_events(
        spark, citations.CitationHistogramStream, tmp_path, [event(100, "7")] * 5000
    )
    count_metrics, dedup_metrics = state_operators
    assert (count_metrics["numRowsTotal"], count_metrics["numRowsUpdated"]) == (100, 1)
    assert dedup_metrics["customMetrics"]["numDroppedDuplicateRows"] < 500
    assert_rows_equal(job.result.read(), [(1, 99), (2, 1)])


def test_milestone_stream_uses_only_native_state_operators(spark, tmp_path):
    events = [event(n, "a") for n in range(1, 101)]
    process_events(spark, citations.CitationMilestoneStream, tmp_path, events[:9])
    job, state_operators = process_events(
        spark, citations.CitationMilestoneStream, tmp_path, events
    )
    assert {operator["operatorName"] for operator in state_operators} == {
        "dedupe",
        "stateStoreSave",
    }
    assert_rows_equal(job.result.read(), [("a", 1, 1), ("a", 10, 10), ("a", 100, 100)])


def test_histogram_stream_uses_only_native_state_operators(spark, tmp_path):
    events = [event(n, str(n % 700)) for n in range(2500)]
    process_events(spark, citations.CitationHistogramStream, tmp_path, events[:1000])
    job, state_operators = process_events(
        spark, citations.CitationHistogramStream, tmp_path, events
    )
    assert {operator["operatorName"] for operator in state_operators} == {
        "dedupe",
        "stateStoreSave",
    }
    assert_rows_equal(job.result.read(), [(3, 300), (4, 400)])


def test_milestone_stream_fails_on_out_of_order_batch(spark, tmp_path):
    process_events(spark, citations.CitationMilestoneStream, tmp_path, [event(5, "a")])
    with pytest.raises(StreamingQueryException, match="event 4 is out of order"):
        process_events(
            spark,
            citations.CitationMilestoneStream,
            tmp_path,
            [event(4, "a"), event(6, "a")],
        )


def test_closest_stars(run):
    batches = [["B\x015", "C\x019"], ["B\x015", "junk"], ["\\N\x015", "D\x017"]]
    job = run(partial(ClosestStarsStream, k=3), None, batches)
    assert_rows_equal(job.result.read(), [(1, None, 5), (2, "B", 5), (3, "B", 5)])
    assert_rows_equal(job.quarantine.read(), [("junk",)])


def test_running_stream_picks_up_new_files(spark, tmp_path):
    write_text(tmp_path / "inbox" / "first.txt", ["a"])
    job = WordCountStream(spark, str(tmp_path / "job"))
    query = job.start(
        stream_lines(spark, str(tmp_path / "inbox"), max_files_per_batch=1)
    )
    try:
        query.processAllAvailable()
        paths.rename(
            spark,
            write_text(tmp_path / "second.txt", ["a b"]),
            str(tmp_path / "inbox" / "second.txt"),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result.read(), [("a", 2), ("b", 1)])
