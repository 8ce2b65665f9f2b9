"""End-to-end tests for the batch jobs."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tallyweave.jobs import citations, stars, words
from tallyweave.session import temporary_settings
from tallyweave.sources.dataset import STAR_SCHEMA
from tallyweave.sources.text import read_delimited
from tests.helpers import assert_rows_equal, sort_rows, write_text, read_output_lines

EDGE_LINES = [
    '"CITING","CITED"',
    "101,9",
    "102,9",
    "102,9",
    "20,10",
    "101,10",
    "103,7,extra",
]
MALFORMED = ["", "1,", "1;2"]


@pytest.fixture
def at(tmp_path):
    return lambda name: str(tmp_path / name)


@pytest.fixture(autouse=True)
def several_output_files(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_word_count_writes_files_in_byte_order(spark, tmp_path, at):
    vocabulary = ["𝐚", "\uff21", "é", "Z", '"a', *map(str, range(200))]
    source = write_text(tmp_path / "in.txt", [" ".join(vocabulary), "", "Z"])
    result = words.word_count_job(spark, source, at("out"))
    assert len(list((tmp_path / "out").glob("part-*"))) > 1
    assert read_output_lines(at("out")) == [
        f"{word}\t{1 + (word == 'Z')}" for word in sorted(vocabulary, key=str.encode)
    ]
    assert result.counters == {"input_words": 206, "unique_words": 205}
    with pytest.raises(FileExistsError):
        words.word_count_job(spark, source, at("out"))


def test_word_count_handles_empty_file(spark, tmp_path, at):
    result = words.word_count_job(spark, write_text(tmp_path / "in.txt", []), at("out"))
    assert result.counters == {"input_words": 0, "unique_words": 0}
    assert_rows_equal(result.rows, [])


def test_clean_word_count_options(spark, tmp_path, at):
    source = write_text(tmp_path / "in.txt", ["The cat, the CAT."])
    pattern_file = write_text(tmp_path / "rules.txt", [",", r"\."])
    assert_rows_equal(
        words.clean_word_count_job(spark, source, at("a")).rows,
        [("the", 2), ("cat,", 1), ("cat.", 1)],
    )
    assert_rows_equal(
        words.clean_word_count_job(
            spark, source, at("b"), pattern_file=pattern_file
        ).rows,
        [("the", 2), ("cat", 2)],
    )
    assert (
        words.clean_word_count_job(spark, source, at("c"), True, pattern_file).counters[
            "unique_words"
        ]
        == 4
    )


def test_lines_per_file(spark, tmp_path, at):
    files = [
        write_text(tmp_path / "in" / "a.txt", ["x", ""]),
        write_text(tmp_path / "in" / "b.txt", ["y"], "\r"),
    ]
    result = words.lines_per_file_job(spark, at("in"), at("out"))
    assert_rows_equal(result.rows, [(f"file:{files[0]}", 2), (f"file:{files[1]}", 1)])
    assert result.counters == {"files": 2, "lines": 3}


def test_citing_lists_job_quarantines_malformed_lines(spark, tmp_path, at):
    source = write_text(tmp_path / "in.csv", EDGE_LINES + MALFORMED + [",8"])
    result = citations.citing_lists_job(spark, source, at("out"), at("bad"))
    assert read_output_lines(at("out")) == [
        '"CITED"\t"CITING"',
        "10\t101,20",
        "7\t103",
        "8\t",
        "9\t101,102,102",
    ]
    assert read_output_lines(at("bad")) == MALFORMED
    assert result.counters == {
        "total_citations": 8,
        "cited_patents": 5,
        "malformed_lines": 3,
    }


def test_citing_lists_job_splits_long_lists_across_lines(
    spark, as_if_large, tmp_path, at
):
    citing_ids = sorted(map(str, range(25)))
    source = write_text(
        tmp_path / "in.csv",
        [*(f"{citing},hub" for citing in reversed(citing_ids)), "1,other"],
    )
    result = citations.citing_lists_job(spark, source, at("out"), ids_per_line=2)
    assert read_output_lines(at("out")) == [
        *(f"hub\t{','.join(citing_ids[i : i + 2])}" for i in range(0, 25, 2)),
        "other\t1",
    ]
    assert result.counters == {"total_citations": 26, "cited_patents": 2}


def test_citation_counts_round_trip_ids_with_tabs(spark, tmp_path, at):
    source = write_text(tmp_path / "in.csv", ["1,a\t7", "1,\t", "1,,x"])
    assert_rows_equal(
        citations.citation_counts_job(spark, source, at("out")).rows,
        [("a\t7", 1), ("\t", 1), ("", 1)],
    )


def test_histogram_job_reads_counts_job_output(spark, tmp_path, at):
    source = write_text(tmp_path / "in.csv", EDGE_LINES + ["1,hub"] * 10)
    assert citations.citation_counts_job(spark, source, at("counts")).counters == {
        "total_citations": 17,
        "cited_patents": 5,
    }
    assert read_output_lines(at("counts")) == [
        '"CITED"\t1',
        "10\t2",
        "7\t1",
        "9\t3",
        "hub\t10",
    ]
    assert citations.count_histogram_job(spark, at("counts"), at("out")).counters == {
        "input_rows": 5,
        "buckets": 4,
    }
    assert read_output_lines(at("out")) == ["1\t2", "2\t1", "3\t1", "10\t1"]


@pytest.mark.parametrize(
    "job",
    [
        citations.citing_lists_job,
        citations.citation_counts_job,
        citations.count_histogram_job,
    ],
)
def test_job_without_quarantine_fails_on_malformed_line(spark, tmp_path, at, job):
    with pytest.raises(SparkRuntimeException, match="malformed"):
        job(spark, write_text(tmp_path / "in.csv", ["1,2\t3", "oops"]), at("out"))
    assert not (tmp_path / "out").exists()


def test_chained_job_reuses_completed_stage_and_reruns_incomplete_stage(
    spark, tmp_path, at, monkeypatch
):
    def fail_after_partial_write(rows, output, counters):
        write_text(Path(output, "part-00000"), ["99\t99"])
        raise RuntimeError("stopped for the test")

    source = write_text(tmp_path / "in.csv", [*EDGE_LINES, "1,tab\tinside"])
    run_job = partial(
        citations.counts_to_histogram_job,
        spark,
        source,
        at("counts"),
        at("histogram"),
        at("bad"),
    )
    for _ in ("in the first stage", "in the second"):
        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="stopped"
        ):
            patch.setattr(citations, "write_sorted", fail_after_partial_write)
            run_job()
        citations.run_counting_stage(spark, source, at("counts"), at("bad"))
        write_text(tmp_path / "in.csv", ["not read again"])
    assert read_output_lines(at("bad")) == ["1,tab\tinside"]
    for _ in range(2):
        assert_rows_equal(run_job().rows, [(1, 2), (2, 1), (3, 1)])
        assert read_output_lines(at("histogram")) == ["1\t2", "2\t1", "3\t1"]
    with pytest.raises(FileExistsError):
        citations.counts_to_histogram_job(
            spark, source, at("other counts"), at("histogram")
        )
    with pytest.raises(ValueError, match="was made from"):
        citations.counts_to_histogram_job(
            spark, at("other.csv"), at("counts"), at("histogram")
        )


@pytest.mark.parametrize("taken", ["counts", "histogram", "bad"])
def test_chained_job_does_not_overwrite_unrelated_directory(spark, tmp_path, at, taken):
    source = write_text(tmp_path / "in.csv", EDGE_LINES)
    write_text(tmp_path / taken / "part-00000", ["someone else's"])
    with pytest.raises(FileExistsError):
        citations.counts_to_histogram_job(
            spark, source, at("counts"), at("histogram"), at("bad")
        )
    assert read_output_lines(at(taken)) == ["someone else's"]


def test_leading_bom_character_round_trips(spark, tmp_path, at):
    bom_keys = [f"\ufeff{letter}" for letter in "abcdefghijkl"]
    text_path = write_text(tmp_path / "in.txt", ["", *bom_keys])
    edges_path = write_text(tmp_path / "in.csv", [f"1,{cited}" for cited in bom_keys])
    jobs = [
        (words.word_count_job, text_path),
        (words.clean_word_count_job, text_path),
        (citations.citation_counts_job, edges_path),
    ]
    for job, source in jobs:
        assert_rows_equal(
            job(spark, source, at(job.__name__)).rows, [(key, 1) for key in bom_keys]
        )
        assert read_output_lines(at(job.__name__)) == [f"{key}\t1" for key in bom_keys]

    catalog = [(name, 1) for name in [*bom_keys, *"ABCD"]]
    exported = stars.export_stars(
        spark.createDataFrame(catalog, STAR_SCHEMA), at("stars"), at("bad")
    )
    assert_rows_equal(exported.rows, [(f"{name}\x011",) for name, _ in catalog])
    assert_rows_equal(read_delimited(spark, at("stars"), STAR_SCHEMA), catalog)


def test_new_session_ranks_loaded_stars_without_rereading_source(spark, tmp_path, at):
    stars.load_stars_job(
        spark,
        write_text(tmp_path / "in.txt", ["A\x0110", "B\x019", "C\x018"]),
        at("warehouse"),
    )
    write_text(tmp_path / "in.txt", [])
    new_session = spark.newSession()
    assert stars.rank_stars_job(new_session, at("warehouse"), k=2).rows.collect() == [
        ("C", 8),
        ("B", 9),
    ]
    assert new_session.table("stars_data").dtypes == [
        ("name", "string"),
        ("distance", "bigint"),
    ]


def test_histogram_table_is_overwritten_on_rerun(spark, tmp_path, at):
    source = write_text(tmp_path / "in.csv", [*EDGE_LINES, "no comma", ""])
    for _ in range(2):
        citations.histogram_table_job(spark, source, at("warehouse"))
        assert_rows_equal(
            spark.table("citation_histogram"), [(0, 1), (1, 2), (2, 1), (3, 1)]
        )
    assert spark.table("raw_citations").count() == 9


def test_stars_with_unparseable_distances_rank_first(spark, tmp_path, at):
    source = write_text(
        tmp_path / "in.txt",
        ["A\x0110", "B\x019", "D", "C\x01x", "\\N\x019", "H\x011.5", "B\x019"],
    )
    for _ in range(2):
        closest = stars.closest_stars_job(spark, source, at("warehouse"), k=6).rows
        assert closest.collect() == [
            ("C", None),
            ("D", None),
            ("H", 1),
            (None, 9),
            ("B", 9),
            ("B", 9),
        ]
        assert spark.table("stars_data").count() == 7


def test_generated_stars_load_without_data_loss(spark, at):
    generated = stars.generate_stars_job(spark, at("stars"), count=300).rows
    assert generated.dropna().count() == 300
    assert_rows_equal(
        stars.load_stars_job(spark, at("stars"), at("warehouse")).rows,
        generated.collect(),
    )


def test_export_quarantines_invalid_rows(spark, at):
    invalid_rows = [("a\x01b", 1), ("a\nb", None), ("a\rb", 3), ("\\N", 4)]
    catalog = spark.createDataFrame(
        [(None, -5), ("", None), *invalid_rows], STAR_SCHEMA
    )
    stars.export_stars(catalog.limit(1), at("out"), at("bad"))
    with pytest.raises(FileExistsError):
        stars.export_stars(catalog, at("out"), at("other"))
    assert stars.export_stars(catalog, at("out"), at("bad"), replace=True).counters == {
        "lines": 2,
        "unfit_rows": 4,
    }
    assert read_output_lines(at("out")) == ["\\N\x01-5", "\x01\\N"]
    assert_rows_equal(spark.read.parquet(at("bad")), invalid_rows)


def test_stars_are_globally_sorted_across_part_files(spark, tmp_path, at):
    catalog = [
        (name, distance)
        for name in (None, "b", "a", "a")
        for distance in (None, *range(2**63 - 60, 2**63))
    ]
    stars.sort_stars(spark.createDataFrame(catalog, STAR_SCHEMA), at("out"))
    files = sorted((tmp_path / "out").glob("part-*"))
    actual = [
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    ]
    expected = sort_rows((distance, name) for name, distance in catalog)
    assert len(files) > 1
    assert actual == [
        (row_number, name, distance)
        for row_number, (distance, name) in enumerate(expected, 1)
    ]
