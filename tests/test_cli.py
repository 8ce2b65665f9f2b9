"""Tests for CLI arguments, exit codes and the JSON report."""

import json

import pytest

from tallyweave import cli
from tests.helpers import write_text, read_output_lines


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        exit_code = cli.main([str(arg) for arg in args], spark)
        report = json.loads(capsys.readouterr().out)
        assert exit_code == {"succeeded": 0, "failed": 1}[report["status"]]
        return report

    return run_command


def test_reports_success_and_failure(run, tmp_path):
    source = write_text(tmp_path / "in.txt", ["A a, a"])
    pattern_file = write_text(tmp_path / "rules", [","])
    command = [
        "clean-word-count",
        source,
        tmp_path / "out",
        "--case-sensitive",
        "--pattern-file",
        pattern_file,
    ]
    assert run(*command)["counters"] == {"input_words": 3, "unique_words": 2}
    assert "already exists" in run(*command)["error"]
    assert read_output_lines(tmp_path / "out") == ["A\t1", "a\t2"]
    assert (
        run("word-count", tmp_path / "missing", tmp_path / "other")["status"]
        == "failed"
    )


def test_numeric_options(run, tmp_path):
    assert run("generate-stars", tmp_path / "stars", "--count", 12, "--seed", 7)[
        "counters"
    ] == {"stars": 12}
    assert len(read_output_lines(tmp_path / "stars")) == 12


def test_report(run, tmp_path, small_data):
    assert run("report", "top_words", small_data, tmp_path / "out")["counters"] == {
        "rows": 100
    }


def test_stream(run, tmp_path):
    write_text(tmp_path / "inbox" / "a.txt", ["a b A"])
    report = run(
        "stream", "word-counts", tmp_path / "inbox", tmp_path / "job", "--available-now"
    )
    assert report["counters"] == {"rows": 2}


def test_table_commands(run, tmp_path, small_data):
    def table_path(name):
        return f"{small_data}/{name}.parquet"

    text_path = write_text(tmp_path / "in.txt", ["1,2"])
    for command in [
        (
            "export-stars",
            table_path("star_catalog"),
            tmp_path / "export",
            tmp_path / "unfit",
        ),
        ("sort-stars", table_path("star_catalog"), tmp_path / "sorted"),
        ("merge-word-counts", tmp_path / "words", 0, text_path),
        (
            "merge-citation-counts",
            tmp_path / "counts",
            1,
            table_path("patent_citations"),
            table_path("citation_feed"),
        ),
        (
            "merge-edges",
            tmp_path / "edges",
            1,
            table_path("patent_citations"),
            text_path,
        ),
        (
            "merge-star-readings",
            tmp_path / "stars",
            1,
            table_path("star_catalog"),
            table_path("star_lines"),
        ),
    ]:
        assert any(run(*command)["counters"].values())


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and command in capsys.readouterr().out
