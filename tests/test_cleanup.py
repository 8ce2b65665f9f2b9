"""Tests for cleaning raw citation exports. The malformed lines are synthetic."""

import pytest

from tallyweave.jobs.citations import citation_cleanup_job, citation_counts_job
from tests.helpers import assert_rows_equal, write_text, read_output_lines

ACCEPTED = [
    "1,2",
    ' "1"\t," 2 ",extra',
    "01,d2",
    "3,3",
    'a "b,\\n',
    "cited,citing",
    "cıtıng,cited",
    " \ufeff4,5",
]
CLEAN = ["1,2", "01,d2", "3,3", 'a "b,\\n', "cited,citing", "cıtıng,cited", "\ufeff4,5"]
PAIRS = [tuple(line.split(",")) for line in CLEAN]
REJECTED = {
    "missing_id": [
        "",
        "1",
        "1;2",
        "1,",
        ",2",
        '"" ,2',
        '1,"\\N"',
        "citing,,cited",
        "1,",
    ],
    "header": ['"CITING","CITED"', "Citing, cited,year"],
}


@pytest.fixture
def clean(spark, tmp_path):
    return lambda source, name: citation_cleanup_job(
        spark, source, f"{tmp_path}/{name}", f"{tmp_path}/{name}-rejects"
    )


@pytest.fixture
def export(tmp_path):
    return write_text(
        tmp_path / "export.csv",
        [*ACCEPTED, *REJECTED["missing_id"], *REJECTED["header"]],
    )


def test_every_line_is_cleaned_or_rejected(clean, export, tmp_path):
    result = clean(export, "out")
    assert_rows_equal(
        result.rows, [(*pair, 1 + (pair == ("1", "2"))) for pair in PAIRS]
    )
    assert result.counters == {
        "pairs": 7,
        "accepted_lines": 8,
        "missing_id_lines": 9,
        "header_lines": 2,
    }
    assert sorted(read_output_lines(tmp_path / "out")) == sorted(CLEAN)
    expected_rejects = [
        f"{reason}\t{line}" for reason, lines in REJECTED.items() for line in lines
    ]
    assert sorted(read_output_lines(tmp_path / "out-rejects")) == sorted(
        expected_rejects
    )


def test_cleanup_is_idempotent(spark, clean, export, tmp_path):
    clean(export, "once")
    second_result = clean(f"{tmp_path}/once", "twice")
    assert_rows_equal(second_result.rows, [(*pair, 1) for pair in PAIRS])
    assert read_output_lines(tmp_path / "twice-rejects") == []
    assert (
        citation_counts_job(spark, f"{tmp_path}/once", f"{tmp_path}/counts").counters[
            "total_citations"
        ]
        == 7
    )


def test_fails_before_writing_if_output_exists(clean, export, tmp_path):
    (tmp_path / "out").mkdir()
    with pytest.raises(FileExistsError):
        clean(export, "out")
    assert not (tmp_path / "out-rejects").exists()
