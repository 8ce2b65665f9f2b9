"""Tests for text file readers and synthetic star data generation."""

import gzip
import math
import re
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from tallyweave.sources import text
from tallyweave.sources.dataset import EDGE_SCHEMA, STAR_SCHEMA
from tallyweave.sources.generated import generate_stars
from tests.helpers import assert_rows_equal, collect_sorted, write_text


def test_read_lines_handles_mixed_line_endings_and_gzip_and_skips_hidden_files(
    spark, tmp_path
):
    (tmp_path / "mixed.txt").write_bytes(b"a\r\nb\rc\n\n d ")
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"e\n"))
    write_text(tmp_path / "_notes", ["hidden"])
    write_text(tmp_path / ".draft", ["hidden"])
    rows = text.read_lines(spark, f"{tmp_path}/*", with_file=True).collect()
    assert sorted((row.line, row.file.rpartition("/")[2]) for row in rows) == [
        *((line, "mixed.txt") for line in ["", " d ", "a", "b", "c"]),
        ("e", "packed.txt.gz"),
    ]


def test_read_edges_preserves_fields_verbatim(spark, tmp_path):
    source = write_text(
        tmp_path / "edges", [",2", "1,,3", "7, 8", "3,\\N", '"a","b",c', "4,5,,"]
    )
    expected = [
        ("", "2"),
        ("1", ""),
        ("7", " 8"),
        ("3", "\\N"),
        ('"a"', '"b"'),
        ("4", "5"),
    ]
    assert_rows_equal(text.read_edges(spark, source), expected)


@pytest.mark.parametrize("line", ["1", "1,", "1,,", "", ","])
def test_edge_with_missing_fields_fails_even_when_all_columns_are_pruned(
    spark, tmp_path, line
):
    with pytest.raises(SparkRuntimeException, match="malformed citation line"):
        text.read_edges(spark, write_text(tmp_path / "edges", ["1,2", line])).count()


def test_read_counts_parses_valid_lines(spark, tmp_path):
    source = write_text(
        tmp_path / "counts", ["a\t+5", "b\t007", "\t-3", "d\t10\tx", "e\t2147483648"]
    )
    assert_rows_equal(
        text.read_counts(spark, source),
        [("a", 5), ("b", 7), ("", -3), ("d", 10), ("e", 2**31)],
    )


@pytest.mark.parametrize("line", ["a", "a\t", "a\tx", "a\t 5", "a\t5.0", f"a\t{2**63}"])
def test_read_counts_rejects_malformed_lines(spark, tmp_path, line):
    with pytest.raises(SparkRuntimeException, match="malformed count line"):
        text.read_counts(spark, write_text(tmp_path / "counts", [line])).count()


def test_external_table_reads_missing_fields_and_null_markers_as_null(spark, tmp_path):
    source = write_text(tmp_path / "edges", ["1", "1,", "", "1,,3", "7, 8", "\\N,\\N"])
    text.external_table(spark, "some_edges", f"file://{source}", EDGE_SCHEMA, ",")
    expected = [
        ("1", None),
        ("1", ""),
        ("", None),
        ("1", ""),
        ("7", " 8"),
        (None, None),
    ]
    assert_rows_equal(spark.sql("SELECT citing, cited FROM some_edges"), expected)


def test_read_delimited_parses_integers_leniently(spark, tmp_path):
    cases = {
        "+7": 7,
        "007": 7,
        "7.": 7,
        "7.9": 7,
        "-7.9": -7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    cases |= dict.fromkeys(
        ["", "x", "\\N", " 7", "7 ", "4e2", ".5", "1.2.3", "-", str(2**63)]
    )
    source = write_text(
        tmp_path / "stars", [f"[{field}]\x01{field}" for field in cases]
    )
    assert_rows_equal(
        text.read_delimited(spark, source, STAR_SCHEMA),
        [(f"[{field}]", n) for field, n in cases.items()],
    )


def test_read_delimited_supports_custom_delimiter_and_schema(spark, tmp_path):
    source = write_text(tmp_path / "rows", ["a|1.5|300|true", "b|x|3"])
    df = text.read_delimited(
        spark, source, "s string, d double, t tinyint, b boolean", sep="|"
    )
    assert_rows_equal(df, [("a", 1.5, None, True), ("b", None, 3, None)])


def test_read_patterns_deduplicates_without_trimming(spark, tmp_path):
    (tmp_path / "rules").write_bytes("b \r\n# a\n\nb \r“".encode())
    assert text.read_patterns(spark, str(tmp_path / "rules")) == ["b ", "# a", "“"]


def test_read_patterns_rejects_missing_or_oversized_file(spark, tmp_path, monkeypatch):
    with pytest.raises(FileNotFoundError):
        text.read_patterns(spark, str(tmp_path / "rules"))
    monkeypatch.setattr(text, "MAX_PATTERN_FILE_BYTES", 3)
    with pytest.raises(ValueError, match="at most 3"):
        text.read_patterns(spark, write_text(tmp_path / "rules", ["abc"]))


def test_generated_stars_depend_on_seed_but_not_partition_count(spark):
    stars = collect_sorted(generate_stars(spark, 500, partitions=1))
    assert collect_sorted(generate_stars(spark, 500, partitions=7)) == stars
    assert not set(collect_sorted(generate_stars(spark, 500, seed=43))) & set(stars)


def test_generated_stars_are_uniform_and_independent(spark):
    stars = generate_stars(spark, 30_000).collect()
    assert all(
        re.fullmatch("[A-Z]{10}[0-9]{12}", name) and 0 <= distance < 2**63
        for name, distance in stars
    )
    histograms = [
        (Counter(name[position] for name, _ in stars), 26 if position < 10 else 10)
        for position in range(22)
    ]
    histograms += [
        (Counter(distance >> 59 for _, distance in stars), 16),
        (Counter(distance % 2 for _, distance in stars), 2),
        (Counter(name[:2] for name, _ in stars), 26 * 26),
        (Counter((name[-1], distance % 10) for name, distance in stars), 100),
    ]
    for histogram, num_buckets in histograms:
        mean = len(stars) / num_buckets
        assert len(histogram) == num_buckets and all(
            abs(n - mean) < 6 * math.sqrt(mean) for n in histogram.values()
        )
