"""Tests for writing text files, SequenceFiles and catalog tables, and reading them back."""

import pytest
from pyspark.errors import SparkRuntimeException

from tallyweave.plans import citations
from tallyweave.sinks.catalog import overwrite_table
from tallyweave.sinks.sequence import write_sequence_table
from tallyweave.sinks.text import write_delimited, write_key_values
from tallyweave.sources.dataset import STAR_SCHEMA
from tallyweave.sources.sequence import read_sequence_table
from tallyweave.sources.text import read_delimited
from tallyweave.storage import scratch
from tests.helpers import assert_rows_equal, write_text, read_output_lines

STARS = [
    (None, 1),
    ("", None),
    (' "A,B" ', 2**63 - 1),
    ("𝐚\t\\", -(2**63)),
    ("twice", 0),
    ("twice", 0),
]


def test_key_values_are_not_quoted_or_trimmed(spark, tmp_path):
    write_key_values(
        spark.createDataFrame([(' "a", ', 1)], "k string, v long"),
        str(tmp_path / "out"),
        "k",
        "v",
    )
    assert read_output_lines(tmp_path / "out") == [' "a", \t1']


@pytest.mark.parametrize(
    "write, read",
    [(write_delimited, read_delimited), (write_sequence_table, read_sequence_table)],
)
def test_table_round_trips_and_overwrite_requires_replace(spark, tmp_path, write, read):
    stars_df = spark.createDataFrame(STARS, STAR_SCHEMA)
    path = str(tmp_path / "stars")
    write(stars_df, path)
    assert_rows_equal(read(spark, path, STAR_SCHEMA), STARS)
    with pytest.raises(FileExistsError):
        write(stars_df, path)
    write(read(spark, path, STAR_SCHEMA).filter("distance = 1"), path, replace=True)
    assert_rows_equal(read(spark, path, STAR_SCHEMA), STARS[:1])


@pytest.mark.parametrize("name", ["a\x01b", "a\nb", "a\rb", "\\N"])
def test_unserializable_value_fails_and_preserves_existing_output(
    spark, tmp_path, name
):
    path = str(tmp_path / "stars")
    write_delimited(spark.createDataFrame([("old", 1)], STAR_SCHEMA), path)
    with pytest.raises(SparkRuntimeException, match="cannot hold"):
        write_delimited(
            spark.createDataFrame([(name, 1)], STAR_SCHEMA), path, replace=True
        )
    assert read_output_lines(path) == ["old\x011"]


def test_sequence_file_layout(spark, tmp_path):
    write_sequence_table(
        spark.createDataFrame([("A", None)], STAR_SCHEMA).coalesce(1),
        str(tmp_path / "stars"),
    )
    content = (tmp_path / "stars" / "part-00000").read_bytes()
    assert content.startswith(
        b'SEQ\x06"org.apache.hadoop.io.BytesWritable\x19org.apache.hadoop.io.Text'
    )
    empty_key, value = bytes(4), b"\x04A\x01\\N"
    assert content.endswith(empty_key + value)


def test_catalog_table_is_created_once_and_resolves_columns_by_position(spark):
    overwrite_table(
        spark.createDataFrame([(1, 2)], "a int, b int"),
        "some_counts",
        "b bigint, a bigint",
    )
    table_df = overwrite_table(
        spark.createDataFrame([(3, 4)], "a int, b int"), "some_counts"
    )
    assert table_df.dtypes == [("b", "bigint"), ("a", "bigint")]
    assert_rows_equal(table_df, [(3, 4)])


@pytest.mark.parametrize("key", ["a\nb", "a\rb"])
def test_rejects_key_with_line_break(spark, tmp_path, key):
    with pytest.raises(SparkRuntimeException, match="line break"):
        write_key_values(
            spark.createDataFrame([(key, 1)], "k string, v long"),
            str(tmp_path / "out"),
            "k",
            "v",
        )


def test_published_table_is_overwritten_and_persists_after_scratch_cleanup(
    spark, small_data, tmp_path
):
    write_text(
        tmp_path / "my db" / "citation_histogram" / "part-0",
        ["left by an earlier session"],
    )
    for _ in range(2):
        with scratch.scope(spark):
            citations.citation_histogram_catalog_table(
                spark, small_data, "published", str(tmp_path / "my db")
            )
    table_names = [
        table.name
        for table in spark.catalog.listTables("published")
        if not table.isTemporary
    ]
    assert (
        table_names == ["citation_histogram"]
        and len(list(tmp_path.glob("my db/_*.replaced-*/part-0"))) == 1
    )
    assert_rows_equal(
        spark.table("published.citation_histogram"),
        citations.citation_histogram(spark, small_data).collect(),
    )
