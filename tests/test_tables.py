"""Tests for reading persisted tables from a new Spark session."""

import pytest

from tallyweave.jobs.stars import rank_stars_job
from tallyweave.jobs.tables import table_inventory, table_inventory_job
from tallyweave.sinks.sequence import overwrite_sequence_table
from tallyweave.sources.dataset import STAR_SCHEMA
from tests.helpers import assert_rows_equal, write_text

MAX_DISTANCE = 2**63 - 1


def test_inventory_reports_exact_totals_for_current_tables(spark, tmp_path):
    warehouse = str(tmp_path / "warehouse")
    for stars in (
        [("old", 1)],
        [("é", MAX_DISTANCE), (None, MAX_DISTANCE), ("", None)],
    ):
        overwrite_sequence_table(
            spark.createDataFrame(stars, STAR_SCHEMA), warehouse, "stars"
        )
    overwrite_sequence_table(spark.range(0), warehouse, "nothing")
    write_text(tmp_path / "warehouse" / "notes" / "readme.txt", ["not a table"])
    result = table_inventory_job(spark.newSession(), warehouse, str(tmp_path / "out"))
    expected = [
        ("nothing", 1, "id", "bigint", 0, 0, 0),
        ("stars", 1, "name", "string", 3, 1, 2),
        ("stars", 2, "distance", "bigint", 3, 1, 2 * MAX_DISTANCE),
    ]
    assert_rows_equal(result.rows, expected)
    assert result.counters == {"columns": 3}


def test_inventory_accepts_empty_directory_and_rejects_missing_directory(
    spark, tmp_path
):
    assert table_inventory_job(
        spark, str(tmp_path), str(tmp_path / "out")
    ).counters == {"columns": 0}
    with pytest.raises(FileNotFoundError):
        table_inventory(spark, str(tmp_path / "missing"))


def test_rank_stars_accepts_any_star_table_except_its_output_table(spark, tmp_path):
    overwrite_sequence_table(
        spark.createDataFrame([("A", 2), ("B", 1)], STAR_SCHEMA),
        str(tmp_path),
        "southern",
    )
    assert rank_stars_job(
        spark.newSession(), str(tmp_path), "southern", k=1
    ).rows.collect() == [("B", 1)]
    with pytest.raises(ValueError):
        rank_stars_job(spark, str(tmp_path), "closest_stars")
