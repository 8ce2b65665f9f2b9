"""Tests for scratch storage and batch tables."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tallyweave.storage import scratch
from tallyweave.storage.batch_table import BatchTable, summed_by, upserted_by
from tests.helpers import assert_rows_equal, write_text

SCHEMA = "key string, n bigint"


def rows(spark, **values):
    return spark.createDataFrame(list(values.items()), SCHEMA)


def test_snapshot_is_stored_in_checkpoint_dir_and_deleted_on_scope_exit(spark):
    with scratch.scope(spark):
        snapshot = scratch.Snapshot(spark.range(5), largest=F.max("id"))
        data_file = Path(urlparse(snapshot.rows.inputFiles()[0]).path)
        assert (snapshot.count, snapshot.metrics["largest"]) == (5, 4)
        assert (
            data_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and data_file.exists()
        )
    assert not data_file.exists()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)


def test_append_is_idempotent_and_rejects_batch_id_gaps(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert_rows_equal(table.read(), [])
    table.append(0, rows(spark, a=1))
    table.append(1, rows(spark, a=1))
    BatchTable(spark, str(tmp_path), SCHEMA).append(1, rows(spark, a=1))
    assert_rows_equal(table.read(), [("a", 1), ("a", 1)])
    with pytest.raises(ValueError, match="expects batch 2"):
        table.append(3, rows(spark, a=1))


def test_uncommitted_batch_is_ignored_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.replace(0, rows(spark, a=1))
    with pytest.raises(SparkRuntimeException):
        table.replace(1, rows(spark, b=2).withColumn("n", raise_error("lost")))
    write_text(
        tmp_path / "0000000001-full" / "part-0.parquet",
        ["made-up debris of the failed write"],
    )
    assert_rows_equal(table.read(), [("a", 1)])
    table.replace(1, rows(spark, b=2))
    assert_rows_equal(table.read(), [("b", 2)])


@pytest.mark.parametrize(
    "fold, before_last, final", [(summed_by, 15, 21), (upserted_by, 5, 6)]
)
def test_compaction_preserves_current_and_previous_versions(
    spark, tmp_path, fold, before_last, final
):
    BatchTable(spark, str(tmp_path), SCHEMA, fold("key")).append(0, rows(spark, old=7))
    table = BatchTable(spark, str(tmp_path), SCHEMA, fold("key"), compact_after=2)
    for batch_id in range(1, 7):
        table.append(batch_id, rows(spark, a=batch_id))
    assert_rows_equal(table.read(), [("old", 7), ("a", final)])
    assert_rows_equal(table.read(before=6), [("old", 7), ("a", before_last)])
    retained_dirs = sorted(batch_dir.name for batch_dir in tmp_path.iterdir())
    assert retained_dirs == [
        "0000000000-delta",
        "0000000004-full",
        "0000000005-delta",
        "0000000006-full",
    ]
