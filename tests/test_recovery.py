"""Tests that results and counters stay exact after task failures and loss of cached or shuffle data."""

from pyspark import TaskContext
from pyspark.sql.functions import col
from tallyweave.jobs.steps import write_sorted
from tallyweave.operators.ordering import add_row_numbers
from tallyweave.operators.words import word_count, word_counters
from tallyweave.storage.scratch import Snapshot
from tests.helpers import assert_rows_equal, collect_sorted, read_output_lines


def flaky_range(spark, num_rows):
    """Return a range DataFrame whose tasks each fail on the first attempt, after emitting all their rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost for the test")

    return spark.range(0, num_rows, 1, 4).mapInArrow(fail_once, "id long")


def simulate_executor_loss(spark):
    """Simulate executor loss by removing cached blocks and shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().removeRdd(rdd_id)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def test_failed_attempts_are_not_counted(spark, tmp_path):
    snapshot = Snapshot(flaky_range(spark, 1000))
    assert snapshot.count == snapshot.rows.count() == 1000

    lines = flaky_range(spark, 1000).select(
        (col("id") % 2).cast("string").alias("line")
    )
    counters = write_sorted(word_count(lines), str(tmp_path / "out"), word_counters())
    assert counters == {"input_words": 1000, "unique_words": 2}
    assert read_output_lines(tmp_path / "out") == ["0\t500", "1\t500"]


def test_row_numbers_are_stable_after_executor_loss(spark):
    numbered_df = add_row_numbers(
        spark.range(1000).withColumn("key", col("id") % 3), ["key"], "n"
    )
    expected = collect_sorted(numbered_df)
    simulate_executor_loss(spark)
    assert_rows_equal(numbered_df.select("*"), expected)
