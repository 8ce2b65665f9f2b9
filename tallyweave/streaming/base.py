"""Shared sources, storage layout and startup logic for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyweave.session import temporary_settings
from tallyweave.storage import paths, scratch
from tallyweave.storage.batch_table import BatchTable, MergeFunction

# State is never evicted, so store it on disk rather than on the heap. Session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_lines(
    spark: SparkSession, input_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files arriving in `input_dir` or its subdirectories."""
    return _build_stream_reader(spark, max_files_per_batch).text(input_dir).toDF("line")


def stream_rows(
    spark: SparkSession,
    input_dir: str,
    schema: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows with the given `schema` from Parquet files arriving in `input_dir` or its subdirectories."""
    return (
        _build_stream_reader(spark, max_files_per_batch)
        .schema(schema)
        .parquet(input_dir)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that maintain a persisted `result` table.

    A job's tables and checkpoint share one directory. After a restart, Spark replays the unfinished
    batch with the same batch ID, and tables that already committed it skip the write. This gives
    exactly-once semantics regardless of where the job stopped.
    """

    result: BatchTable

    # Whether `prepare` uses Spark's state store, and the output mode of the query.
    is_stateful = False
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    def start(
        self,
        stream: DataFrame,
        available_now: bool = False,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. With `available_now`, stop after processing all available input.

        `partitions` overrides the session's shuffle partition count. Spark reuses the value from
        the job's first run for the lifetime of the checkpoint.
        """
        settings = {
            name: self._spark.conf.get(name, default)
            for name, default in _STATE_SETTINGS.items()
        }
        if partitions:
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", paths.join(self._folder, "checkpoint"))
            .foreachBatch(self._run_batch)
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        with temporary_settings(self._spark, settings):
            return writer.start()

    def _table(
        self,
        name: str,
        schema: str,
        merge_fn: MergeFunction | None = None,
        cluster_by: str | None = None,
    ) -> BatchTable:
        return BatchTable(
            self._spark,
            paths.join(self._folder, name),
            schema,
            merge_fn,
            cluster_by=cluster_by,
        )

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope(self._spark):
            # Spark commits state as a batch is read, so materialize stateful batches to read them fully, only once.
            self.apply(
                scratch.Snapshot(batch_df).rows if self.is_stateful else batch_df,
                batch_id,
            )


def _build_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )
