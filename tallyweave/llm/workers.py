"""Limit Python worker memory usage. Workers share executor memory with the JVM heap and are reused across tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyweave.llm.arrays import SLICE_BYTES
from tallyweave.session import temporary_settings

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

Task = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at `SLICE_BYTES`, so tasks do not receive a whole input split at once.

    Several copies of each batch are held off-heap. If the session already has a lower limit, it is kept.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    max_bytes = min(
        SLICE_BYTES, parse_bytes(spark.conf.get(_BATCH_BYTES, str(SLICE_BYTES)))
    )
    return temporary_settings(spark, {_BATCH_BYTES: str(max_bytes)})


def map_batches(df: DataFrame, task: Task, schema: str) -> DataFrame:
    """Apply `task` with `mapInArrow`, calling `release_memory` after each partition."""

    def run_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return df.mapInArrow(run_task, schema)


def release_memory() -> None:
    """Release freed memory to the OS. Otherwise Arrow and the C allocator each retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
