"""Intermediate results in the shared folder named by `spark.checkpoint.dir`.

They are on reliable storage, so losing an executor costs one task and never the lineage behind it.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tallyweave.storage import paths

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")
_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "folders_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyweave-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    path = paths.join(
        get_shared_folder(spark), "tallyweave", f"{prefix}-{uuid.uuid4().hex}"
    )
    tracked_paths = _folders_in_scope.get()
    if tracked_paths is not None:
        tracked_paths.append(path)
    return path


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Track scratch directories created inside the block and delete them on exit.

    DataFrames built in the block may read from them, so write or collect those before exiting.
    """
    tracked_paths: list[str] = []
    token = _folders_in_scope.set(tracked_paths)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for path in tracked_paths:
            _remove_scratch_folder(spark, path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows`, preserving its partitions and the row order within them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class Snapshot:
    """A DataFrame materialized once as Parquet.

    `rows` reads it back with column pruning and accurate size statistics for the optimizer.
    `count` and the aggregates passed as `metrics` are observed during the write, so iterative
    algorithms can check for convergence without an extra Spark job.
    """

    def __init__(self, rows: DataFrame, **metrics: Column):
        self._spark = rows.sparkSession
        self._folder = new_scratch_path(self._spark, "snapshot")
        self._measured = metrics
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        rows.observe(
            observation, count("*").alias("count"), *metric_cols
        ).write.parquet(self._folder)
        self.metrics = observation.get
        self.count: int = self.metrics["count"]
        self.rows = self._spark.read.schema(rows.schema).parquet(self._folder)

    def advance(self, rows: DataFrame) -> "Snapshot":
        """Materialize the next iteration with the same metrics, then discard this snapshot."""
        next_snapshot = Snapshot(rows, **self._measured)
        self.discard()
        return next_snapshot

    def discard(self) -> None:
        """Delete this snapshot's files."""
        _remove_scratch_folder(self._spark, self._folder)

    @staticmethod
    def union(snapshots: Sequence["Snapshot"]) -> DataFrame:
        """Read multiple snapshots with the same schema in a single scan."""
        first = snapshots[0]
        return first._spark.read.schema(first.rows.schema).parquet(
            *(snapshot._folder for snapshot in snapshots)
        )


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a directory allocated by `new_scratch_path` in this process."""
    fs, hadoop_path = paths.resolve(spark, folder)
    fs.delete(hadoop_path, True)
