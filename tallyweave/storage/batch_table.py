"""A Parquet table with exactly-once writes keyed by batch ID."""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import LongType, StructField, StructType

from tallyweave.storage import paths

# Merges stored rows into the table state. The input has the data columns plus `BATCH` and `IS_LAST`.
MergeFunction = Callable[[DataFrame], DataFrame]

# Metadata columns: the ID of the batch that wrote a row, and whether it is the latest batch being read.
BATCH, IS_LAST = "_batch", "_is_last"

_PART_NAME = re.compile(r"(\d+)-(delta|full)")


def summed_by(*key: str, last_only: str | None = None) -> MergeFunction:
    """Return a merge function that sums increments per key. The `last_only` column sums only the latest batch."""

    def merge(df: DataFrame) -> DataFrame:
        if last_only:
            df = df.withColumn(
                last_only, when(col(IS_LAST), col(last_only)).otherwise(0)
            )
        value_cols = df.drop(*key, BATCH, IS_LAST).columns
        return df.groupBy(*key).agg(*(F.sum(name).alias(name) for name in value_cols))

    return merge


def upserted_by(*key: str) -> MergeFunction:
    """Return a merge function that keeps each key's rows from the latest batch containing that key."""

    def merge(df: DataFrame) -> DataFrame:
        latest_batch_id = F.max(BATCH).over(Window.partitionBy(*key))
        return df.withColumn("_latest", latest_batch_id).filter(
            col(BATCH) == col("_latest")
        )

    return merge


class _Part(NamedTuple):
    batch: int
    is_full: bool
    folder: str


class BatchTable:
    """A single-writer table with one Parquet subdirectory per batch, numbered from 0.

    A batch is committed only once its success marker exists, so readers never see a partial batch.
    Writes of an already committed batch are ignored, so replay after a restart is idempotent.

    `append` writes only the batch's rows, so its cost does not grow with the table; `read` merges
    the batches with `merge_fn`. After `compact_after` parts, the next append compacts the table
    into a full snapshot, and later reads start from it. `cluster_by` sorts files by a column so
    that filters on it skip row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: MergeFunction | None = None,
        compact_after: int = 16,
        cluster_by: str | None = None,
    ):
        self.path = path
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._fold = merge_fn
        self._compact_after = compact_after
        self._cluster_by = cluster_by
        self._written: list[_Part] = []

    def create(self) -> None:
        """Initialize the table with an empty batch 0, unless batch 0 is already committed."""
        self.append(0, self._scan([]))

    def next_batch(self) -> int:
        """Return the ID of the next batch to commit."""
        parts = self._complete_parts()
        return parts[-1].batch + 1 if parts else 0

    def needs(self, batch_id: int) -> bool:
        """Return whether `batch_id` is still uncommitted. Raise `ValueError` if an earlier batch is missing."""
        expected_id = self.next_batch()
        if batch_id > expected_id:
            raise ValueError(
                f"{self.path} expects batch {expected_id} next, not {batch_id}"
            )
        return batch_id == expected_id

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state just before batch `before`."""
        parts = self._live_parts(before)
        return self._folded(
            self._scan(parts), last_batch=parts[-1].batch if parts else 0
        )

    def written_with(self, batch_id: int) -> DataFrame:
        """Return the rows written in batch `batch_id`."""
        return self._scan(
            [part for part in self._complete_parts() if part.batch == batch_id]
        ).drop(BATCH)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append `df` as batch `batch_id`."""
        if not self.needs(batch_id):
            return
        live_parts = self._live_parts() if self._fold else []
        if len(live_parts) < self._compact_after:
            self._write(batch_id, df, is_full=False)
        else:
            self._write(
                batch_id,
                self._folded(
                    self._scan(live_parts).union(self._tagged(batch_id, df)), batch_id
                ),
                is_full=True,
            )

    def replace(self, batch_id: int, df: DataFrame) -> None:
        """Overwrite the table with `df` as batch `batch_id`. `df` may be derived from `read()`."""
        if self.needs(batch_id):
            self._write(batch_id, df, is_full=True)

    def _complete_parts(self) -> list[_Part]:
        """List committed parts in order. Writes are sequential, so only the last part can be incomplete."""
        matches = filter(
            None, map(_PART_NAME.fullmatch, paths.children(self._spark, self.path))
        )
        parts = [self._part(int(match[1]), match[2] == "full") for match in matches]
        return (
            parts[:-1]
            if parts and not paths.is_complete(self._spark, parts[-1].folder)
            else parts
        )

    def _part(self, batch_id: int, is_full: bool) -> _Part:
        return _Part(
            batch_id,
            is_full,
            paths.join(self.path, f"{batch_id:010d}-{'full' if is_full else 'delta'}"),
        )

    def _live_parts(self, before: int | None = None) -> list[_Part]:
        parts = [
            part
            for part in self._complete_parts()
            if before is None or part.batch < before
        ]
        last_full_index = max(
            (index for index, part in enumerate(parts) if part.is_full), default=0
        )
        return parts[last_full_index:]

    def _scan(self, parts: list[_Part]) -> DataFrame:
        stored_schema = StructType([*self._schema, StructField(BATCH, LongType())])
        return self._spark.read.schema(stored_schema).parquet(
            *(part.folder for part in parts)
        )

    def _folded(self, df: DataFrame, last_batch: int) -> DataFrame:
        if self._fold:
            df = self._fold(df.withColumn(IS_LAST, col(BATCH) == last_batch))
        return df.select(*self._schema.names)

    def _tagged(self, batch_id: int, df: DataFrame) -> DataFrame:
        columns = [col(field.name).cast(field.dataType) for field in self._schema]
        return df.select(*columns, lit(batch_id).cast("long").alias(BATCH))

    def _write(self, batch_id: int, df: DataFrame, is_full: bool) -> None:
        part = self._part(batch_id, is_full)
        output_df = self._tagged(batch_id, df)
        if self._cluster_by:
            output_df = output_df.sortWithinPartitions(self._cluster_by)
        for stale_part in (part, self._part(batch_id, not is_full)):
            paths.move_to_backup(self._spark, stale_part.folder, "incomplete")
        output_df.write.parquet(part.folder)
        paths.mark_complete(self._spark, part.folder)
        if is_full:
            self._prune(keep=self._live_parts(before=batch_id))
        if is_full or self._fold:
            self._written.append(part)

    def _prune(self, keep: list[_Part]) -> None:
        """Delete superseded parts written by this instance, retaining the previous state for its readers."""
        for part in self._written:
            if part not in keep:
                fs, hadoop_path = paths.resolve(self._spark, part.folder)
                fs.delete(hadoop_path, True)
        self._written = [part for part in self._written if part in keep]
