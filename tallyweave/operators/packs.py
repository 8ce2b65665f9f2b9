"""Shuffle large numbers of narrow rows as compressed columnar batches ("packs").

A shuffled row of two or three numbers is mostly padding. To avoid that overhead, each task partitions its rows into
buckets and emits one pack per bucket. Spark groups the packs by bucket for processing with Arrow or numpy.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema

from tallyweave.operators.skew import HotKeys
from tallyweave.session import Setting

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate maximum number of narrow rows per bucket.
PACKED_ROWS = Setting("spark.tallyweave.packedRows", 4_000_000)

PACK_SCHEMA = "bucket int, pack binary"

# To keep all cores busy on small tables, buckets may shrink to this fraction of the full size.
_MIN_BUCKET_FRACTION = 0.1
_BUCKETS_PER_CORE = 3

_ENCODINGS = {
    "int32": "DELTA_BINARY_PACKED",
    "int64": "DELTA_BINARY_PACKED",
    "string": "DELTA_LENGTH_BYTE_ARRAY",
}
_JOIN_TYPES = {
    "inner": "inner",
    "left": "left outer",
    "semi": "left semi",
    "anti": "left anti",
}


def num_buckets(spark: SparkSession, num_rows: int) -> int:
    """Return the number of buckets to use for `num_rows` narrow rows."""
    by_size = num_rows / PACKED_ROWS.value(spark)
    by_parallelism = min(
        by_size / _MIN_BUCKET_FRACTION,
        _BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism,
    )
    return math.ceil(max(1, by_size, by_parallelism))


def hash_bucket(bucket_count: int, *keys: str) -> Column:
    """Compute each row's bucket ID by hashing its `keys`."""
    return pmod(xxhash64(*keys), lit(bucket_count))


def pack(table: pa.Table) -> bytes:
    """Serialize a table as compressed Parquet. Delta encoding stores small or sorted integers in a few bits."""
    sink = pa.BufferOutputStream()
    encodings = {
        field.name: _ENCODINGS.get(str(field.type), "PLAIN") for field in table.schema
    }
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        table, sink, compression="zstd", column_encoding=encodings, **write_options
    )
    return sink.getvalue().to_pybytes()


def unpack(packs: Iterable[pa.BinaryScalar]) -> pa.Table:
    """Deserialize one or more packs into a single Arrow table."""
    return pa.concat_tables(
        pq.ParquetFile(pa.BufferReader(blob.as_buffer())).read(use_threads=False)
        for blob in packs
    )


def unpacker(rows: DataFrame) -> Callable[[pa.Table], pa.Table]:
    """Return an executor-side function that deserializes a possibly empty bucket of `rows`."""
    schema = to_arrow_schema(rows.schema)
    return lambda bucket: (
        unpack(bucket["pack"]) if bucket.num_rows else schema.empty_table()
    )


def pack_by_bucket(table: pa.Table, bucket_ids: np.ndarray) -> pa.Table:
    """Serialize `table` into one pack per non-empty bucket, preserving row order within each bucket."""
    sizes = np.bincount(bucket_ids)
    if (bucket_ids[1:] < bucket_ids[:-1]).any():
        table = table.take(
            np.argsort(bucket_ids.astype(np.min_scalar_type(len(sizes))), kind="stable")
        )
    offsets = np.cumsum(sizes) - sizes
    non_empty_ids = np.flatnonzero(sizes)
    packs = [
        pack(table.slice(offsets[bucket_id], sizes[bucket_id]))
        for bucket_id in non_empty_ids
    ]
    return pa.table(
        {
            "bucket": pa.array(non_empty_ids, pa.int32()),
            "pack": pa.array(packs, pa.binary()),
        }
    )


def packed(
    rows: DataFrame,
    bucket_id: Column,
    combiner: Callable[[pa.Table], pa.Table] | None = None,
) -> DataFrame:
    """Serialize `rows` into packs by `bucket_id`. The optional map-side `combiner` must preserve `_bucket`."""
    min_batch_rows = PACKED_ROWS.value(rows.sparkSession) // 2
    # Packs embed column names. Capture them in the closure, or Spark reuses packs of the same rows under other names.
    column_names = [*rows.columns, "_bucket"]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _coalesce_batches(batches, min_batch_rows):
            table = (combiner(chunk) if combiner else chunk).select(column_names)
            yield from pack_by_bucket(
                table.drop_columns("_bucket"), table["_bucket"].to_numpy()
            ).to_batches()

    return rows.withColumn("_bucket", bucket_id.cast("int")).mapInArrow(
        pack_partition, PACK_SCHEMA
    )


def group_by_bucket(packs: DataFrame, bucket_count: int) -> GroupedData:
    """Group rows by `bucket`, with one partition per bucket."""
    return (
        packs.repartitionById(bucket_count, "bucket")
        if bucket_count > 1
        else packs.coalesce(1)
    ).groupBy("bucket")


def packed_sums(
    rows: DataFrame,
    keys: Sequence[str],
    num_rows: int,
    having: pc.Expression | None = None,
) -> DataFrame:
    """Group by `keys`, sum all other columns, and optionally filter the result with `having`.

    `num_rows` is the estimated input size. Map-side aggregation reduces hot keys to a few rows before the shuffle.
    """
    sum_cols = rows.drop(*keys).columns
    bucket_count = num_buckets(rows.sparkSession, num_rows)
    schema = rows.select(
        *keys, *(col(name).cast("long") for name in sum_cols)
    ).schema.toNullable()

    def sum_by_key(table: pa.Table) -> pa.Table:
        group_cols = table.drop_columns(sum_cols).column_names
        sums = table.group_by(group_cols, use_threads=False).aggregate(
            [(name, "sum") for name in sum_cols]
        )
        return sums.rename_columns([*group_cols, *sum_cols])

    def merge_sums(bucket: pa.Table) -> pa.Table:
        sums = sum_by_key(unpack(bucket["pack"]))
        return sums if having is None else sums.filter(having)

    return group_by_bucket(
        packed(rows, hash_bucket(bucket_count, *keys), sum_by_key), bucket_count
    ).applyInArrow(merge_sums, schema)


def packed_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    num_rows: int,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run the equivalent of `HotKeys.join` using a packed shuffle.

    `num_rows` estimates the row count of both inputs combined or of the output, whichever is larger.
    """
    hot = hot or HotKeys({}, num_rows)
    bucket_count = num_buckets(rows.sparkSession, num_rows)
    schema = rows.join(lookup, list(keys), how).schema.toNullable()
    on = hot.join_columns(*keys)
    join_type = _JOIN_TYPES[how]
    inputs = hot.salt(rows, *keys), hot.replicate(lookup, *keys)
    unpack_left, unpack_right = map(unpacker, inputs)

    def join_bucket(left: pa.Table, right: pa.Table) -> pa.Table:
        return (
            unpack_left(left)
            .join(unpack_right(right), on, join_type=join_type, use_threads=False)
            .select(schema.names)
        )

    left, right = (
        group_by_bucket(packed(df, hash_bucket(bucket_count, *on)), bucket_count)
        for df in inputs
    )
    return left.cogroup(right).applyInArrow(join_bucket, schema)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)
