"""Distributed sorting, top-k and row numbering that never send a whole table or a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tallyweave.operators.skew import HotKeys
from tallyweave.session import shuffle_partitions
from tallyweave.storage import scratch

Order = Sequence[Column | str]

# Part file numbers are padded to five digits, so filename order matches row order only up to this many files.
_MAX_ORDERED_FILES = 100_000

_PARTITION_ID = "_slice"
_POSITION = "_position"


def sort_by_key(df: DataFrame, *keys: str, partitions: int | None = None) -> DataFrame:
    """Sort globally by `keys`, so that output files are sorted when read in filename order.

    Strings sort by UTF-8 bytes and numbers by value. `partitions` sets the number of files; by
    default it adapts to the data size.
    """
    return range_partition_by_key(
        df, *keys, partitions=partitions
    ).sortWithinPartitions(*keys)


def range_partition_by_key(
    df: DataFrame, *keys: str, partitions: int | None = None
) -> DataFrame:
    """Range-partition like `sort_by_key`, without sorting. Grouping the result by `keys` needs no further shuffle."""
    if (partitions or shuffle_partitions(df.sparkSession)) > _MAX_ORDERED_FILES:
        partitions = _MAX_ORDERED_FILES
    return (
        df.repartitionByRange(*keys)
        if partitions is None
        else df.repartitionByRange(partitions, *keys)
    )


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top `k` rows with their rank as `place`. Each task keeps `k` rows; only the final `k` are ranked."""
    rank = F.row_number().over(Window.orderBy(*order)).cast("long")
    return df.orderBy(*order).limit(k).select(rank.alias("place"), *df.columns)


def top_k_per_group(df: DataFrame, group_col: str, order: Order, k: int) -> DataFrame:
    """Return the top `k` rows of each group with their rank as `place`.

    Spark also applies the window group limit before the shuffle, so a hot key contributes at most `k` rows
    per task. If `k` exceeds the threshold for that optimization, hot keys are numbered across tasks instead.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place", F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
        )
    else:
        ranked = add_row_numbers_per_group(df, group_col, order, "place")
    return ranked.filter(col("place") <= k).select(
        group_col, col("place").cast("long"), *df.drop(group_col).columns
    )


def balanced_range_partition(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition `df` by `order` into evenly sized partitions.

    The source partition id is used as a tiebreaker, so even large numbers of identical rows are
    spread across partitions.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    return tagged.repartitionByRange(*order, "_origin").drop("_origin")


def add_row_numbers(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Sort `df` and add consecutive row numbers, starting at 1, as `output_col`.

    Each partition numbers its own rows, offset by the row count of the preceding partitions. The result
    stays sorted, so it can be written without sorting again.
    """
    sorted_df = _sort_into_partitions(df, order)
    sizes = sorted_df.groupBy(_PARTITION_ID).agg(
        count("*").alias("_size"), F.min(_POSITION).alias("_first")
    )
    offsets = sizes.select(
        _PARTITION_ID,
        (_sum_preceding_partitions("_size") - col("_first") + 1).alias("_shift"),
    )
    row_number = col(_POSITION) + col("_shift")
    return _join_partition_values(sorted_df, offsets).select(
        *df.columns, row_number.alias(output_col)
    )


def add_running_totals(df: DataFrame, order: Order, **amounts: Column) -> DataFrame:
    """Add a cumulative sum column for each of `amounts`, ordered by `order` and including the current row."""
    sorted_df = _sort_into_partitions(df, order)
    sums = sorted_df.groupBy(_PARTITION_ID).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = sums.select(
        _PARTITION_ID,
        *(_sum_preceding_partitions(name).alias(f"_before_{name}") for name in amounts),
    )
    window = (
        Window.partitionBy(_PARTITION_ID)
        .orderBy(_POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = [
        (col(f"_before_{name}") + F.sum(amount).over(window)).alias(name)
        for name, amount in amounts.items()
    ]
    return _join_partition_values(sorted_df, offsets).select(*df.columns, *totals)


def add_row_numbers_per_group(
    df: DataFrame,
    group_col: str,
    order: Order,
    output_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add row numbers within each group, starting at 1, as `output_col`.

    Regular keys use a window function; `hot` keys are sorted and numbered across tasks. `df` is
    scanned more than once, so pass a materialized table.
    """
    hot = HotKeys.detect(df, group_col) if hot is None else hot
    window_row_number = (
        F.row_number().over(Window.partitionBy(group_col).orderBy(*order)).cast("long")
    )
    if not hot:
        return df.withColumn(output_col, window_row_number)
    regular_df, hot_df = hot.split(df, group_col)
    numbered = add_row_numbers(hot_df, [group_col, *order], output_col)
    # Safe to broadcast: one row per hot key, and the number of hot keys is bounded by the partition count.
    group_starts = broadcast(
        numbered.groupBy(col(group_col).alias("_group")).agg(
            F.min(output_col).alias("_start")
        )
    )
    joined = numbered.join(group_starts, col(group_col).eqNullSafe(col("_group")))
    hot_row_number = (col(output_col) - col("_start") + 1).alias(output_col)
    return regular_df.withColumn(output_col, window_row_number).union(
        joined.select(*df.columns, hot_row_number)
    )


def _sort_into_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Sort `df` and add each row's partition id and position. Checkpointing pins the sampled range boundaries."""
    sorted_df = balanced_range_partition(df, order).sortWithinPartitions(*order)
    indexed = sorted_df.withColumns(
        {_PARTITION_ID: spark_partition_id(), _POSITION: monotonically_increasing_id()}
    )
    return scratch.checkpoint(indexed)


def _sum_preceding_partitions(column: str) -> Column:
    preceding_window = Window.orderBy(_PARTITION_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return coalesce(F.sum(column).over(preceding_window), lit(0))


def _join_partition_values(
    sorted_df: DataFrame, partition_values: DataFrame
) -> DataFrame:
    """Broadcast-join `partition_values`. It has one row per shuffle partition, which bounds the broadcast size."""
    return sorted_df.join(broadcast(partition_values), _PARTITION_ID)
