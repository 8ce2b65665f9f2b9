"""Collect sorted lists of values per key, for inverted indexes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    ceil,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from tallyweave.operators.ordering import (
    add_row_numbers_per_group,
    balanced_range_partition,
)
from tallyweave.operators.skew import HotKeys

_RUN = "_run"


def collect_sorted_lists(
    df: DataFrame,
    key: str,
    value_col: str,
    output_col: str,
    sums: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Collect each key's non-null values into the ascending array `output_col`, and total the `sums` columns.

    Each list is a single value, which Spark limits to 2 GB. Use `paginate_lists` for larger lists.
    """
    hot = HotKeys.detect(df, key) if hot is None else hot
    runs = collect_sorted_runs(df, key, value_col, output_col, sums, hot)
    if not hot:
        return runs.drop(_RUN)
    totals = [F.sum(column).alias(column) for column in sums]
    hot_lists = (
        runs.filter(col(_RUN).isNotNull())
        .groupBy(key)
        .agg(flatten(collect_runs_in_order(output_col)), *totals)
    )
    return runs.filter(col(_RUN).isNull()).drop(_RUN).union(hot_lists)


def collect_sorted_runs(
    df: DataFrame,
    key: str,
    value_col: str,
    output_col: str,
    sums: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Collect the sorted runs that `collect_sorted_lists` concatenates: one per regular key, several per `hot` key.

    A hot key's values are range-partitioned, then collected and sorted across tasks. Do all shuffling on
    the runs and apply `collect_runs_in_order` last, so that a long list is never shuffled once assembled.
    """
    hot = HotKeys.detect(df, key) if hot is None else hot
    aggregations = [
        sort_array(collect_list(value_col)).alias(output_col),
        *(F.sum(column).alias(column) for column in sums),
    ]
    regular_df, hot_df = hot.split(df, key)
    regular_runs = (
        regular_df.groupBy(key)
        .agg(*aggregations)
        .withColumn(_RUN, lit(None).cast("int"))
    )
    if not hot:
        return regular_runs
    hot_ranges = balanced_range_partition(hot_df, [key, value_col]).withColumn(
        _RUN, spark_partition_id()
    )
    return regular_runs.unionByName(hot_ranges.groupBy(key, _RUN).agg(*aggregations))


def collect_runs_in_order(column: str) -> Column:
    """Aggregate a key's `collect_sorted_runs` rows into an array of their non-null `column` values, in run order."""
    return array_compact(sort_array(collect_list(struct(_RUN, column)))[column])


def paginate_lists(
    df: DataFrame,
    key: str,
    value_col: str,
    output_col: str,
    page_size: int,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the same lists as `collect_sorted_lists`, split into rows of at most `page_size` values.

    `page` starts at 1 for each key. No task has to hold a whole list, so list length is unlimited.
    A key with no non-null values gets one empty page.
    """
    if page_size < 1:
        raise ValueError(f"a page must hold at least one member, not {page_size}")
    numbered = add_row_numbers_per_group(
        df.select(key, value_col),
        key,
        [col(value_col).asc_nulls_last()],
        "_number",
        hot,
    )
    page = when(col(value_col).isNull(), 1).otherwise(ceil(col("_number") / page_size))
    return numbered.groupBy(key, page.alias("page")).agg(
        sort_array(collect_list(value_col)).alias(output_col)
    )
