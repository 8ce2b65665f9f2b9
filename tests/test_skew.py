"""Tests that joins, row numbering and list aggregation stay correct and balanced under key skew."""

from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from tallyweave.graph.links import CitationGraph
from tallyweave.graph.summaries import build_adjacency_lists
from tallyweave.operators import lists, ordering
from tallyweave.operators.citations import citing_lists
from tallyweave.operators.skew import (
    BROADCAST_ENTRIES,
    HotKeys,
    lookup_join,
    tiled_join,
)
from tallyweave.session import temporary_settings
from tests.helpers import assert_rows_equal, get_executed_plan, collect_sorted

pytestmark = pytest.mark.usefixtures("as_if_large", "all_partitions")

NUM_ROWS = 6000


@pytest.fixture
def all_partitions(spark):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 50% of the rows have the key `hot` and 10% have a null key."""
    key = when(col("id") % 2 == 0, "hot").when(
        col("id") % 10 != 1, (col("id") % 499).cast("string")
    )
    return spark.range(0, NUM_ROWS, 1, 16).select(
        key.alias("key"), (col("id") * 7919 % 1009).alias("value")
    )


def max_partition_fraction(df):
    sizes = [
        size
        for _, size in df.select("*", spark_partition_id().alias("p"))
        .groupBy("p")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("unused", 5)],
        "key string, n int",
    )
    hot_keys = HotKeys.detect(skewed, "key")
    assert set(hot_keys.slices) == {"hot", None}
    assert_rows_equal(
        hot_keys.join(skewed, lookup_df, "key", how),
        skewed.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_distributes_hot_key_across_partitions(skewed):
    lookup_df = skewed.groupBy("key").count()
    assert max_partition_fraction(skewed.join(lookup_df, "key")) > 0.5
    assert (
        max_partition_fraction(
            HotKeys.detect(skewed, "key").join(skewed, lookup_df, "key")
        )
        < 0.3
    )


def test_salted_join_splits_composite_key_when_both_columns_are_hot(skewed):
    pairs_df = skewed.withColumn(
        "other", when(col("value") % 10 > 0, "hot").otherwise("cold")
    )
    lookup_df = pairs_df.groupBy("key", "other").count()
    join_keys = ["key", "other"]
    joined_df = HotKeys.detect(pairs_df, "key").join(pairs_df, lookup_df, join_keys)
    assert_rows_equal(joined_df, pairs_df.join(lookup_df, join_keys).collect())
    assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_large_hot_key_set_uses_lookup_table(skewed, how):
    hot_keys = HotKeys({None: 2, "hot": 8} | {str(i): 3 for i in range(5000)}, NUM_ROWS)
    lookup_df = skewed.filter("value < 100").groupBy("key").count()
    joined_df = hot_keys.join(skewed, lookup_df, "key", how)
    assert (
        "4999"
        not in joined_df._jdf.queryExecution()
        .optimizedPlan()
        .canonicalized()
        .toString()
    )
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", how).collect())
    assert [
        df.count()
        for df in hot_keys.split(skewed.union(skewed.replace("hot", "cold")), "key")
    ] == [3000, 9000]


def test_salted_join_supports_map_columns(skewed):
    df = skewed.withColumn("tags", create_map("value", "value"))
    assert (
        HotKeys.detect(df, "key")
        .join(df, skewed.groupBy("key").count(), "key", "left")
        .count()
        == NUM_ROWS
    )


def test_hot_key_totals_match_window_sum(skewed):
    totals_df = HotKeys.detect(skewed, "key").with_totals(
        skewed, "key", amount=F.sum("value")
    )
    assert_rows_equal(
        totals_df,
        skewed.withColumn(
            "amount", F.sum("value").over(Window.partitionBy("key"))
        ).collect(),
    )
    assert max_partition_fraction(totals_df) < 0.3


@pytest.mark.parametrize(
    "limit, join", [(501, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_threshold(spark, skewed, limit, join):
    lookup_df = skewed.groupBy("key").count()
    with temporary_settings(spark, {BROADCAST_ENTRIES.name: str(limit)}):
        joined_df = lookup_join(
            skewed, lookup_df, "key", "left", entries=501, matches="count"
        )
    assert (
        join in get_executed_plan(joined_df) and max_partition_fraction(joined_df) < 0.3
    )
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", "left").collect())


def test_tiled_join_emits_each_pair_once_and_balances_partitions(spark):
    columns = {"key": lit("hot"), "lefts": lit(60), "rights": lit(25)}
    left_df = spark.range(60).toDF("a").withColumns(columns)
    right_df = spark.range(25).toDF("b").withColumns(columns)
    joined_df = tiled_join(left_df, right_df, "key", "lefts", "rights")
    assert_rows_equal(
        joined_df.select("a", "b"), [(a, b) for a in range(60) for b in range(25)]
    )
    assert max_partition_fraction(joined_df) < 0.3


def test_range_partitioning_balances_duplicate_rows(spark):
    duplicates_df = spark.range(0, NUM_ROWS, 1, 16).select(
        (col("id") * 0).alias("value")
    )
    assert (
        max_partition_fraction(
            ordering.balanced_range_partition(duplicates_df, ["value"])
        )
        < 0.3
    )


def test_row_numbers_follow_sort_order_across_partitions(skewed):
    numbered_rows = ordering.add_row_numbers(skewed, ["key", "value"], "n").collect()
    assert numbered_rows == [
        (*row, n) for n, row in enumerate(collect_sorted(skewed), 1)
    ]


def test_running_totals_accumulate_across_partitions(spark):
    totals_df = ordering.add_running_totals(
        spark.range(NUM_ROWS), [desc("id")], rank=lit(1), so_far=col("id")
    )
    ids = range(NUM_ROWS - 1, -1, -1)
    assert_rows_equal(totals_df, zip(ids, range(1, NUM_ROWS + 1), accumulate(ids)))


def test_row_numbers_in_skewed_groups_match_window_row_number(skewed):
    expected_df = skewed.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy(desc("value")))
    )
    assert_rows_equal(
        ordering.add_row_numbers_per_group(skewed, "key", [desc("value")], "n"),
        expected_df.collect(),
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_per_group(skewed, k):
    ranks, expected = Counter(), []
    for key, value in collect_sorted(skewed):
        ranks[key] += 1
        if ranks[key] <= k:
            expected.append((key, ranks[key], value))
    assert_rows_equal(ordering.top_k_per_group(skewed, "key", ["value"], k), expected)


def test_hot_key_lists_are_complete_and_sorted(skewed):
    expected = {}
    for key, value in collect_sorted(skewed):
        expected.setdefault(key, []).append(value)
    lists_df = lists.collect_sorted_lists(
        skewed.withColumn("one", lit(1)), "key", "value", "values", sums=["one"]
    )
    assert_rows_equal(
        lists_df, [(key, values, len(values)) for key, values in expected.items()]
    )
    pages = [
        (key, i // 7 + 1, values[i : i + 7])
        for key, values in expected.items()
        for i in range(0, len(values), 7)
    ]
    assert_rows_equal(
        lists.paginate_lists(skewed, "key", "value", "values", page_size=7), pages
    )


def test_list_aggregation_tolerates_overestimated_row_count(spark):
    edges_df = spark.range(NUM_ROWS).selectExpr(
        "if(id = 7, 'only', '') AS citing", "'hub' AS cited"
    )
    assert_rows_equal(
        citing_lists(edges_df, HotKeys({"hub": 32}, total_rows=10**12)),
        [("hub", "only")],
    )


def test_lists_are_not_shuffled_after_final_aggregation(spark):
    edges_df = spark.range(NUM_ROWS).selectExpr(
        "string(id) AS citing", "string(least(id % 50, 9)) AS cited"
    )
    for lists_df in (
        citing_lists(edges_df),
        build_adjacency_lists(CitationGraph(edges_df)),
    ):
        plan_after_last_shuffle = get_executed_plan(lists_df).partition("Exchange")[0]
        assert "functions=[collect_list(struct(_run" in plan_after_last_shuffle


def test_sort_by_key_uses_requested_partition_count(skewed):
    sorted_df = ordering.sort_by_key(skewed.select("value"), "value", partitions=3)
    assert sorted_df.rdd.getNumPartitions() == 3
    assert sorted_df.collect() == collect_sorted(skewed.select("value"))
