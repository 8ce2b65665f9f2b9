"""Skew-aware joins that spread hot keys across tasks without dropping rows."""

import math
import re
from collections import Counter
from collections.abc import Hashable, Mapping, Sequence
from functools import reduce
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyweave.functions.columns import total
from tallyweave.session import Setting, shuffle_partitions

# Keys with fewer rows than this are not worth salting.
MIN_HOT_ROWS = Setting("spark.tallyweave.minHotKeyRows", 25_000)

# Target number of rows per side in each tile of a many-to-many join.
TILE_ROWS = Setting("spark.tallyweave.tileRows", 512)

# Maximum number of entries in a broadcast lookup table. An entry is a few numbers or digests.
BROADCAST_ENTRIES = Setting("spark.tallyweave.broadcastEntries", 1_000_000)

# Columns holding a row's tile coordinates.
TILE = ("_row", "_column")

_SALT = "_salt"
_NUM_SALTS = "_slices"

# Spark cannot hash columns of these types.
_UNHASHABLE = re.compile(r"map<|variant")

_SLICES_PER_PARTITION = 4
_SAMPLED_ROWS_PER_SLICE = 200

# Up to this many hot keys are inlined as literals. Larger sets use a broadcast hash join.
_MAX_LITERAL_KEYS = 16

# Target rows per cached partition: the first applies until all cores are in use, the second after that.
_ROWS_PER_CORE = 25_000
_ROWS_PER_PARTITION = 2_000_000
_ROWS_PER_PACK = 1024


def max_rows_per_key(spark: SparkSession, total_rows: int, row_weight: int = 1) -> int:
    """Return the per-task row limit for one key: a quarter of the average partition size.

    `row_weight` is the cost of a row relative to a narrow row. The lower bound, `MIN_HOT_ROWS`, is
    divided by it so that wide rows are salted sooner.
    """
    avg_partition_rows = total_rows // shuffle_partitions(spark)
    return max(
        math.ceil(MIN_HOT_ROWS.value(spark) / row_weight),
        avg_partition_rows // _SLICES_PER_PARTITION,
    )


class HotKeys:
    """Key values that are too frequent for one task, with the number of salts (`slices`) for each.

    A hot key has more rows than a quarter of the average partition. There are therefore at most about
    four per shuffle partition regardless of data size, so they are safe to broadcast.
    """

    def __init__(self, slices: Mapping[Hashable, int], total_rows: int):
        self.slices = dict(Counter(slices).most_common())
        self.total_rows = total_rows

    def __bool__(self) -> bool:
        return bool(self.slices)

    def __add__(self, other: "HotKeys") -> "HotKeys":
        """Return the hot keys for the union of two tables."""
        return HotKeys(
            Counter(self.slices) + Counter(other.slices),
            self.total_rows + other.total_rows,
        )

    @classmethod
    def from_counts(
        cls,
        counts: DataFrame,
        key: str,
        count: Column,
        total_rows: int,
        row_weight: int = 1,
    ) -> "HotKeys":
        """Find the hot keys in a table with one row per key, whose `count` sums to `total_rows`."""
        threshold = max_rows_per_key(counts.sparkSession, total_rows, row_weight)
        if total_rows <= threshold:
            return cls({}, total_rows)
        hot_counts = counts.filter(count > threshold).select(key, count).collect()
        return cls(
            {value: math.ceil(num_rows / threshold) for value, num_rows in hot_counts},
            total_rows,
        )

    @classmethod
    def detect(
        cls,
        rows: DataFrame,
        key: str,
        total_rows: int | None = None,
        row_weight: int = 1,
    ) -> "HotKeys":
        """Estimate the hot keys of `rows` from a sample. Sampling affects only partitioning, never results."""
        total_rows = rows.count() if total_rows is None else total_rows
        fraction = min(
            1.0,
            _SAMPLED_ROWS_PER_SLICE
            / max_rows_per_key(rows.sparkSession, total_rows, row_weight),
        )
        counts = (
            rows.select(key)
            .sample(fraction, seed=0)
            .groupBy(key)
            .agg(F.count("*").alias("_rows"))
        )
        return cls.from_counts(
            counts, key, F.col("_rows") / fraction, total_rows, row_weight
        )

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split `rows` into those with a non-hot `key` and those with a hot one. Null can be a hot key."""
        df = self._with_slices(rows, [key])
        return df.filter(F.col(_NUM_SALTS) == 1).drop(_NUM_SALTS), df.filter(
            F.col(_NUM_SALTS) > 1
        ).drop(_NUM_SALTS)

    def join_columns(self, *keys: str) -> list[str]:
        """Return the join keys for the outputs of `salt` and `replicate`."""
        return [*keys, _SALT] if self else list(keys)

    def salt(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its salt values.

        The salt depends only on the row and its partition, so it is deterministic across task retries.
        """
        if not self:
            return rows
        hashable_cols = [
            rows[index]
            for index, (_, dtype) in enumerate(rows.dtypes)
            if not _UNHASHABLE.search(dtype)
        ]
        salt = pmod(F.hash(*hashable_cols, spark_partition_id()), F.col(_NUM_SALTS))
        return self._with_slices(rows, keys).withColumn(_SALT, salt).drop(_NUM_SALTS)

    def replicate(self, lookup: DataFrame, *keys: str) -> DataFrame:
        """Replicate each hot key's rows once per salt value."""
        if not self:
            return lookup
        salts = explode(sequence(lit(0), F.col(_NUM_SALTS) - 1))
        return self._with_slices(lookup, keys).withColumn(_SALT, salts).drop(_NUM_SALTS)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted inner, left, semi or anti join of skewed `rows` to a `lookup` with few rows per key.

        A composite key is treated as hot when all of its columns hold hot values.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a salted join cannot be of type {how!r}")
        keys = [on] if isinstance(on, str) else on
        return (
            self.salt(rows, *keys)
            .join(self.replicate(lookup, *keys), self.join_columns(*keys), how)
            .drop(_SALT)
        )

    def with_totals(self, rows: DataFrame, key: str, **aggregates: Column) -> DataFrame:
        """Add aggregates computed per `key` to each row.

        Non-hot keys use a window. Hot keys are aggregated separately and joined back by broadcast to
        avoid shuffling their rows. `rows` is scanned more than once, so it should be materialized.
        """
        window_exprs = {
            name: aggregate.over(Window.partitionBy(key))
            for name, aggregate in aggregates.items()
        }
        if not self:
            return rows.withColumns(window_exprs)
        non_hot_rows, hot_rows = self.split(rows, key)
        agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        hot_totals = broadcast(
            hot_rows.groupBy(F.col(key).alias("_key")).agg(*agg_exprs)
        )
        joined = hot_rows.join(hot_totals, F.col(key).eqNullSafe(F.col("_key"))).drop(
            "_key"
        )
        return non_hot_rows.withColumns(window_exprs).unionByName(joined)

    def _with_slices(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add each row's salt count: the minimum across its `keys`, where a non-hot key counts as 1."""
        salt_counts, temp_cols = [], []
        for index, key in enumerate(keys):
            if len(self.slices) <= _MAX_LITERAL_KEYS:
                cases = [
                    when(F.col(key).eqNullSafe(value), count)
                    for value, count in self.slices.items()
                ]
            else:
                value_col = f"_hot_value_{index}"
                count_col = f"_hot_count_{index}"
                table = pa.table(
                    {
                        value_col: list(self.slices),
                        count_col: pa.array(self.slices.values(), pa.int32()),
                    }
                )
                lookup = broadcast(rows.sparkSession.createDataFrame(table))
                rows = rows.join(
                    lookup, F.col(key).eqNullSafe(F.col(value_col)), "left"
                )
                cases = [F.col(count_col)]
                temp_cols += [value_col, count_col]
            salt_counts.append(coalesce(*cases, lit(1)))
        return rows.withColumn(_NUM_SALTS, reduce(least, salt_counts)).drop(*temp_cols)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: str,
    entries: int,
    matches: str | None = None,
) -> DataFrame:
    """Join `rows` to a materialized `lookup` with a known number of fixed-width `entries`.

    A lookup within `BROADCAST_ENTRIES` is broadcast to avoid shuffling wide rows. A larger one uses a
    shuffle join, which is salted if `matches` names a lookup column holding each key's row count.
    """
    if entries <= BROADCAST_ENTRIES.value(rows.sparkSession):
        return rows.join(broadcast(lookup), on, how)
    if matches is None:
        return rows.join(lookup, on, how)
    hot_keys = HotKeys.from_counts(
        lookup, on, F.col(matches), lookup.agg(total(matches)).first()[0]
    )
    return hot_keys.join(rows, lookup, on, how)


class RepeatedJoin:
    """Context manager that caches skewed rows for repeated joins on the same key.

    Inside the `with` block, the rows are cached salted, partitioned and sorted, in arrays of at most
    1,024 rows sharing a key. Each join then shuffles only its lookup and explodes only the matching
    arrays. The input should be materialized so that lost partitions can be recomputed.
    """

    def __init__(self, rows: DataFrame, key: str, hot: HotKeys):
        self._key = key
        self._hot = hot
        self._columns = hot.join_columns(key)
        self._partitions = _choose_num_partitions(rows.sparkSession, hot.total_rows)
        self._packs = (
            hot.salt(rows, key)
            .repartition(self._partitions, *self._columns)
            .sortWithinPartitions(*self._columns)
            .withColumn("_pack", floor(monotonically_increasing_id() / _ROWS_PER_PACK))
            .groupBy(*self._columns, "_pack")
            .agg(collect_list(struct(*rows.drop(key).columns)).alias("_rows"))
            .drop("_pack")
            .sortWithinPartitions(*self._columns)
        )

    def __enter__(self) -> Self:
        # The planner uses a cache's partitioning only after the cache is materialized.
        self._packs.persist().count()
        return self

    def __exit__(self, *error: object) -> None:
        self._packs.unpersist()

    def join(self, lookup: DataFrame) -> DataFrame:
        """Inner join the cached rows to a `lookup` with few rows per key."""
        partitioned_lookup = self._hot.replicate(lookup, self._key).repartition(
            self._partitions, *self._columns
        )
        joined = self._packs.join(partitioned_lookup.hint("merge"), self._columns)
        return joined.select(*lookup.columns, inline("_rows"))


def tiles(
    left: DataFrame,
    right: DataFrame,
    left_size: str,
    right_size: str,
    tile_rows: tuple[int, int],
) -> tuple[DataFrame, DataFrame]:
    """Replicate both sides into tiles so that each left/right pair with the same key shares exactly one tile.

    Both sides must have the columns `left_size` and `right_size`: the key's row count on each side, or an
    upper bound. Tiles are identified by the `TILE` columns and hold about `tile_rows` (left, right) rows.
    """
    row_blocks, col_blocks = (
        ceil(F.col(size) / limit)
        for size, limit in zip((left_size, right_size), tile_rows)
    )

    def assign_tiles(
        rows: DataFrame,
        axis: str,
        num_blocks: Column,
        other_axis: str,
        num_copies: Column,
    ) -> DataFrame:
        return rows.filter(num_copies > 0).select(
            "*",
            pmod(xxhash64(*rows.columns), num_blocks).alias(axis),
            explode(sequence(lit(0), num_copies - 1)).alias(other_axis),
        )

    row, col = TILE
    return assign_tiles(left, row, row_blocks, col, col_blocks), assign_tiles(
        right, col, col_blocks, row, row_blocks
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, left_size: str, right_size: str
) -> DataFrame:
    """Run a many-to-many inner join on `key`, splitting large groups into `tiles` that run in parallel."""
    tile_rows = TILE_ROWS.value(left.sparkSession)
    left_tiles, right_tiles = tiles(
        left, right, left_size, right_size, (tile_rows, tile_rows)
    )
    return left_tiles.join(
        right_tiles.drop(left_size, right_size).hint("merge"), [key, *TILE]
    ).drop(*TILE)


def tiled_pairs(rows: DataFrame, key: str, size_col: str, value: Column) -> DataFrame:
    """Return the `value` pair, as `a` <= `b`, for each unordered pair of rows with the same `key`.

    `size_col` is an upper bound on the key's row count. Large groups are split into blocks, and only
    the upper triangle of the resulting tile matrix is joined.
    """
    num_blocks = ceil(F.col(size_col) / TILE_ROWS.value(rows.sparkSession))
    block = F.col("_band")
    last = F.col("_last")
    grouped = rows.groupBy(
        key,
        (num_blocks - 1).alias("_last"),
        pmod(xxhash64(value), num_blocks).alias("_band"),
    )
    blocks = grouped.agg(sort_array(collect_list(value)).alias("_pack"))
    tail = F.slice("_pack", F.col("_place") + 2, F.size("_pack"))
    intra_block = blocks.select(
        "_pack", posexplode("_pack").alias("_place", "a")
    ).select("a", explode(tail).alias("b"))
    left = blocks.filter(block < last).select(
        key, block, explode(sequence(block + 1, last)), "_pack"
    )
    right = blocks.filter(block > 0).select(
        key, explode(sequence(lit(0), block - 1)), block, "_pack"
    )
    joined = left.toDF(key, *TILE, "_left").join(
        right.toDF(key, *TILE, "_right").hint("merge"), [key, *TILE]
    )
    cross_block = joined.select(explode("_left").alias("a"), "_right").select(
        "a", explode("_right").alias("b")
    )
    return intra_block.union(cross_block.select(least("a", "b"), greatest("a", "b")))


def _choose_num_partitions(spark: SparkSession, num_rows: int) -> int:
    num_cores = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _ROWS_PER_CORE)
    )
    return max(
        1,
        num_cores,
        min(shuffle_partitions(spark), math.ceil(num_rows / _ROWS_PER_PARTITION)),
    )
