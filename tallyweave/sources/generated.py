"""Generator for synthetic star tables of any size."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    char,
    concat,
    lit,
    lpad,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Default row count and star name format: uppercase letters followed by digits.
DEFAULT_STAR_COUNT = 10_000_000
NAME_LETTERS = 10
NAME_DIGITS = 12

DEFAULT_SEED = 42

# About 200 MB of text per output file.
_ROWS_PER_PARTITION = 5_000_000


def generate_stars(
    spark: SparkSession,
    num_rows: int = DEFAULT_STAR_COUNT,
    seed: int = DEFAULT_SEED,
    partitions: int | None = None,
) -> DataFrame:
    """Generate `num_rows` stars with a uniformly random `name` and `distance` (0 to 2^63 - 1).

    Values are derived by hashing the seed and row number. Unlike `rand(seed)`, this is deterministic
    across clusters, partition layouts and task retries.
    """
    if num_rows < 0:
        raise ValueError(f"the number of stars cannot be negative: {num_rows}")
    partitions = partitions or max(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / _ROWS_PER_PARTITION)
    )

    def hash_row_id(salt: int) -> Column:
        return xxhash64(xxhash64(lit(seed).cast("long"), lit(salt)), "id")

    letters = [
        char(pmod(hash_row_id(position), lit(26)) + ord("A"))
        for position in range(NAME_LETTERS)
    ]
    digits = lpad(
        pmod(hash_row_id(NAME_LETTERS), lit(10**NAME_DIGITS)).cast("string"),
        NAME_DIGITS,
        "0",
    )
    distance = shiftrightunsigned(hash_row_id(NAME_LETTERS + 1), 1)
    return spark.range(0, num_rows, 1, partitions).select(
        concat(*letters, digits).alias("name"), distance.alias("distance")
    )
