"""Streaming job that tracks the closest stars across incoming files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyweave.operators.stars import (
    CLOSEST_COUNT,
    closest_with_known_distance,
    parse_stars,
)
from tallyweave.sources.dataset import STAR_SCHEMA
from tallyweave.streaming.base import StreamJob


class ClosestStarsStream(StreamJob):
    """Maintain the `k` closest stars as star files arrive.

    The overall top k can be computed from the stored result and the new batch, so earlier files are
    never reread. Lines without a parseable distance are quarantined.
    """

    def __init__(self, spark: SparkSession, folder: str, k: int = CLOSEST_COUNT):
        super().__init__(spark, folder)
        self._k = k
        self.result = self._table("closest_stars", f"place bigint, {STAR_SCHEMA}")
        self.quarantine = self._table("quarantine", "line string")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_stars(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates = (
            self.result.read()
            .select("name", "distance")
            .union(batch_df.select("name", "distance"))
        )
        self.result.replace(batch_id, closest_with_known_distance(candidates, self._k))
        self.quarantine.append(batch_id, batch_df.filter(col("distance").isNull()))
