"""Streaming word counts.

Counts are additive, so each batch stores only its increments. There is no watermark, so late lines are never dropped.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tallyweave.functions.patterns import validate_patterns
from tallyweave.operators.ordering import top_k_per_group
from tallyweave.operators.words import clean_word_count
from tallyweave.storage.batch_table import summed_by, upserted_by
from tallyweave.streaming.base import StreamJob


class WordCountStream(StreamJob):
    """Maintain the `frequency` of every `word` as text files arrive."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        case_sensitive: bool = False,
        patterns: Iterable[str] = (),
    ):
        super().__init__(spark, folder)
        self._case_sensitive = case_sensitive
        self._patterns = validate_patterns(patterns)
        self.result = self._table(
            "counts", "word string, frequency bigint", summed_by("word")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        counts = clean_word_count(
            batch_df, case_sensitive=self._case_sensitive, patterns=self._patterns
        )
        self.result.append(batch_id, counts)


class DailyTopWordsStream(StreamJob):
    """Maintain the most frequent cleaned words per day, including late-arriving lines.

    Lines are grouped by the date of `written_at`. All daily counts are retained, since late data can
    move any word into the top k. Only the dates present in a batch are re-ranked.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patterns: Iterable[str] = (),
        k: int = 10,
    ):
        super().__init__(spark, folder)
        self._patterns = validate_patterns(patterns)
        self._k = k
        self.counts = self._table(
            "counts",
            "written_on date, word string, frequency bigint",
            summed_by("written_on", "word"),
            cluster_by="written_on",
        )
        self.result = self._table(
            "top_words",
            "written_on date, place bigint, word string, frequency bigint",
            upserted_by("written_on"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(col("written_at").cast("date").alias("written_on"), "line")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.append(
            batch_id,
            clean_word_count(batch_df, patterns=self._patterns, by=["written_on"]),
        )
        # Collects only one value per date. Literals allow predicate pushdown to skip other dates' row groups.
        affected_dates = [
            day for (day,) in batch_df.select("written_on").distinct().collect()
        ]
        daily_counts = self.counts.read().filter(col("written_on").isin(affected_dates))
        self.result.append(
            batch_id,
            top_k_per_group(
                daily_counts, "written_on", [desc("frequency"), "word"], self._k
            ),
        )
