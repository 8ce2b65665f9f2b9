"""Bag-of-words representation of files, used as input to the topic models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyweave.operators.skew import HotKeys
from tallyweave.storage.scratch import Snapshot


class BagOfWords:
    """Materialized word counts per `file_name`, with very long files and very common words tracked as hot keys.

    `files` holds each file's `length` in words.
    """

    def __init__(self, word_counts: DataFrame):
        snapshot = Snapshot(word_counts)
        file_stats = Snapshot(
            snapshot.rows.groupBy("file_name").agg(
                F.sum("frequency").alias("length"), count("*").alias("words")
            )
        )
        self.counts = snapshot.rows
        self.files = file_stats.rows.select("file_name", "length")
        self.num_files = file_stats.count
        self.long_files = HotKeys.from_counts(
            file_stats.rows, "file_name", col("words"), snapshot.count
        )
        self.common_words = HotKeys.detect(snapshot.rows, "word", snapshot.count)
