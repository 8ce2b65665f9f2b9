"""Unsupervised topic modeling of a corpus."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    sqrt,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from tallyweave.functions.columns import total
from tallyweave.functions.vectors import dot, weighted_sum
from tallyweave.learning.bags import BagOfWords
from tallyweave.operators.ordering import top_k_per_group
from tallyweave.operators.skew import RepeatedJoin
from tallyweave.storage.scratch import Snapshot

# Scale of a file's initial weight in every topic except its randomly assigned one.
_INITIAL_WEIGHT = 0.1


@dataclass(frozen=True)
class Topics:
    """A fitted topic model, with topics numbered from 0.

    `words` holds each topic's top words: `topic`, `place` (the rank), `word` and its normalized `weight`.
    `mixes` holds each file's `weight` per `topic`. The weights sum to 1 and are uniform for a file without words.
    """

    words: DataFrame
    mixes: DataFrame


def discover_topics(
    file_counts: DataFrame,
    all_files: DataFrame | None = None,
    num_topics: int = 8,
    words_per_topic: int = 15,
    min_gain: float = 0.001,
    seed: int = 0,
) -> Topics:
    """Extract topics from word counts per `file_name` using non-negative matrix factorization.

    The file-word TF-IDF matrix is factorized into file-topic and word-topic matrices by alternating
    least squares (Berry et al., 2007). All three remain distributed DataFrames, so the full vocabulary
    is used. Only the topic-by-topic Gram matrix is inverted on the driver.

    Iteration stops once the relative improvement in explained variance is at most `min_gain`.
    `all_files` lists each `file_name` once, so that files without words also get a topic distribution.
    """
    bag_of_words = BagOfWords(file_counts)
    tf_idf = Snapshot(_normalized_tf_idf(bag_of_words)).rows
    metrics = _factor_metrics(num_topics)
    file_factor = Snapshot(
        _random_factor(bag_of_words.files, num_topics, seed), **metrics
    )
    with (
        RepeatedJoin(tf_idf, "file_name", bag_of_words.long_files) as by_file,
        RepeatedJoin(tf_idf, "word", bag_of_words.common_words) as by_word,
    ):
        word_factor, explained = (
            Snapshot(_solve_loadings(by_file, file_factor, "word"), **metrics),
            -np.inf,
        )
        while True:
            file_factor = file_factor.advance(
                _solve_loadings(by_word, word_factor, "file_name")
            )
            prev_explained, explained = explained, _explained_sum_of_squares(
                file_factor, word_factor
            )
            if explained - prev_explained <= min_gain * abs(explained):
                break
            word_factor = word_factor.advance(
                _solve_loadings(by_file, file_factor, "word")
            )

    # Normalize each topic's word loadings by their sum, and scale its file loadings by that sum to compensate.
    topic_sums = lit(word_factor.metrics["sums"])
    word_weights = word_factor.rows.select(
        "word", posexplode(zip_with("loadings", topic_sums, try_divide))
    )
    file_loadings = (
        file_factor.rows
        if all_files is None
        else all_files.join(file_factor.rows, "file_name", "left")
    )
    file_loadings = file_loadings.withColumn(
        "loadings", coalesce("loadings", lit([0.0] * num_topics))
    )
    scaled = file_loadings.withColumn(
        "amounts", zip_with("loadings", topic_sums, lambda x, scale: x * scale)
    )
    file_total = dot(col("loadings"), topic_sums)
    distribution = transform(
        "amounts", lambda x: coalesce(try_divide(x, file_total), lit(1 / num_topics))
    )
    positive_weights = word_weights.toDF("word", "topic", "weight").filter(
        col("weight") > 0
    )
    return Topics(
        words=top_k_per_group(
            positive_weights, "topic", [desc("weight"), "word"], words_per_topic
        ),
        mixes=scaled.select(
            "file_name", posexplode(distribution).alias("topic", "weight")
        ),
    )


def _normalized_tf_idf(bag_of_words: BagOfWords) -> DataFrame:
    """Return the TF-IDF `value` per file and word, L2-normalized per file so no single file dominates a topic."""
    idf = bag_of_words.counts.groupBy("word").agg(
        log((bag_of_words.num_files + 1) / count("*")).alias("rarity")
    )
    tf_idf = bag_of_words.common_words.join(bag_of_words.counts, idf, "word").select(
        "file_name", "word", (col("frequency") * col("rarity")).alias("value")
    )
    norms = tf_idf.groupBy("file_name").agg(
        sqrt(F.sum(F.pow("value", 2))).alias("norm")
    )
    with_norms = bag_of_words.long_files.join(tf_idf, norms, "file_name")
    return with_norms.select(
        "file_name", "word", (col("value") / col("norm")).alias("value")
    )


def _random_factor(files: DataFrame, num_topics: int, seed: int) -> DataFrame:
    assigned_topic = pmod(xxhash64(lit(seed), "file_name"), lit(num_topics))
    loadings = [
        (assigned_topic == i).cast("double")
        + _INITIAL_WEIGHT * (0.5 + F.hash(lit(seed + i), "file_name") / 2.0**32)
        for i in range(num_topics)
    ]
    return files.select(
        "file_name", array(*loadings).alias("loadings"), lit(0.0).alias("overlap")
    )


def _solve_loadings(tf_idf: RepeatedJoin, fixed: Snapshot, key: str) -> DataFrame:
    """Solve for the least-squares `loadings` of each `key` given the `fixed` factor, clipped at zero."""
    gram_inv = np.linalg.pinv(np.array(fixed.metrics["gram"]), rcond=1e-10)
    sums = (
        tf_idf.join(fixed.rows)
        .groupBy(key)
        .agg(weighted_sum("loadings", "value", len(gram_inv)).alias("sums"))
    )
    loadings = transform(
        lit(gram_inv.tolist()), lambda row: greatest(lit(0.0), dot(row, col("sums")))
    )
    overlap = dot(col("loadings"), col("sums")).alias("overlap")
    return sums.withColumn("loadings", loadings).select(key, "loadings", overlap)


def _explained_sum_of_squares(fitted: Snapshot, fixed: Snapshot) -> float:
    """Return how much of the matrix's sum of squares is explained by the product of the two factors."""
    return 2 * fitted.metrics["overlap"] - np.vdot(
        fitted.metrics["gram"], fixed.metrics["gram"]
    )


def _factor_metrics(num_topics: int) -> dict[str, Column]:
    """Build a factor's aggregates: column `sums`, `gram` matrix and `overlap` (reconstruction dotted with the data)."""
    gram = [
        weighted_sum("loadings", f"loadings[{topic}]", num_topics)
        for topic in range(num_topics)
    ]
    return {
        "sums": weighted_sum("loadings", "1", num_topics),
        "gram": array(*gram),
        "overlap": total("overlap"),
    }
