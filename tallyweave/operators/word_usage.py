"""Inverted indexes, TF-IDF keywords and word co-occurrence statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    concat,
    count,
    greatest,
    inline,
    lit,
    log,
    size,
)

from tallyweave.functions.columns import explode_rows, total
from tallyweave.functions.text import split_into_words
from tallyweave.operators.lists import paginate_lists, collect_sorted_lists
from tallyweave.operators.ordering import top_k_per_group
from tallyweave.operators.skew import HotKeys
from tallyweave.storage.scratch import Snapshot

# Scores are compared at this precision so that floating-point error does not break ties.
_SCORE_DECIMALS = 9


def file_index(file_counts: DataFrame) -> DataFrame:
    """Build an inverted index from per-file word counts, with each word's total frequency and sorted `file_names`."""
    counts = Snapshot(file_counts)
    hot_keys = HotKeys.detect(counts.rows, "word", counts.count)
    index = collect_sorted_lists(
        counts.rows, "word", "file_name", "file_names", sums=["frequency"], hot=hot_keys
    )
    return index.select(
        "word",
        "frequency",
        size("file_names").cast("long").alias("num_files"),
        "file_names",
    )


def file_index_pages(file_counts: DataFrame, page_size: int) -> DataFrame:
    """Build a paginated inverted index, with at most `page_size` sorted `file_names` per `word` and `page`."""
    counts = Snapshot(file_counts.select("word", "file_name"))
    hot_keys = HotKeys.detect(counts.rows, "word", counts.count)
    return paginate_lists(
        counts.rows, "word", "file_name", "file_names", page_size, hot_keys
    )


def keywords(file_counts: DataFrame, num_files: int, k: int = 5) -> DataFrame:
    """Return each file's top `k` words by TF-IDF, breaking ties by word.

    The score is `frequency * ln(num_files / document frequency)`.
    """
    counts = Snapshot(file_counts)
    idf = counts.rows.groupBy("word").agg(
        log(lit(num_files) / count("*")).alias("rarity")
    )
    with_idf = HotKeys.detect(counts.rows, "word", counts.count).join(
        counts.rows, idf, "word"
    )
    scored = with_idf.select(
        "file_name",
        "word",
        "frequency",
        (col("frequency") * col("rarity")).alias("score"),
    )
    return top_k_per_group(
        scored, "file_name", [F.round("score", _SCORE_DECIMALS).desc(), "word"], k
    )


def word_pairs(lines: DataFrame, max_gap: int = 1) -> DataFrame:
    """Pair each `first_word` with every `second_word` up to `max_gap` positions after it in the same line."""
    words = col("words")
    pairs_by_gap = []
    for gap in range(1, max_gap + 1):
        num_pairs = greatest(size(words) - gap, lit(0))
        first = F.slice(words, 1, num_pairs)
        second = F.slice(words, gap + 1, num_pairs)
        pairs_by_gap.append(
            arrays_zip(first.alias("first_word"), second.alias("second_word"))
        )
    return lines.select(split_into_words(col("line")).alias("words")).select(
        inline(concat(*pairs_by_gap))
    )


def pair_lift(lines: DataFrame) -> DataFrame:
    """Compute each bigram's `frequency` and `lift`, the ratio of observed to expected frequency under independence."""
    bigram_counts = (
        word_pairs(lines)
        .groupBy("first_word", "second_word")
        .agg(count("*").alias("frequency"))
    )
    bigrams = Snapshot(bigram_counts, occurrences=total("frequency"))
    frequency = col("frequency")
    zero = lit(0).cast("long")
    position_counts = explode_rows(
        {"word": col("first_word"), "as_first": frequency, "as_second": zero},
        {"word": col("second_word"), "as_first": zero, "as_second": frequency},
    )
    marginals = Snapshot(
        bigrams.rows.select(position_counts)
        .groupBy("word")
        .agg(
            F.sum("as_first").alias("as_first"),
            F.sum("as_second").alias("as_second"),
            count("*").alias("pairs"),
        )
    ).rows
    hot_keys = HotKeys.from_counts(marginals, "word", col("pairs"), 2 * bigrams.count)
    joined = bigrams.rows
    for word_col, marginal_col in (
        ("first_word", "as_first"),
        ("second_word", "as_second"),
    ):
        joined = hot_keys.join(
            joined,
            marginals.select(col("word").alias(word_col), marginal_col),
            word_col,
        )
    marginal_product = col("as_first").cast("double") * col("as_second")
    lift = frequency.cast("double") * bigrams.metrics["occurrences"] / marginal_product
    return joined.select("first_word", "second_word", "frequency", lift.alias("lift"))
