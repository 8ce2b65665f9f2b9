"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Sizes and targets are word counts. Each document first gets floor(target / source_size) copies.
The rest of the target is filled by fixed-size sampling without replacement: documents are ranked
by random odds divided by their inclusion odds, and selected in that order until the target is reached.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log1p,
    nanvl,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyweave.functions.columns import total
from tallyweave.llm.columns import (
    WORD,
    select_with_row_struct,
    digest,
    row_key,
    text_or_empty,
)
from tallyweave.operators.ordering import add_row_numbers, add_running_totals
from tallyweave.operators.skew import lookup_join
from tallyweave.storage.scratch import Snapshot

MAX_COPIES = 3

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]

_RANDOM_BITS = 52


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns `weights` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered_sources = add_row_numbers(
            sources, [col("source").asc_nulls_last()], "place"
        )
        index = ((col("place") - 1) % len(weights)).cast("int")
        return numbered_sources.withColumn(
            "weight", lit([float(weight) for weight in weights])[index]
        ).drop("place")

    return assign_weights


def listed_weights(weights: DataFrame) -> Weighting:
    """Build a weighting from a `source`/`weight` lookup table. Duplicates are summed; missing sources count as weight 0."""
    lookup = weights.groupBy(col("source").alias("listed")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    return lambda sources: sources.join(
        lookup, col("source").eqNullSafe(col("listed")), "left"
    ).drop("listed")


def build_mix_plan(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document with `doc_id`, `size`, `source_size`, `target`, `taken` and `copies`.

    A budget of `share` times the total word count is allocated to sources by weight. Each `target` is capped at
    `max_copies` times `source_size`, and the excess is redistributed by weight. Null is treated as its own source.
    A source's total `taken` words are within half a document of its target, and the result is deterministic.

    The probability of an extra copy is proportional to `priority`, an expression over `docs`. The default,
    ln(1 + size), favours full texts over stubs. Documents with non-positive priority are sampled last,
    and documents with no words get zero copies.
    """
    plan = _build_plan(docs, weighting, share, max_copies, priority, seed)
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def mix_documents(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of `docs`, unchanged, according to its `copies` in `build_mix_plan`."""
    plan = _build_plan(docs, weighting, share, max_copies, priority, seed)
    copy_counts = plan.groupBy("identity").agg(
        count("*").alias("twins"), F.sum("copies").alias("copies")
    )
    selected = Snapshot(
        copy_counts.filter(col("copies") > 0), most_twins=F.max("twins")
    )
    rows = lookup_join(
        select_with_row_struct(docs, _row_digest()),
        selected.rows,
        "identity",
        "inner",
        selected.count,
        matches="twins",
    )
    if (selected.metrics["most_twins"] or 0) > 1:
        # Rows with the same id, source and text share a join key, so distribute their copies round-robin.
        duplicates = add_row_numbers(
            rows.filter(col("twins") > 1), ["identity"], "turn"
        )
        allocated = duplicates.withColumn(
            "copies", expr("(copies + turn % twins) div twins")
        ).drop("turn")
        rows = rows.filter(col("twins") == 1).unionByName(allocated)
    return rows.select(
        "row", explode(array_repeat(lit(0), col("copies").cast("int")))
    ).select("row.*")


def allocate_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add `target` to a materialized DataFrame of `source_size` and `weight`. Non-positive weights get a target of 0.

    Each iteration subtracts the capped sources' targets from `budget` and redistributes the remainder among the
    uncapped sources, until no additional source reaches its cap.
    """
    weight = greatest(nanvl("weight", lit(0.0)), lit(0.0))
    max_target = col("source_size").cast("double") * max_copies
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= max_target)
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            total(when(is_capped, max_target)),
            total(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, max_target)
            )
        words_per_weight = (budget - capped_words) / uncapped_weight
        prev_num_capped = num_capped


def _build_plan(
    docs: DataFrame,
    weighting: Weighting,
    share: float,
    max_copies: int,
    priority: Column | None,
    seed: int,
) -> DataFrame:
    if share < 0 or max_copies < 1:
        raise ValueError(
            "share must not be negative, and max_copies must be at least 1"
        )
    size = col("size")
    doc_sizes = docs.select(
        "doc_id",
        "source",
        _row_digest(),
        regexp_count(text_or_empty(), lit(WORD)).cast("long").alias("size"),
        lit(priority).cast("double").alias("priority"),
    )
    effective_priority = (
        log1p(size)
        if priority is None
        else greatest(nanvl("priority", lit(0.0)), lit(0.0))
    )
    doc_stats = Snapshot(
        doc_sizes.withColumn("priority", effective_priority), words=total(size)
    )

    source_stats = doc_stats.rows.groupBy("source").agg(
        F.sum(size).alias("source_size"),
        F.sum(size * col("priority")).alias("mass"),
        count("*").alias("docs"),
    )
    targets = allocate_source_targets(
        Snapshot(weighting(source_stats)).rows,
        share * doc_stats.metrics["words"],
        max_copies,
    )
    sources = Snapshot(
        add_running_totals(
            _with_source_key(targets), ["source_key"], source_end=col("source_size")
        )
    )
    joined_docs = lookup_join(
        _with_source_key(doc_stats.rows),
        sources.rows,
        "source_key",
        "inner",
        sources.count,
        matches="docs",
    )

    base_copies = zeroifnull(floor(try_divide("target", "source_size")))
    sample_size = col("target") - base_copies * col("source_size")
    inclusion_prob = least(
        zeroifnull(try_divide(sample_size * col("priority"), "mass")), lit(1.0)
    )
    uniform = (
        shiftrightunsigned(xxhash64("identity", lit(seed)), 64 - _RANDOM_BITS) + 0.5
    ) / 2**_RANDOM_BITS
    ranked_docs = joined_docs.withColumn(
        "odds_ratio",
        try_divide(uniform * (1 - inclusion_prob), (1 - uniform) * inclusion_prob),
    )
    sort_keys = ["source_key", col("odds_ratio").asc_nulls_last(), "identity"]
    source_running_total = col("words_so_far") - col("source_end") + col("source_size")
    is_sampled = source_running_total - size / 2 < sample_size
    copies = when(size > 0, base_copies + is_sampled.cast("long")).otherwise(0)
    return add_running_totals(ranked_docs, sort_keys, words_so_far=size).withColumn(
        "copies", copies
    )


def _row_digest() -> Column:
    """Return a digest of a row's id, text and source."""
    return digest(concat_ws(" ", *row_key(), col("source").cast("string"))).alias(
        "identity"
    )


def _with_source_key(df: DataFrame) -> DataFrame:
    """Replace `source` with `source_key`, a fixed-width, non-null digest used as the join key."""
    return df.withColumn("source_key", digest(concat_ws(" ", lit(""), "source"))).drop(
        "source"
    )
