"""Preprocess raw documents into packed training sequences.

    python corpus_pipeline.py DATA_DIR OUTPUT

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the dataset directory. Stage outputs
are checkpointed as Parquet on shared storage, so losing an executor never recomputes an earlier stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyweave.llm import exact_dedup, mixing, near_dedup, reports
from tallyweave.session import build_session
from tallyweave.sources.dataset import ensure_min_parallelism
from tallyweave.storage import paths, scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.7 or higher by a toxicity model trained on the dataset's labels.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return reports.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping one row with the smallest id. Null is treated as empty."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate cluster (80% overlap of five-word shingles).

    Documents with no words never match, so they are all kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times so that each source's share of words matches its weight.

    Null is treated as a separate source. Documents with no words add nothing to the mix and are dropped.
    """
    return mixing.mix_documents(docs, mixing.cyclic_weights(reports.SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 1,024-token sequences. Null text yields only the end token."""
    return reports.build_packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all `STAGES` on the dataset's `documents` table and return the final output."""
    docs = reports.load(spark, sf_dir, "documents")
    snapshot = None
    for _, stage in STAGES:
        result = stage(
            spark, ensure_min_parallelism(snapshot.rows) if snapshot else docs, sf_dir
        )
        snapshot = snapshot.advance(result) if snapshot else scratch.Snapshot(result)
    return snapshot.rows


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the pieces, with their tokens and places"
    )
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    paths.require_not_exists(spark, args.output)
    with scratch.scope(spark):
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
