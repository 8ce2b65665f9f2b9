"""Column expressions over documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)

# Words are delimited by ASCII whitespace: space and the control characters from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# Composite key of two non-null integers that distinguishes documents with different IDs or text.
ROW_KEY = ["row_id", "row_tag"]

# Processing cost of a row that carries text, relative to a narrow row.
HEAVY_ROW = 200


def text_or_empty(name: str = "text") -> Column:
    """Return the text column `name` with nulls replaced by the empty string."""
    return coalesce(name, lit(""))


def digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of `content`."""
    return unhex(sha2(content, 256))


def row_id() -> Column:
    """Cast `doc_id` to a non-null long for use as a join key and in numpy arrays. Null becomes 0."""
    return coalesce(col("doc_id").cast("long"), lit(0)).alias("row_id")


def row_key() -> list[Column]:
    """Return the `ROW_KEY` columns. They depend only on content, so they are stable across scans and task retries."""
    return [row_id(), xxhash64("doc_id", text_or_empty()).alias("row_tag")]


def id_order(*tiebreakers: Column | str) -> Column:
    """Return a sort key that orders by `doc_id` with nulls last, then by `tiebreakers`."""
    return struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", *tiebreakers)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. A null ID is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def select_with_row_struct(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `columns` alongside a `row` struct of all original columns, which avoids name collisions."""
    return docs.select(struct("*").alias("row"), *columns)
