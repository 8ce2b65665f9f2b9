"""Small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

# Column names that the operators use internally.
CLASHING_NAMES = "row row_id row_tag digest key count copies size score length identity node label _salt".split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark, rows, partitions: int = 3):
    """Build a DataFrame from `(doc_id, text[, source])` rows, adding columns that collide with internal names."""
    types = {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    table = pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )
    extra_columns = {name: lit("extra") for name in CLASHING_NAMES} | {
        "tags": create_map(lit("id"), "doc_id")
    }
    return (
        spark.createDataFrame(table).repartition(partitions).withColumns(extra_columns)
    )


def by_id(row) -> tuple:
    """Return a sort key that orders rows by their first field, nulls last."""
    return row[0] is None, row[0] or 0


_ESSAY = random_text(1, 300)
_NOTE = random_text(2, 120)
_BOOK = random_text(3, 200_000)

EDGE_CASE_ROWS = [
    (1, _ESSAY),
    (2, _ESSAY),
    (3, _ESSAY.upper()),
    (4, _ESSAY.replace(" ", " \t\r\n\x0b\x0c")),
    (5, apply_random_edits(_ESSAY, 1, 2)),
    (6, _ESSAY[:-1] + "x"),
    (7, _NOTE),
    (7, _NOTE),
    (7, random_text(4, 120)),
    (None, _NOTE),
    (None, random_text(5, 100)),
    (None, random_text(5, 100)),
    (0, random_text(6, 100)),
    (-8, None),
    (9, ""),
    (10, " "),
    (11, "\n\n"),
    (12, "two words"),
    (13, " Two  words"),
    (14, "two words"),
    (15, "Ünïcödé 漢字 🙂 <|endoftext|> <s> it's\x00"),
    (16, "ünïcödé 漢字 🙂 <|endoftext|> <s> it's\x00"),
    (17, "a" * 5000),
    (2**62, _BOOK + " " + _NOTE),
]
