"""Text file readers for raw lines, strict record formats, permissive delimited tables and pattern files."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tallyweave.functions.columns import assert_condition
from tallyweave.functions.fields import (
    COMMA,
    CONTROL_A,
    TAB,
    decode_row,
    field,
    has_fields,
    strict_bigint,
)
from tallyweave.functions.patterns import validate_patterns
from tallyweave.functions.text import BYTE_ORDER_MARK, LINE_BREAK
from tallyweave.storage import paths

# Patterns are embedded in the query plan, so cap the size to avoid loading a data file passed by mistake.
MAX_PATTERN_FILE_BYTES = 16 * 1024 * 1024

# Marker file that this library's writers add to output whose lines start with U+FEFF.
MARKS_ARE_DATA = "_MARKS_ARE_DATA"


@dataclass(frozen=True)
class LineFormat:
    """A strict record format that defines how to validate the `line` column and extract its fields."""

    name: str
    is_valid: Callable[[Column], Column]
    fields: Callable[[Column], list[Column]]

    def parse(self, lines: DataFrame, skip_malformed: bool = False) -> DataFrame:
        """Replace `line` with its parsed fields. A malformed line fails the job unless `skip_malformed` is set."""
        line = col("line")
        condition = self.is_valid(line)
        if not skip_malformed:
            condition = assert_condition(
                condition, concat(lit(f"malformed {self.name} line: "), line)
            )
        return lines.filter(condition).select(
            *lines.drop("line").columns, *self.fields(line)
        )

    def malformed(self, lines: DataFrame) -> DataFrame:
        """Return the rows of `lines` that `parse` rejects, unchanged."""
        return lines.filter(~coalesce(self.is_valid(col("line")), lit(False)))


EDGE_FORMAT = LineFormat(
    "citation",
    is_valid=lambda line: has_fields(line, COMMA, 2),
    fields=lambda line: [
        field(line, COMMA, 0).alias("citing"),
        field(line, COMMA, 1).alias("cited"),
    ],
)

# Citations whose counts can be stored as `cited<TAB>count` and read back as COUNT_FORMAT.
STORABLE_EDGE_FORMAT = LineFormat(
    "citation",
    is_valid=lambda line: EDGE_FORMAT.is_valid(line)
    & ~field(line, COMMA, 1).contains(TAB),
    fields=EDGE_FORMAT.fields,
)

COUNT_FORMAT = LineFormat(
    "count",
    is_valid=lambda line: strict_bigint(field(line, TAB, 1)).isNotNull(),
    fields=lambda line: [
        field(line, TAB, 0).alias("cited"),
        strict_bigint(field(line, TAB, 1)).alias("num_citations"),
    ],
)


def read_lines(
    spark: SparkSession, path: str | list[str], with_file: bool = False
) -> DataFrame:
    """Read files, directories or globs into a `line` column. `with_file` adds the source URI as `file`.

    Lines end at LF, CR or CRLF, and blank lines are kept. Compressed files are decompressed. Files
    whose names start with an underscore or a dot are skipped. A leading byte order mark is stripped
    from each file, unless this library wrote it as part of a line.
    """
    raw_df = spark.read.text(path)
    if isinstance(path, str) and paths.exists(spark, paths.join(path, MARKS_ARE_DATA)):
        lines = _restore_bom(raw_df)
    else:
        lines = raw_df.select(
            col("value").alias("line"), col("_metadata.file_path").alias("file")
        )
    return lines if with_file else lines.drop("file")


def read_edges(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read `citing,cited` lines verbatim, ignoring extra fields. A line missing either field fails the job."""
    return EDGE_FORMAT.parse(read_lines(spark, path))


def read_counts(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read `cited<TAB>num_citations` lines. A count that is not a plain integer fails the job."""
    return COUNT_FORMAT.parse(read_lines(spark, path))


def read_key_counts(spark: SparkSession, path: str, key: str, count: str) -> DataFrame:
    """Read a job's own `key<TAB>count` output. Lines are split on the last tab, so keys may contain tabs."""
    line = col("line")
    count_str = substring_index(line, TAB, -1)
    return read_lines(spark, path).select(
        left(line, length(line) - length(count_str) - 1).alias(key),
        count_str.cast("bigint").alias(count),
    )


def read_patterns(spark: SparkSession, path: str) -> list[str]:
    """Load and deduplicate skip patterns, one Java regular expression per line. Whitespace is preserved."""
    lines = re.split(
        LINE_BREAK, paths.read_small_file(spark, path, MAX_PATTERN_FILE_BYTES)
    )
    return validate_patterns(line for line in lines if line)


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    schema: str | StructType,
    sep: str = CONTROL_A,
) -> DataFrame:
    """Read delimited text as typed rows, one per line. Missing or unparseable fields are null."""
    return read_lines(spark, path).select(*decode_row(col("line"), schema, sep))


def external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: str | StructType,
    sep: str = CONTROL_A,
) -> DataFrame:
    """Register the delimited files currently at `location` as the temporary view `name`, using `schema`.

    The files are read in place. Register the view again to pick up new files.
    """
    read_delimited(spark, location, schema, sep).createOrReplaceTempView(name)
    return spark.table(name)


def _restore_bom(text: DataFrame) -> DataFrame:
    """Restore the leading U+FEFF that Spark strips, detected when a file's size exceeds the bytes read."""
    metadata_cols = [
        f"_metadata.{name}" for name in ("file_path", "file_size", "file_block_start")
    ]
    indexed_df = text.select(
        "value", *metadata_cols, monotonically_increasing_id().alias("place")
    )
    file_stats = indexed_df.groupBy("file_path", "file_size").agg(
        F.sum(octet_length("value") + 1).alias("bytes_read"),
        F.min(when(col("file_block_start") == 0, col("place"))).alias("place"),
    )
    # Safe to broadcast: at most one ID per file, and Spark already holds the file listing in memory.
    bom_row_ids = broadcast(
        file_stats.filter(col("bytes_read") < col("file_size")).select("place")
    )
    joined_df = indexed_df.join(
        bom_row_ids.withColumn("mark", lit(BYTE_ORDER_MARK)), "place", "left"
    )
    return joined_df.select(
        concat_ws("", "mark", "value").alias("line"), col("file_path").alias("file")
    )
