"""Clean and validate raw citation exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, trim, when

from tallyweave.functions.fields import COMMA, NULL_TEXT, field

# Characters to trim from exported ids: spaces, tabs and double quotes.
PADDING = ' \t"'

MISSING_ID, HEADER = "missing_id", "header"


def repair_citation_lines(lines: DataFrame) -> DataFrame:
    """Return each `line` with its trimmed `citing` and `cited` ids and a rejection `reason`, if any.

    The reason is `missing_id` if an id is absent, empty or the null marker, and `header` if the ids match
    the column names, ignoring ASCII case. Extra fields are ignored; case and leading zeros are preserved.
    """
    citing, cited = (
        trim(field(col("line"), COMMA, index), lit(PADDING)) for index in (0, 1)
    )
    parsed = lines.select("line", citing.alias("citing"), cited.alias("cited"))
    has_missing_id = _is_missing(col("citing")) | _is_missing(col("cited"))
    is_header = col("citing").rlike(r"(?i)\Aciting\z") & col("cited").rlike(
        r"(?i)\Acited\z"
    )
    return parsed.withColumn(
        "reason", when(has_missing_id, MISSING_ID).when(is_header, HEADER)
    )


def accepted_pairs(repaired: DataFrame) -> DataFrame:
    """Return the distinct (`citing`, `cited`) pairs from accepted lines, with their line count as `num_lines`."""
    return (
        repaired.filter(col("reason").isNull())
        .groupBy("citing", "cited")
        .agg(count("*").alias("num_lines"))
    )


def _is_missing(patent_id: Column) -> Column:
    return patent_id.isNull() | patent_id.isin("", NULL_TEXT)
