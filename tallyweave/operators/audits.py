"""Data quality checks for validating raw lines and loaded tables before downstream use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    nullif,
    octet_length,
    when,
)
from pyspark.sql.types import IntegralType, StructField

from tallyweave.functions.columns import explode_rows, total
from tallyweave.functions.fields import COMMA, NULL_TEXT, field, has_fields
from tallyweave.sources.generated import NAME_DIGITS, NAME_LETTERS
from tallyweave.sources.text import EDGE_FORMAT

COLUMN_TOTALS_SCHEMA = (
    "column_no int, column_name string, column_type string, num_rows bigint, num_nulls bigint, "
    "control_total decimal(38,0)"
)

_TWO_NUMERIC_IDS = r"\A[0-9]+,[0-9]+(,|\z)"
_STANDARD_STAR_NAME = rf"\A[A-Z]{{{NAME_LETTERS}}}[0-9]{{{NAME_DIGITS}}}\z"


def citation_line_counters(lines: DataFrame) -> DataFrame:
    """Compute one row of metrics, in a single scan, to reconcile raw citation lines with their counts and histogram."""
    line = col("line")
    cited = when(EDGE_FORMAT.is_valid(line), field(line, COMMA, 1))
    line_counts = lines.groupBy(cited.alias("cited")).agg(count("*").alias("lines"))
    citations = when(col("cited").isNotNull(), col("lines"))
    return line_counts.agg(
        total("lines").alias("input_lines"),
        (total("lines") - total(citations)).alias("malformed_lines"),
        total(citations).alias("total_citations"),
        count("cited").alias("cited_patents"),
        count_distinct(citations).alias("buckets"),
    )


def audit_citation_files(lines: DataFrame) -> DataFrame:
    """Count, per `file_name`, the malformed lines that strict jobs reject and the lines that load with anomalies."""
    line = col("line")
    is_valid = EDGE_FORMAT.is_valid(line)
    return lines.groupBy("file_name").agg(
        count("*").alias("num_lines"),
        count_if(~is_valid).alias("malformed_lines"),
        count_if(has_fields(line, COMMA, 3)).alias("extra_field_lines"),
        count_if(is_valid & ~line.rlike(_TWO_NUMERIC_IDS)).alias("odd_id_lines"),
        count_if(nullif(field(line, COMMA, 1), lit(NULL_TEXT)).isNull()).alias(
            "null_cited_lines"
        ),
    )


def find_suspect_citations(edges: DataFrame) -> DataFrame:
    """Return the distinct non-null id pairs that are duplicates, self-citations or mutual citations.

    Both directions of a pair are counted in the same group, which takes one shuffle and avoids a self-join.
    """
    citing, cited = col("citing"), col("cited")
    low = col("low")
    high = col("high")
    upward = col("upward")
    downward = col("downward")
    pair_counts = (
        edges.filter(citing.isNotNull() & cited.isNotNull())
        .groupBy(
            least(citing, cited).alias("low"), greatest(citing, cited).alias("high")
        )
        .agg(
            count_if(citing <= cited).alias("upward"),
            count_if(citing > cited).alias("downward"),
        )
    )
    directed_edges = pair_counts.select(
        explode_rows(
            {"citing": low, "cited": high, "num_rows": upward},
            {"citing": high, "cited": low, "num_rows": downward},
        ),
        (low == high).alias("is_self"),
        ((upward > 0) & (downward > 0)).alias("is_mutual"),
    )
    num_rows = col("num_rows")
    return directed_edges.filter(
        (num_rows > 1) | ((num_rows == 1) & (col("is_self") | col("is_mutual")))
    )


def profile_star_files(stars: DataFrame) -> DataFrame:
    """Report unparseable distances, non-standard names and exact control totals per `file_name`."""
    is_standard_name = coalesce(col("name").rlike(_STANDARD_STAR_NAME), lit(False))
    return stars.groupBy("file_name").agg(
        count("*").alias("num_lines"),
        count_if(col("distance").isNull()).alias("null_distances"),
        count_if(~is_standard_name).alias("odd_names"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
        F.sum(col("distance").cast("decimal(38,0)")).alias("total_distance"),
    )


def find_duplicate_names(stars: DataFrame) -> DataFrame:
    """Return duplicate non-null star names, with the distinct count and range of their distances."""
    name_stats = (
        stars.filter(col("name").isNotNull())
        .groupBy("name")
        .agg(
            count("*").alias("num_rows"),
            count_distinct("distance").alias("num_distances"),
            F.min("distance").alias("min_distance"),
            F.max("distance").alias("max_distance"),
        )
    )
    return name_stats.filter(col("num_rows") > 1)


def column_totals(df: DataFrame) -> DataFrame:
    """Compute one `COLUMN_TOTALS_SCHEMA` row per column of `df` in a single scan.

    The control total is the exact sum for integral columns. For other types, it is the total UTF-8 byte
    length of the values cast to string. It is 0 for columns with no non-null values.
    """

    def build_column_stats(
        column_no: int, schema_field: StructField
    ) -> dict[str, Column]:
        value = df[column_no - 1]
        control_value = (
            value
            if isinstance(schema_field.dataType, IntegralType)
            else octet_length(value.cast("string"))
        )
        return {
            "column_no": lit(column_no),
            "column_name": lit(schema_field.name),
            "column_type": lit(schema_field.dataType.simpleString()),
            "num_rows": count("*"),
            "num_nulls": count_if(value.isNull()),
            "control_total": total(control_value.cast("decimal(38,0)")),
        }

    return df.select(
        explode_rows(
            *(
                build_column_stats(*indexed_field)
                for indexed_field in enumerate(df.schema, 1)
            )
        )
    )
