"""Writers for unquoted text output."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from tallyweave.functions.fields import CONTROL_A, TAB, encode_row, is_unencodable
from tallyweave.functions.text import BYTE_ORDER_MARK
from tallyweave.sources.text import MARKS_ARE_DATA
from tallyweave.storage import paths


def write_key_values(rows: DataFrame, path: str, key_col: str, value_col: str) -> None:
    """Write `key<TAB>value` lines to a new directory, preserving row order.

    Fails if `path` already exists or if a key or value contains a line break.
    """
    paths.require_not_exists(rows.sparkSession, path)
    line = col("line")
    line_break_error = raise_error(
        concat(lit("a line cannot hold the line break in "), line)
    )
    validated_line = when(
        line.contains("\n") | line.contains("\r"), line_break_error
    ).otherwise(line)
    encoded = rows.select(encode_row([col(key_col), col(value_col)], TAB).alias("line"))
    _write_lines(encoded.select(validated_line.alias("line")), path)


def encode_table_lines(rows: DataFrame, sep: str = CONTROL_A) -> DataFrame:
    """Encode each row as a delimited `line`. The job fails if a row cannot be encoded losslessly."""
    columns = [rows[name] for name in rows.columns]
    error_message = concat(
        lit("delimited text cannot hold the row "), to_json(struct(*columns))
    )
    line = when(is_unencodable(columns, sep), raise_error(error_message)).otherwise(
        encode_row(columns, sep)
    )
    return rows.select(line.alias("line"))


def write_delimited(
    rows: DataFrame, path: str, sep: str = CONTROL_A, replace: bool = False
) -> None:
    """Write delimited text files that round-trip losslessly through `read_delimited`.

    Fails if `path` already exists, unless `replace` is set.
    """
    with paths.new_output(rows.sparkSession, path, replace) as output_dir:
        _write_lines(encode_table_lines(rows, sep), output_dir)


def _write_lines(lines: DataFrame, output_dir: str) -> None:
    """Write lines verbatim. If any starts with U+FEFF, add a marker file so readers do not treat it as a BOM."""
    observation = Observation()
    lines.observe(
        observation, count_if(col("line").startswith(BYTE_ORDER_MARK)).alias("marks")
    ).write.text(output_dir)
    if observation.get["marks"]:
        paths.write_small_file(
            lines.sparkSession, paths.join(output_dir, MARKS_ARE_DATA)
        )
