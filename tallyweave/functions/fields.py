"""Parse and serialize delimited text lines.

The formats have no header, quoting, escaping or trimming. Strict formats treat an invalid line as malformed;
the lenient table format parses an invalid field as null.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    nullif,
    rtrim,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

# Separators for citation files, key/value output and table files, followed by the null marker.
COMMA = ","
TAB = "\t"
CONTROL_A = "\x01"
NULL_TEXT = "\\N"

# Integer patterns for the strict and lenient formats. The lenient format truncates any fractional part.
STRICT_INTEGER = r"\A[+-]?[0-9]+\z"
LENIENT_INTEGER = r"\A[+-]?[0-9]+(\.[0-9]*)?\z"


def as_schema(schema: str | StructType) -> StructType:
    """Return `schema` as a `StructType`, parsing DDL strings such as `name string, distance bigint`."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def field(line: Column, separator: str, index: int) -> Column:
    """Extract the field at zero-based `index` from `line`, or null if the line has too few fields.

    The byte search stops at the requested field, so the rest of a long line is not scanned.
    """
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    prefix = substring_index(line, separator, index + 1)
    if index == 0:
        return prefix
    is_present = substring_index(line, separator, index) != line
    return when(is_present, substring_index(prefix, separator, -1))


def has_fields(line: Column, separator: str, min_fields: int) -> Column:
    """Check whether `line` has at least `min_fields` fields, ignoring trailing empty fields."""
    return field(rtrim(line, lit(separator)), separator, min_fields - 1).isNotNull()


def strict_bigint(text: Column) -> Column:
    """Parse an optional sign and ASCII digits as a bigint. Return null for any other input or on overflow."""
    return when(text.rlike(STRICT_INTEGER), text.try_cast("bigint"))


def decode_row(
    line: Column, schema: str | StructType, separator: str = CONTROL_A
) -> list[Column]:
    """Parse a delimited line into typed columns by position. Missing or invalid fields become null."""
    return [
        _decode(field(line, separator, index), column.dataType).alias(column.name)
        for index, column in enumerate(as_schema(schema))
    ]


def encode_row(columns: list[Column], separator: str = CONTROL_A) -> Column:
    """Serialize `columns` as a delimited line. Round-trips through `decode_row` unless `is_unencodable` is true."""
    return concat_ws(
        separator,
        *(coalesce(column.cast("string"), lit(NULL_TEXT)) for column in columns),
    )


def is_unencodable(columns: list[Column], separator: str = CONTROL_A) -> Column:
    """Check whether any value contains the separator or a line break, or equals the null marker."""
    string_cols = [column.cast("string") for column in columns]
    violations = [
        text.contains(delimiter)
        for text in string_cols
        for delimiter in (separator, "\n", "\r")
    ]
    violations += [text == NULL_TEXT for text in string_cols]
    return coalesce(reduce(or_, violations), lit(False))


def _decode(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return when(
            text.rlike(LENIENT_INTEGER),
            substring_index(text, ".", 1).try_cast(data_type),
        )
    value = nullif(text, lit(NULL_TEXT))
    return value if isinstance(data_type, StringType) else value.try_cast(data_type)
