"""Test helpers for comparing results and inspecting output files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tallyweave.sources.dataset import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples. The sort key is null-safe and skips floats, so rounding cannot affect order."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def collect_sorted(df: DataFrame) -> list[tuple]:
    return sort_rows(df.collect())


def assert_rows_equal(df: DataFrame, expected, tolerance: float = 1e-9) -> None:
    """Assert that `df` has the expected rows in any order, comparing floats with relative `tolerance`."""
    actual = collect_sorted(df)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect(config={"memory_limit": "6GB", "temp_directory": ""})
    for table in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that `df` has the same column names, types and rows as the result of `query` in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, types)
        ), f"{df.dtypes} != {expected.columns} {types}"
        assert_rows_equal(df, expected.fetchall())


def write_text(path: Path, lines, line_ending: str = "\n") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(path)


def read_output_lines(output_dir) -> list[str]:
    """Read the lines of all part files in `output_dir`, in file name order."""
    text = b"".join(
        part.read_bytes() for part in sorted(Path(output_dir).glob("part-*"))
    ).decode()
    return text.split("\n")[:-1]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-15)
    return a == b
