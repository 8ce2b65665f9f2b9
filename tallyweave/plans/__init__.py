"""Predefined reports over the Parquet dataset. Each is a function of `(spark, data_dir)`.

Where a report can be expressed in plain SQL, the adjacent `NAME_SQL` constant holds the equivalent
DuckDB query, which the tests use to validate the report's output.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyweave.plans import citations, corpus, merges, network, stars

Report = Callable[[SparkSession, str], DataFrame]
