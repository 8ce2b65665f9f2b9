"""Readers for SequenceFile tables."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tallyweave.functions.fields import decode_row
from tallyweave.storage import paths

SCHEMA_FILE = "_schema.json"
_MAX_SCHEMA_BYTES = 1 << 20


def list_sequence_tables(spark: SparkSession, warehouse_dir: str) -> list[str]:
    """Return the sorted table names in `warehouse_dir`, excluding backups and incomplete writes."""
    if not paths.exists(spark, warehouse_dir):
        raise FileNotFoundError(f"no such folder: {warehouse_dir}")
    visible_names = (
        name
        for name in paths.children(spark, warehouse_dir)
        if not name.startswith(("_", "."))
    )
    return [
        name
        for name in visible_names
        if paths.exists(spark, paths.join(warehouse_dir, name, SCHEMA_FILE))
    ]


def open_sequence_table(
    spark: SparkSession, warehouse_dir: str, table_name: str
) -> DataFrame:
    """Read a table saved in `warehouse_dir` by any session and register it as the temp view `table_name`."""
    location = paths.join(warehouse_dir, table_name)
    schema = json.loads(
        paths.read_small_file(
            spark, paths.join(location, SCHEMA_FILE), _MAX_SCHEMA_BYTES
        )
    )
    read_sequence_table(
        spark, location, StructType.fromJson(schema)
    ).createOrReplaceTempView(table_name)
    return spark.table(table_name)


def read_sequence_table(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read SequenceFiles with binary keys and U+0001-delimited text values as typed rows.

    Calls `SparkContext.sequenceFile` on the JVM side. The PySpark equivalent sends
    every record through a Python worker and is about five times slower.
    """
    sc = spark.sparkContext
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    converters = spark._jvm.org.apache.spark.WritableConverter
    records = sc._jsc.sc().sequenceFile(
        path,
        sc.defaultParallelism,
        encoders.BINARY().clsTag(),
        encoders.STRING().clsTag(),
        converters.bytesWritableConverterFn(),
        converters.stringWritableConverterFn(),
    )
    pairs = spark._jsparkSession.createDataset(
        records, encoders.tuple(encoders.BINARY(), encoders.STRING())
    )
    return (
        DataFrame(pairs.toDF(), spark)
        .toDF("key", "line")
        .select(*decode_row(col("line"), schema))
    )
