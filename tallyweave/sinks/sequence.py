"""Writers for Hive-compatible SequenceFile tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyweave.sinks.text import encode_table_lines
from tallyweave.sources.sequence import SCHEMA_FILE, open_sequence_table
from tallyweave.storage import paths


def write_sequence_table(rows: DataFrame, path: str, replace: bool = False) -> None:
    """Write `rows` in order as SequenceFile records with empty keys and U+0001-delimited values.

    Fails if `path` already exists, unless `replace` is set. Calls `saveAsSequenceFile` on the
    JVM side to avoid sending records through Python workers.
    """
    spark = rows.sparkSession
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    writables = spark._jvm.org.apache.spark.WritableFactory
    records = encode_table_lines(rows).select(lit(b"").alias("key"), "line")
    with paths.new_output(spark, path, replace) as output_dir:
        pairs = getattr(records._jdf, "as")(
            encoders.tuple(encoders.BINARY(), encoders.STRING())
        )
        spark._jvm.org.apache.spark.rdd.RDD.rddToSequenceFileRDDFunctions(
            pairs.rdd(),
            encoders.BINARY().clsTag(),
            encoders.STRING().clsTag(),
            writables.bytesWritableFactory(),
            writables.stringWritableFactory(),
        ).saveAsSequenceFile(output_dir, spark._jvm.scala.Option.empty())


def overwrite_sequence_table(
    rows: DataFrame, warehouse_dir: str, table_name: str
) -> DataFrame:
    """Create or overwrite a SequenceFile table in `warehouse_dir` and return it.

    The schema is stored alongside the data files, so later sessions can load it by name with `open_sequence_table`.
    """
    spark = rows.sparkSession
    with paths.new_output(
        spark, paths.join(warehouse_dir, table_name), replace=True
    ) as output_dir:
        write_sequence_table(rows, output_dir)
        paths.write_small_file(
            spark, paths.join(output_dir, SCHEMA_FILE), rows.schema.json()
        )
    return open_sequence_table(spark, warehouse_dir, table_name)
