"""Inventory of the warehouse tables written by earlier sessions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyweave.jobs.steps import JobResult, counted
from tallyweave.operators.audits import COLUMN_TOTALS_SCHEMA, column_totals
from tallyweave.sources.sequence import list_sequence_tables, open_sequence_table
from tallyweave.storage import paths

INVENTORY_SCHEMA = f"table_name string, {COLUMN_TOTALS_SCHEMA}"


def table_inventory(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the `column_totals` of every table in `warehouse`, by `table_name`. Each table is scanned once."""
    table_totals = (
        column_totals(open_sequence_table(spark, warehouse, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in list_sequence_tables(spark, warehouse)
    )
    return reduce(
        DataFrame.unionByName,
        table_totals,
        spark.createDataFrame([], INVENTORY_SCHEMA).limit(0),
    )


def table_inventory_job(spark: SparkSession, warehouse: str, output: str) -> JobResult:
    """Write the control totals for every column of every stored table as Parquet. `output` must not exist."""
    paths.require_not_exists(spark, output)
    inventory, observation = counted(table_inventory(spark, warehouse), "columns")
    inventory.write.parquet(output)
    return JobResult(
        spark.read.schema(INVENTORY_SCHEMA).parquet(output), observation.get
    )
