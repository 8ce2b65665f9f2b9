"""Writers for managed tables in the session catalog."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyweave.functions.fields import as_schema
from tallyweave.storage import paths


def publish_table(
    rows: DataFrame, database: str, table_name: str, location: str | None = None
) -> DataFrame:
    """Create or overwrite a table in `database` using `overwrite_table`.

    A missing database is created at `location`, or in the warehouse by default. Without a metastore,
    table metadata is lost when the session ends. Republishing such a table backs up its orphaned files
    as `_NAME.replaced-ID`.
    """
    spark = rows.sparkSession
    qualified_name = f"`{database}`.`{table_name}`"
    create_sql = f"CREATE DATABASE IF NOT EXISTS `{database}`"
    if location is None:
        spark.sql(create_sql)
    else:
        spark.sql(
            create_sql + " LOCATION {folder}", folder=paths.qualify(spark, location)
        )
    if not spark.catalog.tableExists(qualified_name):
        database_dir = unquote(spark.catalog.getDatabase(database).locationUri)
        paths.move_to_backup(spark, paths.join(database_dir, table_name), "replaced")
    return overwrite_table(rows, qualified_name)


def overwrite_table(
    rows: DataFrame,
    table_name: str,
    schema: str | StructType | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Overwrite a managed table with `rows`, creating it if needed, and return the table.

    Columns are resolved by position and cast to the table's types. `schema` defaults to `rows.schema`.
    `file_format` is a Spark data source, or `sequencefile` in a session with a Hive catalog.
    """
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table_name):
        is_hive = file_format == "sequencefile"
        storage_options = (
            {"source": "hive", "fileFormat": file_format}
            if is_hive
            else {"source": file_format}
        )
        spark.catalog.createTable(
            table_name,
            schema=as_schema(schema or rows.schema).toNullable(),
            **storage_options,
        )
    rows.write.insertInto(table_name, overwrite=True)
    return spark.table(table_name)
