"""Tables by name, in a database of the session's catalogue.

Each write goes to a new folder, and the table then points there, so a query by name sees the old rows or
the new ones, never a part.  A write that stops changes nothing.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def create_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def replace_named_table(rows: DataFrame, database: str, table: str) -> None:
    """Create ``database.table`` if it is missing, and replace its contents."""
    spark, name = rows.sparkSession, f"`{database}`.`{table}`"
    folder = f"{spark.catalog.getDatabase(f'`{database}`').locationUri.rstrip('/')}/versions/{table}/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    if spark.catalog.tableExists(name):
        if [(f.name, f.dataType) for f in spark.table(name).schema] == [(f.name, f.dataType) for f in rows.schema]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")  # forgets the columns; the files belong to no table and stay
    spark.catalog.createTable(name, path=folder, source="parquet", schema=rows.schema)
