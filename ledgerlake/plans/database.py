"""The daily job into named tables of one database, and a description of what it holds."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import rollups
from ledgerlake.plans import daily, silver
from ledgerlake.plans.spending_sql import SPENDING_REPORT_SQL
from ledgerlake.sources.catalog import create_database, replace_named_table
from ledgerlake.sources.lines import profile_scan, transaction_scan

TABLES = ("silver_profile", "silver_transactions", "customer_totals", "category_totals", "customer_spending")


def refresh_database(spark: SparkSession, profile_lines: DataFrame, transaction_lines: DataFrame, database: str) -> None:
    """Build both silver tables, then the three gold tables from them, read by name."""
    create_database(spark, database)
    replace_named_table(silver.silver_profiles(profile_scan(profile_lines)), database, "silver_profile")
    replace_named_table(silver.silver_transactions(transaction_scan(transaction_lines)), database, "silver_transactions")
    profiles, transactions = (f"`{database}`.`{name}`" for name in TABLES[:2])
    replace_named_table(rollups.customer_totals(spark.table(transactions)), database, "customer_totals")
    replace_named_table(rollups.category_totals(spark.table(transactions)), database, "category_totals")
    replace_named_table(spark.sql(SPENDING_REPORT_SQL.format(profiles=profiles, transactions=transactions)), database, "customer_spending")


def describe_tables(spark: SparkSession, database: str, tables=TABLES) -> DataFrame:
    """One row per column of each table: its place and type, the table's rows, and the column's NULLs and
    different values."""

    def describe(table: str) -> DataFrame:
        rows = spark.table(f"`{database}`.`{table}`")
        columns = [
            F.struct(
                F.lit(f.name).alias("column_name"), F.lit(i).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                F.count(F.lit(1)).alias("row_count"), F.count_if(F.col(f.name).isNull()).alias("null_count"), F.count_distinct(f.name).alias("distinct_count"),
            )
            for i, f in enumerate(rows.schema, start=1)
        ]
        return rows.agg(F.array(*columns).alias("columns")).select(F.lit(table).alias("table_name"), F.inline("columns"))

    return reduce(DataFrame.unionByName, map(describe, tables))


def database_refresh(spark: SparkSession, source_dir: str, database: str | None = None) -> DataFrame:
    """Run the daily job on the landed files into ``database``, a new one unless named, and describe it."""
    database = database or f"refresh_{uuid.uuid4().hex}"
    refresh_database(spark, daily.profile_lines(spark, source_dir), daily.transaction_lines(spark, source_dir), database)
    return describe_tables(spark, database)
