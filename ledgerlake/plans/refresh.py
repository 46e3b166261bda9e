"""The daily refresh as one Spark application: land, silver, then gold.

Each run lands the delivered files under its own batch id (create-only), builds both silver
tables from that batch, and only when both are written builds the three gold tables from
them.  Silver profiles are overwritten here rather than appended, so a rerun, or a restart
with the same batch id after a stop, leaves every table as one clean run would.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.plans import daily
from ledgerlake.plans.layers import run_gold, run_silver_profiles, run_silver_transactions
from ledgerlake.plans.storage import delivered_lines, land_lines, read_landed
from ledgerlake.schema import PROFILES, TRANSACTIONS
from ledgerlake.sources.tables import new_run_dir, path_exists, read_table

TABLES = [
    "raw_lines",
    "silver_profile",
    "silver_transactions",
    "customer_totals",
    "category_totals",
    "customer_spending",
]


def refresh(
    spark: SparkSession,
    profile_lines: DataFrame,
    transaction_lines: DataFrame,
    lake_dir: str,
    batch_id: str,
) -> dict[str, str]:
    """Run the whole daily chain into ``lake_dir``; returns the path of each table."""
    lake_dir = lake_dir.rstrip("/")
    paths = {name: f"{lake_dir}/{name}" for name in TABLES[1:]}
    target = f"{lake_dir}/raw/batch_id={batch_id}"
    if not path_exists(spark, f"{target}/_SUCCESS"):
        # A folder without the marker is what a stopped run of this batch left; it is landed again.
        land_lines(delivered_lines(profile_lines, transaction_lines), f"{lake_dir}/raw", batch_id, mode="overwrite")
    paths["raw_lines"] = target
    landed = read_landed(spark, target)

    run_silver_profiles(landed.where(F.col("source") == PROFILES), lake_dir)
    run_silver_transactions(landed.where(F.col("source") == TRANSACTIONS), lake_dir)
    run_gold(spark, lake_dir)
    return paths


def table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per written table with its row count, read from the stored tables."""
    parts = [
        read_table(spark, paths[name]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Land both sources, build both silver tables, then the three gold tables; return
    each table's row count."""
    lake_dir = lake_dir or new_run_dir(spark, "full_refresh")
    paths = refresh(
        spark,
        daily.profile_lines(spark, source_dir),
        daily.transaction_lines(spark, source_dir),
        lake_dir,
        batch_id or uuid.uuid4().hex,
    )
    return table_counts(spark, paths)
