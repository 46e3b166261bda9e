"""The daily job over landed files (``profile_lines``, ``txn_lines``): scans, silver
tables, gold tables and data-quality reports.

Jobs that the daily run persists write their table under ``out_dir`` (by default a fresh
run folder under the lake root) and return the table read back, so the caller sees what
was stored.  The others return lazy DataFrames.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import rollups
from ledgerlake.operators.enrich import enrich_transactions
from ledgerlake.plans import quality, silver
from ledgerlake.schema import PROFILES, SILVER_PROFILE_SCHEMA, SILVER_TRANSACTION_SCHEMA, TRANSACTIONS
from ledgerlake.sources import lines as scans
from ledgerlake.sources.tables import (
    new_run_dir,
    read_source,
    read_table,
    write_append,
    write_overwrite,
)

PROFILE_LINES = "profile_lines"
TRANSACTION_LINES = "txn_lines"


def profile_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, PROFILE_LINES)


def transaction_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, TRANSACTION_LINES)


def _out(spark: SparkSession, out_dir: str | None, label: str) -> str:
    return out_dir or new_run_dir(spark, label)


# --- scans and landing checks -----------------------------------------------------------------


def profile_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed profile lines as positional text fields, header and short lines left out."""
    return scans.profile_scan(profile_lines(spark, source_dir))


def transaction_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed transaction lines as positional text fields, header and short lines left out."""
    return scans.transaction_scan(transaction_lines(spark, source_dir))


def landing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line, data-line, blank, short and long counts per landed file of both sources."""
    return scans.landing_audit(profile_lines(spark, source_dir), PROFILES).unionByName(
        scans.landing_audit(transaction_lines(spark, source_dir), TRANSACTIONS)
    )


def late_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scanned transaction lines dated two or more days before their file's drop date."""
    return quality.late_transactions(transaction_lines(spark, source_dir))


# --- silver rows ---------------------------------------------------------------------------------


def silver_profile_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver profile rows of the landed profile lines, not yet written anywhere."""
    return silver.silver_profiles(profile_scan(spark, source_dir))


def silver_transaction_rows(
    spark: SparkSession, source_dir: str, order_by: str = "category"
) -> DataFrame:
    """Silver transaction rows of the landed transaction lines, not yet written anywhere."""
    return silver.silver_transactions(transaction_scan(spark, source_dir), order_by)


def transactions_without_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every scanned transaction line checked and enriched on its own."""
    return enrich_transactions(transaction_scan(spark, source_dir))


# --- silver tables -------------------------------------------------------------------------------


def silver_profile(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Silver profile job: append this run's rows to the silver profile table."""
    path = f"{_out(spark, out_dir, 'silver_profile')}/silver_profile"
    write_append(silver_profile_rows(spark, source_dir), path)
    return read_table(spark, path, SILVER_PROFILE_SCHEMA)


def silver_transactions(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, order_by: str = "category"
) -> DataFrame:
    """Silver transaction job: overwrite the silver transaction table."""
    path = f"{_out(spark, out_dir, 'silver_transactions')}/silver_transactions"
    write_overwrite(silver_transaction_rows(spark, source_dir, order_by), path)
    return read_table(spark, path, SILVER_TRANSACTION_SCHEMA)


def silver_transactions_by_date(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Silver transaction job keeping, per id, the latest date text instead of the
    greatest category."""
    return silver_transactions(spark, source_dir, out_dir, order_by="transaction_date")


# --- gold tables ---------------------------------------------------------------------------------


def customer_totals(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold: overwrite the customer totals table."""
    path = f"{_out(spark, out_dir, 'customer_totals')}/customer_totals"
    write_overwrite(rollups.customer_totals(silver_transaction_rows(spark, source_dir)), path)
    return read_table(spark, path)


def category_totals(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold: overwrite the category totals table."""
    path = f"{_out(spark, out_dir, 'category_totals')}/category_totals"
    write_overwrite(rollups.category_totals(silver_transaction_rows(spark, source_dir)), path)
    return read_table(spark, path)


def spending_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spending report of the landed files, unordered and not yet written."""
    return rollups.spending_report(
        silver_profile_rows(spark, source_dir), silver_transaction_rows(spark, source_dir)
    )


def customer_spending(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gold: write the customer spending table; rows come back highest spender first."""
    path = f"{_out(spark, out_dir, 'customer_spending')}/customer_spending"
    write_overwrite(spending_rows(spark, source_dir), path)
    return rollups.order_spending(read_table(spark, path))


def orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver transactions whose customer id matches no silver profile."""
    profiles = silver_profile_rows(spark, source_dir).select("customer_id")
    return silver_transaction_rows(spark, source_dir).join(profiles, "customer_id", "left_anti").select(
        *SILVER_TRANSACTION_SCHEMA.fieldNames()
    )


def customers_without_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver profiles whose customer id matches no silver transaction.  Transaction
    customer ids are made distinct first, which collapses a hot customer map-side."""
    buyers = silver_transaction_rows(spark, source_dir).select("customer_id").distinct()
    return silver_profile_rows(spark, source_dir).join(buyers, "customer_id", "left_anti").select(
        *SILVER_PROFILE_SCHEMA.fieldNames()
    )


def spending_by_signup_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles, spenders and their rounded total per signup year and month."""
    return rollups.spending_by_signup_month(spending_rows(spark, source_dir))


def top_spenders(spark: SparkSession, source_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` highest spenders, ranked from 1."""
    return rollups.top_spenders(spending_rows(spark, source_dir), k)


# --- quarantine ----------------------------------------------------------------------------------


def profile_quarantine(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write rejected profile lines with their reason to the quarantine table."""
    path = f"{_out(spark, out_dir, 'quarantine')}/quarantine/{PROFILES}"
    write_overwrite(quality.profile_quarantine(profile_lines(spark, source_dir)), path)
    return read_table(spark, path)


def transaction_quarantine(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write rejected transaction lines with their reason to the quarantine table."""
    path = f"{_out(spark, out_dir, 'quarantine')}/quarantine/{TRANSACTIONS}"
    write_overwrite(quality.transaction_quarantine(transaction_lines(spark, source_dir)), path)
    return read_table(spark, path)


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined lines per source and reason, for the daily data-quality check."""
    return quality.quarantine_summary(
        quality.profile_quarantine(profile_lines(spark, source_dir)),
        quality.transaction_quarantine(transaction_lines(spark, source_dir)),
    )


def spending_with_profile_table(profile_table: DataFrame, transactions: DataFrame) -> DataFrame:
    """The spending query over a profile table that may hold repeated rows."""
    return rollups.order_spending(
        rollups.spending_report(profile_table, transactions, profiles_distinct=False)
    )
