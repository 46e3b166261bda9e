"""Jobs over delivered records (``profile_fields``, ``txn_fields``): earlier deliveries
already cut into their five text fields, with NULLs possible in any field but the key.

Each job takes a Spark session and the folder holding the source tables and returns a
lazy DataFrame; nothing runs until the caller acts on it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import amount_text_in_range, checked_amount
from ledgerlake.functions import (
    clean_category as clean_category_text,
    dash_parts,
    is_large,
    parse_amount as parse_amount_text,
    parse_timestamp as parse_timestamp_text,
    transaction_date_parts as transaction_date_parts_of,
)
from ledgerlake.operators import profiling, rollups
from ledgerlake.operators.dedup import (
    keep_greatest,
    latest_profiles,
    transaction_winners,
)
from ledgerlake.operators.enrich import enrich_transactions as enrich, valid_profiles as valid
from ledgerlake.plans import silver
from ledgerlake.sources.tables import read_source

PROFILE_RECORDS = "profile_fields"
TRANSACTION_RECORDS = "txn_fields"

# Tie-break order of the latest-transaction pick, after the parsed timestamp.
LATEST_TRANSACTION_ORDER = ["ts", "transaction_id", "amount", "category", "transaction_date"]


def profile_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, PROFILE_RECORDS)


def transaction_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, TRANSACTION_RECORDS)


# --- single-record functions -------------------------------------------------------------


def parse_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record's amount text with the number it denotes, or NULL."""
    return transaction_records(spark, source_dir).select(
        "transaction_id", "amount", parse_amount_text(F.col("amount")).alias("amount_value")
    )


def amount_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records whose amount is a number from 0 to 1,000,000 inclusive."""
    return (
        transaction_records(spark, source_dir)
        .where(amount_text_in_range(F.col("amount")))
        .select("transaction_id", checked_amount(F.col("amount")).alias("amount"))
    )


def large_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """In-range records flagged large when above 1000."""
    return amount_range(spark, source_dir).select(
        "transaction_id", "amount", is_large(F.col("amount")).alias("is_large_transaction")
    )


def clean_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct category text with its cleaned form."""
    return (
        transaction_records(spark, source_dir)
        .select("category")
        .distinct()
        .select("category", clean_category_text(F.col("category")).alias("clean"))
    )


def profile_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct signup date with exactly three '-' parts, split into its parts."""
    parts = dash_parts(F.col("signup_date"))
    return (
        profile_records(spark, source_dir)
        .select("signup_date")
        .where(F.col("signup_date").isNotNull())
        .distinct()
        .where(F.size(parts) == 3)
        .select("signup_date", parts[0].alias("year"), parts[1].alias("month"), parts[2].alias("day"))
    )


def transaction_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct transaction date whose date part has at least three '-' parts, with
    the first three."""
    parts = transaction_date_parts_of(F.col("transaction_date"))
    return (
        transaction_records(spark, source_dir)
        .select("transaction_date")
        .where(F.col("transaction_date").isNotNull())
        .distinct()
        .where(F.size(parts) >= 3)
        .select(
            "transaction_date",
            parts[0].alias("year"),
            parts[1].alias("month"),
            parts[2].alias("day"),
        )
    )


def parse_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct transaction date text with the timestamp it denotes, or NULL."""
    return (
        transaction_records(spark, source_dir)
        .select("transaction_date")
        .where(F.col("transaction_date").isNotNull())
        .distinct()
        .select("transaction_date", parse_timestamp_text(F.col("transaction_date")).alias("ts"))
    )


def valid_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile records passing the email and date-shape checks, without dedup."""
    return valid(profile_records(spark, source_dir))


def enrich_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every transaction record checked and enriched on its own, without dedup."""
    return enrich(transaction_records(spark, source_dir))


# --- dedup ---------------------------------------------------------------------------------


def dedup_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest record per customer, before validation."""
    return latest_profiles(profile_records(spark, source_dir))


def dedup_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per transaction id: greatest raw category wins."""
    return transaction_winners(transaction_records(spark, source_dir), "category")


def dedup_transactions_by_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per transaction id: latest date text wins."""
    return transaction_winners(transaction_records(spark, source_dir), "transaction_date")


def latest_transaction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest raw record per customer by parsed timestamp, before dedup or checks; records
    without a parsable timestamp are left out first."""
    records = transaction_records(spark, source_dir).select(
        "*", parse_timestamp_text(F.col("transaction_date")).alias("ts")
    ).where(F.col("ts").isNotNull())
    return keep_greatest(
        records,
        "customer_id",
        LATEST_TRANSACTION_ORDER,
        ["customer_id", "transaction_id", "transaction_date", "amount", "category", "ts"],
    )


def dedup_order_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids whose kept record differs between the category rule and the date rule."""
    return profiling.dedup_order_audit(transaction_records(spark, source_dir))


def duplicate_transaction_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids delivered more than once, with record and distinct-record counts."""
    return profiling.duplicate_keys(transaction_records(spark, source_dir))


def repeated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records delivered more than once, identical in every field, with their copies."""
    return profiling.repeated_rows(transaction_records(spark, source_dir))


# --- silver rules over delivered records -----------------------------------------------------


def clean_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver profile rules over the delivered profile records."""
    return silver.silver_profiles(profile_records(spark, source_dir))


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver transaction rules over the delivered transaction records."""
    return silver.silver_transactions(transaction_records(spark, source_dir))


def vanished_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers lost because their kept record fails validation."""
    return silver.vanished_profiles(profile_records(spark, source_dir))


def vanished_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transaction ids lost because their kept record fails a check."""
    return silver.vanished_transactions(transaction_records(spark, source_dir))


# --- rollups of the clean records ------------------------------------------------------------


def customer_totals_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.customer_totals(clean_transactions(spark, source_dir))


def category_totals_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.category_totals(clean_transactions(spark, source_dir))


def customer_spending_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clean profile with its total spending, highest first."""
    report = rollups.spending_report(
        clean_profiles(spark, source_dir), clean_transactions(spark, source_dir)
    )
    return rollups.order_spending(report)


def profile_transaction_join(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.profile_transaction_pairs(
        clean_profiles(spark, source_dir), clean_transactions(spark, source_dir)
    )


def daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.totals_by(
        clean_transactions(spark, source_dir), ["year", "month", "day"], count="transactions"
    )


def monthly_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.totals_by(
        clean_transactions(spark, source_dir), ["year", "month"], count="transactions"
    )


def category_month_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.totals_by(
        clean_transactions(spark, source_dir), ["category", "year", "month"], count="transactions"
    )


def customer_category_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.totals_by(
        clean_transactions(spark, source_dir), ["customer_id", "category"], count="transactions"
    )


def large_transaction_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return rollups.large_transaction_totals(clean_transactions(spark, source_dir))


def approx_customers_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.approx_customers_per_category(clean_transactions(spark, source_dir))


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.approx_amount_quantiles(clean_transactions(spark, source_dir))
