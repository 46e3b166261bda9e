"""Turn checked records into silver rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.numbers import checked_amount
from ledgerlake.functions import (
    clean_category,
    dash_parts,
    is_large,
    parse_amount,
    transaction_date_parts,
)
from ledgerlake.functions.dates import DEFAULT_SIGNUP_DATE
from ledgerlake.operators.checks import profile_ok, transaction_ok
from ledgerlake.schema import PROFILE_FIELDS


def valid_profiles(profiles: DataFrame) -> DataFrame:
    """Profile records whose email is not the missing marker and whose signup date has
    exactly three '-' parts."""
    return profiles.where(profile_ok())


def profile_silver_columns() -> list:
    """The eight silver profile columns of a profile record: the five fields as delivered
    and the three '-' parts of the signup date as text (a NULL date takes the default
    date's parts)."""
    parts = dash_parts(F.coalesce(F.col("signup_date"), F.lit(DEFAULT_SIGNUP_DATE)))
    return [
        *[F.col(c) for c in PROFILE_FIELDS],
        F.get(parts, 0).alias("year"),
        F.get(parts, 1).alias("month"),
        F.get(parts, 2).alias("day"),
    ]


def with_profile_date_parts(profiles: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` to profile records."""
    return profiles.select(*profile_silver_columns())


def enrich_profiles(profiles: DataFrame) -> DataFrame:
    """Checks, then date parts: the silver profile columns."""
    return valid_profiles(profiles).select(*profile_silver_columns())


def transaction_silver_columns(checked: bool = False) -> list:
    """The nine silver transaction columns of a transaction record: ids and date text as
    delivered, the parsed amount, the cleaned category, the large flag and the first three
    '-' parts of the date.  ``checked=True`` is for records that passed the checks, whose
    amount needs no shape check again."""
    value = checked_amount(F.col("amount")) if checked else parse_amount(F.col("amount"))
    parts = transaction_date_parts(F.col("transaction_date"))
    return [
        F.col("transaction_id"),
        F.col("customer_id"),
        F.col("transaction_date"),
        value.alias("amount"),
        clean_category(F.col("category")).alias("category"),
        is_large(value).alias("is_large_transaction"),
        F.get(parts, 0).alias("year"),
        F.get(parts, 1).alias("month"),
        F.get(parts, 2).alias("day"),
    ]


def enrich_transactions(transactions: DataFrame) -> DataFrame:
    """Keep records that pass the amount and date checks and build the nine silver
    columns."""
    return transactions.where(transaction_ok()).select(*transaction_silver_columns(checked=True))
