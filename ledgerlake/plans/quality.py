"""Quarantine of landed lines that cannot become silver rows, and lateness of lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import field_count, path_date, strict_iso_date
from ledgerlake.operators.checks import SHORT_ROW, profile_failure, transaction_failure
from ledgerlake.operators.dedup import latest_profiles, transaction_winners
from ledgerlake.schema import PROFILE_FIELDS, PROFILES, TRANSACTION_FIELDS, TRANSACTIONS
from ledgerlake.sources.lines import data_lines, profile_scan, transaction_scan

QUARANTINE_COLUMNS = ["file_path", "line_no", "line", "reason"]


def _short_rows(lines: DataFrame, fields: int) -> DataFrame:
    return (
        data_lines(lines)
        .where(field_count(F.col("line")) < fields)
        .select("file_path", "line_no", "line", F.lit(SHORT_ROW).alias("reason"))
    )


def _failed_winner_lines(scanned: DataFrame, winners: DataFrame, fields: list[str]) -> DataFrame:
    """Lines whose five fields equal a failing kept record.  Scanned fields are never NULL,
    so plain equality on all five is exact; joining on the full record also spreads a
    hot key over its distinct records."""
    failed = winners.where(F.col("reason").isNotNull())
    return scanned.join(failed, fields, "inner").select(*QUARANTINE_COLUMNS)


def profile_quarantine(lines: DataFrame) -> DataFrame:
    """Profile data lines with a reason: 'short_row' (fewer than five fields), or the first
    failing check ('null_email', 'bad_date') of the record its customer keeps, reported at
    every line equal to that record."""
    scanned = profile_scan(lines, keep=["line"])
    winners = latest_profiles(scanned).select(*PROFILE_FIELDS, profile_failure().alias("reason"))
    return _short_rows(lines, len(PROFILE_FIELDS)).unionByName(
        _failed_winner_lines(scanned, winners, PROFILE_FIELDS)
    )


def transaction_quarantine(lines: DataFrame, order_by: str = "category") -> DataFrame:
    """Transaction data lines with a reason: 'short_row', or the first failing check
    ('bad_amount', 'out_of_range', 'bad_date') of the record its id keeps, reported at every
    line equal to that record."""
    scanned = transaction_scan(lines, keep=["line"])
    winners = transaction_winners(scanned, order_by).select(
        *TRANSACTION_FIELDS, transaction_failure().alias("reason")
    )
    return _short_rows(lines, len(TRANSACTION_FIELDS)).unionByName(
        _failed_winner_lines(scanned, winners, TRANSACTION_FIELDS)
    )


def quarantine_summary(profile_rejects: DataFrame, transaction_rejects: DataFrame) -> DataFrame:
    """Quarantined lines per source and reason."""
    both = profile_rejects.select(F.lit(PROFILES).alias("source"), "reason").unionByName(
        transaction_rejects.select(F.lit(TRANSACTIONS).alias("source"), "reason")
    )
    return both.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("line_count"))


def late_transactions(lines: DataFrame, min_days: int = 2) -> DataFrame:
    """Scanned transaction lines dated ``min_days`` or more days before the drop date
    named in their file path (``landing/transactions/<yyyy-MM-dd>/...``).  Only lines whose
    first ten date characters are a real yyyy-MM-dd date are judged."""
    scanned = transaction_scan(lines)
    days = F.datediff(path_date(F.col("file_path")), strict_iso_date(F.col("transaction_date")))
    return (
        scanned.select(
            "file_path",
            "line_no",
            "transaction_id",
            "transaction_date",
            days.cast("int").alias("days_late"),
        )
        .where(F.col("days_late") >= min_days)
    )
