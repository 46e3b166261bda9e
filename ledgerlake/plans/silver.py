"""Silver layer: one record per key, checked after dedup, then cleaned and enriched.

Dedup runs before validation, as in the daily job: when the record a key keeps fails a
check, the key disappears and no older record replaces it.  Catalyst keeps the checks above
the aggregation, since they are not on the grouping key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.checks import (
    BAD_AMOUNT,
    BAD_DATE,
    profile_failure,
    profile_ok,
    transaction_failure,
    transaction_ok,
)
from ledgerlake.operators.dedup import latest_profiles, transaction_winners
from ledgerlake.operators.enrich import enrich_profiles, enrich_transactions


def silver_profiles(records: DataFrame) -> DataFrame:
    """Latest record per customer, dropped when it fails a check, with text date parts."""
    return enrich_profiles(latest_profiles(records))


def silver_transactions(
    records: DataFrame, order_by: str = "category", on_malformed: str = "drop"
) -> DataFrame:
    """One record per transaction id (see ``transaction_winners``), dropped when it fails a
    check, then cleaned and enriched into the nine silver columns.

    With ``on_malformed="fail"`` a kept record whose amount is not a number or whose date
    has no three '-' parts stops the job instead, naming the id; an amount out of range is
    still dropped."""
    kept = transaction_winners(records, order_by)
    if on_malformed == "fail":
        reason = transaction_failure()
        unreadable = reason.isin(BAD_AMOUNT, BAD_DATE)
        message = F.concat(F.lit("unreadable transaction "), F.col("transaction_id"), F.lit(": "), reason)
        kept = kept.where(F.when(unreadable, F.raise_error(message)).isNull())
    elif on_malformed != "drop":
        raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")
    return enrich_transactions(kept)


def vanished_profiles(records: DataFrame) -> DataFrame:
    """Customers whose kept record fails a check, with the first failing check and whether
    any record of the customer would have passed.  One aggregation gives both."""
    kept = latest_profiles(records, extra=[F.max(profile_ok()).alias("_any_ok")])
    return kept.select(
        "customer_id",
        profile_failure().alias("reason"),
        F.col("_any_ok").alias("had_valid_row"),
    ).where(F.col("reason").isNotNull())


def vanished_transactions(records: DataFrame, order_by: str = "category") -> DataFrame:
    """Transaction ids whose kept record fails a check, with the first failing check and
    whether any record of the id would have passed."""
    kept = transaction_winners(records, order_by, extra=[F.max(transaction_ok()).alias("_any_ok")])
    return kept.select(
        "transaction_id",
        transaction_failure().alias("reason"),
        F.col("_any_ok").alias("had_valid_row"),
    ).where(F.col("reason").isNotNull())
