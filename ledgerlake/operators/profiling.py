"""Data-quality profiles of delivered records: repeats, duplicate keys, dedup audits and
approximate distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.dedup import (
    TRANSACTION_ORDER_BY_CATEGORY,
    TRANSACTION_ORDER_BY_DATE,
    winner_struct,
)
from ledgerlake.schema import TRANSACTION_FIELDS

# Field order of the two kept records in the dedup audit.
AUDIT_FIELDS = ["customer_id", "transaction_date", "amount", "category"]


def repeated_rows(records: DataFrame, columns: list[str] = TRANSACTION_FIELDS) -> DataFrame:
    """Distinct records (NULL equal to NULL) that occur at least twice, with their copies."""
    return (
        records.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def duplicate_keys(
    records: DataFrame, key: str = "transaction_id", columns: list[str] = TRANSACTION_FIELDS
) -> DataFrame:
    """Keys occurring in more than one record, with the number of records and of distinct
    records.  Records are first collapsed to distinct rows with their copy counts, so both
    counts come from one pass over far fewer rows."""
    distinct = records.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct.groupBy(key)
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .where(F.col("row_count") > 1)
    )


def dedup_order_audit(records: DataFrame) -> DataFrame:
    """Transaction ids whose kept record differs between the greatest-category rule and the
    latest-date rule.  Both winners come from the same single aggregation."""
    by_category = winner_struct(TRANSACTION_ORDER_BY_CATEGORY).alias("_c")
    by_date = winner_struct(TRANSACTION_ORDER_BY_DATE).alias("_d")

    def layout(name: str) -> F.Column:
        return F.struct(*[F.col(f"{name}.{c}").alias(c) for c in AUDIT_FIELDS])

    return (
        records.groupBy("transaction_id")
        .agg(by_category, by_date)
        .select("transaction_id", layout("_c").alias("by_category"), layout("_d").alias("by_date"))
        .where(~F.col("by_category").eqNullSafe(F.col("by_date")))
    )


def approx_customers_per_category(transactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per category (HyperLogLog++, relative standard
    deviation ``rsd``) and the exact row count.  Sketches merge map-side."""
    return transactions.groupBy("category").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"),
        F.count(F.lit(1)).alias("row_count"),
    )


def approx_amount_quantiles(transactions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the amount per category: values occurring
    in the group, with rank error at most n / ``accuracy``.  Quantile sketches merge
    map-side, so a hot category is never gathered into one task."""
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (
        transactions.groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
