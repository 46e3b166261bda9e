"""Where every landed transaction line went, file by file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import exact_sum, parse_amount, round_money
from ledgerlake.operators.checks import transaction_ok
from ledgerlake.operators.dedup import TRANSACTION_ORDER_BY_CATEGORY as ORDER
from ledgerlake.plans import daily
from ledgerlake.schema import TRANSACTIONS
from ledgerlake.sources import lines as scans

FATES = ("superseded", "repeated", "rejected", "silver")


def reconcile(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per file of ``lines``: its data lines, how they divide into short, superseded, repeated, rejected and
    silver ones, and the money of the silver lines, in all and for customers in ``profiles``.

    Of equal lines, the first to arrive counts.  The kept record of each id is found by partial maxima, and
    lines then meet it in a join that Spark can split where an id repeats very often."""
    scanned = scans.transaction_scan(lines, keep=["arrived_at"])
    place = F.struct("arrived_at", "file_path", "line_no")
    records = scanned.groupBy("transaction_id", *ORDER).agg(F.min(place).alias("first"))
    kept = records.groupBy("transaction_id").agg(F.max(F.struct(*ORDER, "first")).alias("kept")).select("transaction_id", "kept.*")
    known = profiles.select("customer_id").distinct().withColumn("reported", F.lit(True))
    kept = kept.withColumn("passes", transaction_ok()).withColumn("value", parse_amount(F.col("amount"))).join(known, "customer_id", "left")
    kept = kept.select("transaction_id", F.struct(*ORDER).alias("record"), "first", "passes", "value", "reported")
    fate = (
        F.when(F.struct(*ORDER) != F.col("record"), "superseded").when(place != F.col("first"), "repeated")
        .when(F.col("passes"), "silver").otherwise("rejected")
    )
    silver = F.col("fate") == "silver"
    told = scanned.join(kept, "transaction_id").select("file_path", fate.alias("fate"), "value", "reported").groupBy("file_path").agg(
        *[F.count_if(F.col("fate") == name).alias(f"{name}_lines") for name in FATES],
        round_money(exact_sum(F.when(silver, F.col("value")))).alias("silver_amount"),
        round_money(exact_sum(F.when(silver & F.col("reported"), F.col("value")))).alias("reported_amount"),
    )
    files = scans.landing_audit(lines, TRANSACTIONS).select("file_path", "data_lines", "short_lines")
    counts = [F.coalesce(f"{name}_lines", F.lit(0)).alias(f"{name}_lines") for name in FATES]
    amounts = [F.coalesce(c, F.lit(0.0)).alias(c) for c in ("silver_amount", "reported_amount")]
    return files.join(told, "file_path", "left").select("file_path", "data_lines", "short_lines", *counts, *amounts)


def delivery_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account for every landed transaction line."""
    return reconcile(daily.transaction_lines(spark, source_dir), daily.silver_profile_rows(spark, source_dir))
