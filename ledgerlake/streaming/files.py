"""Stream landed files into the raw area and into incrementally kept silver and gold tables.

Delivered files are read with Spark's file stream source, which lists new files in
modification-time order and records in its checkpoint which files each micro-batch took.
By default every micro-batch is one landed file; to catch up with many files, a micro-batch may
take up to ``files_per_batch`` of them, which still update the kept tables one after the other.
After a stop the query resumes from its checkpoint: committed files are never read again and the
last uncommitted micro-batch is re-run.  Raw landing goes through the exactly-once Parquet file sink.
Silver and gold tables are kept by ``foreachBatch`` with the idempotent batch application of
``ledgerlake.plans.merge.Store``, so a re-run micro-batch changes nothing twice.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.plans.merge import PROFILE_RULES, TRANSACTION_RULES, Rollup, Store
from ledgerlake.schema import LINES_SCHEMA, PROFILES, TRANSACTIONS
from ledgerlake.sources.lines import profile_scan, transaction_scan

# Delivered files in a folder per source: ``<dir>/source=<source>/...``.
DELIVERY_SCHEMA = T.StructType(LINES_SCHEMA.fields + [T.StructField("source", T.StringType())])


def read_delivered(
    spark: SparkSession, delivery_dir: str, schema: T.StructType = LINES_SCHEMA, files_per_batch: int = 1
) -> DataFrame:
    """Landed-line files as a stream, oldest file first, ``files_per_batch`` per batch.

    A file counts however late it comes: copies keep their old modification times, and by default
    Spark skips files a week older than the newest one.  ``landed`` is the file's modification time."""
    lines = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .parquet(delivery_dir)
    )
    return lines.select("*", F.col("_metadata.file_modification_time").alias("landed"))


def start_landing(
    spark: SparkSession, delivery_dir: str, raw_dir: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 1
) -> StreamingQuery:
    """Land every arriving file of both sources in the raw area once, unchanged."""
    lines = read_delivered(spark, delivery_dir, DELIVERY_SCHEMA, files_per_batch)
    writer = (
        lines.select("source", "file_path", "line_no", "line")
        .writeStream.format("parquet")
        .option("path", raw_dir)
        .option("checkpointLocation", checkpoint)
        .partitionBy("source")
    )
    return _trigger(writer, available_now).start()


def start_store(
    spark: SparkSession,
    delivery_dir: str,
    checkpoint: str,
    store: Store,
    scan: Callable[[DataFrame, Sequence[str]], DataFrame],
    available_now: bool = True,
    first_batch: int = 0,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep ``store`` current as files arrive: scan each file's lines (header dropped by
    position, short lines left out) and apply them, file by file.

    Micro-batch ``i`` is applied as store batch ``first_batch + i``.  A stream that takes
    over a store already holding batches passes a ``first_batch`` above them, and the same
    value on every restart, so that a re-run micro-batch is recognised as such."""
    rules = store.rules

    def apply_file(lines: DataFrame, batch_id: int) -> None:
        store.apply(scan(lines, ["landed"]).select(rules.key, *rules.order, "landed"), first_batch + batch_id)

    writer = (
        read_delivered(spark, delivery_dir, files_per_batch=files_per_batch)
        .writeStream.foreachBatch(apply_file)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def start_spending(
    spark: SparkSession,
    delivery_dir: str,
    checkpoint: str,
    profiles: Store,
    transactions: Store,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Keep the spending report current as files of both sources arrive, file by file.  Read it with
    ``spending_report``."""

    def apply_file(lines: DataFrame, batch_id: int) -> None:
        for source, store, scan in ((PROFILES, profiles, profile_scan), (TRANSACTIONS, transactions, transaction_scan)):
            own = scan(lines.where(F.col("source") == source), ["landed"])
            store.apply(own.select(store.rules.key, *store.rules.order, "landed"), batch_id)

    writer = (
        read_delivered(spark, delivery_dir, DELIVERY_SCHEMA, files_per_batch)
        .writeStream.foreachBatch(apply_file)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now).start()


def spending_report(profiles: Store, transactions: Store, after: tuple[int, datetime] | None = None) -> DataFrame:
    """Every silver profile with its total, from a transaction store that keeps customer totals."""
    totals = transactions.rollup(transactions.rollups[0], "total_spending", after)
    return profiles.silver(after).join(totals, "customer_id", "left")


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def transaction_store(
    spark: SparkSession, root: str, customer: bool = False, category: bool = False
) -> Store:
    """The silver transaction table under ``root``, with the customer and category totals
    tables when asked for."""
    rollups = []
    if customer:
        rollups.append(Rollup(f"{root}/customer_totals", ["customer_id"]))
    if category:
        rollups.append(Rollup(f"{root}/category_totals", ["category"]))
    return Store(spark, TRANSACTION_RULES, f"{root}/silver_transactions", rollups)


def profile_store(spark: SparkSession, root: str) -> Store:
    return Store(spark, PROFILE_RULES, f"{root}/silver_profile")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


__all__ = [
    "DELIVERY_SCHEMA",
    "profile_scan",
    "profile_store",
    "read_delivered",
    "run_to_end",
    "spending_report",
    "start_landing",
    "start_spending",
    "start_store",
    "transaction_scan",
    "transaction_store",
]
