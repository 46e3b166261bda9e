"""Reports on what changed from one run of the daily job to the next."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import exact_sum, round_money
from ledgerlake.operators import rollups
from ledgerlake.plans import daily, history, merge
from ledgerlake.plans.merge import TRANSACTION_RULES
from ledgerlake.plans.versions import silver_periods
from ledgerlake.schema import SILVER_PROFILE_COLUMNS, SILVER_TRANSACTION_COLUMNS
from ledgerlake.sources import lines as scans


def month_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every date on which files arrived, the months whose silver transactions changed: rows added and
    removed, and the month's total before and after.

    A corrected transaction is removed in its old form and added in its new one.  Rows are compared as
    silver rows, so a record that differs only in what cleaning takes away changes nothing."""
    records = scans.transaction_scan(daily.transaction_lines(spark, source_dir), keep=["arrived_at"])
    periods = silver_periods(records, TRANSACTION_RULES, F.to_date("arrived_at"))
    ends = F.array(F.struct(F.col("valid_from").alias("run_date"), F.lit(1).alias("sign")), F.struct(F.col("valid_to").alias("run_date"), F.lit(-1).alias("sign")))
    moved = periods.select(*SILVER_TRANSACTION_COLUMNS, F.inline(ends)).where("run_date is not null")
    net = moved.groupBy("run_date", *SILVER_TRANSACTION_COLUMNS).agg(F.sum("sign").alias("sign")).where("sign <> 0")
    months = net.groupBy("run_date", "year", "month").agg(
        F.count_if(F.col("sign") > 0).alias("rows_added"), F.count_if(F.col("sign") < 0).alias("rows_removed"),
        exact_sum(F.col("amount").cast("decimal(38,18)") * F.col("sign").cast("int")).alias("change"),
    )
    after = F.sum("change").over(Window.partitionBy("year", "month").orderBy("run_date"))  # one row per run and month
    return months.withColumn("after", after).select(
        "run_date", "year", "month", "rows_added", "rows_removed",
        round_money(F.col("after") - F.col("change")).alias("total_before"), round_money(F.col("after")).alias("total_after"),
    )


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the ``old`` spending report into the ``new`` one: a row per customer that was added,
    changed or removed, with its new row (for a removed one the old row) and the total it had before."""
    columns = [*SILVER_PROFILE_COLUMNS, "total_spending"]
    both = old.select(F.col("customer_id"), F.struct(*columns).alias("old")).join(new.select("customer_id", F.struct(*columns).alias("new")), "customer_id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "changed")
    row = F.coalesce("new", "old")
    return both.select(change.alias("change"), *[row[c].alias(c) for c in columns], F.col("old.total_spending").alias("previous_spending")).where("change is not null")


def spending_report_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the newly landed files change the spending report of the earlier records."""
    new = rollups.spending_report(merge.profile_merge(spark, source_dir), merge.transactions_merge(spark, source_dir))
    return report_changes(history.customer_spending_history(spark, source_dir), new)
