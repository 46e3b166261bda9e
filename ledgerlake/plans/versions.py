"""How the silver tables and the reported figures changed as files arrived."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import exact_sum, round_money
from ledgerlake.operators.dedup import WINNER, winner_struct
from ledgerlake.plans import daily
from ledgerlake.plans.merge import PROFILE_RULES, TRANSACTION_RULES, Rules
from ledgerlake.sources import lines as scans
from ledgerlake.sources.tables import new_run_dir, read_table, write_overwrite


def silver_periods(records: DataFrame, rules: Rules, arrived: Column) -> DataFrame:
    """Every row that the silver table of these records has held, with ``valid_from`` and
    ``valid_to`` (NULL while current), in units of ``arrived``.

    Records are first reduced to one winner per key and arrival, so the running winner of a key
    goes over its arrivals, not over its records."""
    winners = records.groupBy(rules.key, arrived.alias("valid_from")).agg(winner_struct(rules.order).alias("_own"))
    so_far = Window.partitionBy(rules.key).orderBy("valid_from")
    running = winners.withColumn(WINNER, F.max("_own").over(so_far))
    changes = running.withColumn("_before", F.lag(WINNER).over(so_far)).where(F.col("_before").isNull() | (F.col("_before") != F.col(WINNER)))
    periods = changes.withColumn("valid_to", F.lead("valid_from").over(so_far))
    fields = periods.select(rules.key, *[F.col(f"{WINNER}.{c}").alias(c) for c in rules.order], "valid_from", "valid_to")
    return fields.where(rules.check()).select(*rules.silver(), "valid_from", "valid_to")


def profile_history(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the history of the silver profile table over the landed files: every row it ever held,
    and from when until when it was current."""
    path = f"{out_dir or new_run_dir(spark, 'profile_history')}/profile_history"
    records = scans.profile_scan(daily.profile_lines(spark, source_dir), keep=["arrived_at"])
    write_overwrite(silver_periods(records, PROFILE_RULES, F.col("arrived_at")), path)
    return read_table(spark, path)


def daily_run_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The figures that the daily job would have reported on each date on which files arrived.

    Each silver row adds to the figures on the date it enters its table and is taken off on the date
    it leaves, so all runs come from one pass, not from one pass each."""
    profile_lines, transaction_lines = daily.profile_lines(spark, source_dir), daily.transaction_lines(spark, source_dir)
    day = F.to_date("arrived_at")
    profiles = silver_periods(scans.profile_scan(profile_lines, keep=["arrived_at"]), PROFILE_RULES, day)
    transactions = silver_periods(scans.transaction_scan(transaction_lines, keep=["arrived_at"]), TRANSACTION_RULES, day)
    amount = F.col("amount").cast("decimal(38,18)")
    none = F.lit(0).cast("decimal(38,18)")

    def steps(periods: DataFrame, profile: int, transaction: int, total: Column, reported: Column) -> DataFrame:
        ends = F.array(F.struct(F.col("valid_from").alias("run_date"), F.lit(1).alias("sign")), F.struct(F.col("valid_to").alias("run_date"), F.lit(-1).alias("sign")))
        moved = periods.select(total.alias("total"), reported.alias("reported"), F.explode(ends).alias("end")).where("end.run_date is not null")
        sign = F.col("end.sign")
        return moved.groupBy("end.run_date").agg(
            F.sum(sign * profile).alias("profiles"), F.sum(sign * transaction).alias("transactions"),
            exact_sum(F.when(sign > 0, F.col("total")).otherwise(-F.col("total"))).alias("total"),
            exact_sum(F.when(sign > 0, F.col("reported")).otherwise(-F.col("reported"))).alias("reported"),
        )

    known = profiles.select("customer_id", F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"))
    both = transactions.select("customer_id", "amount", "valid_from", "valid_to").join(known, "customer_id").select(
        "amount", F.greatest("valid_from", "_from").alias("valid_from"), F.least("valid_to", "_to").alias("valid_to")
    ).where("valid_to is null or valid_from < valid_to")
    dates = profile_lines.select(day.alias("run_date")).union(transaction_lines.select(day.alias("run_date"))).distinct()
    changes = steps(profiles, 1, 0, none, none).union(steps(transactions, 0, 1, amount, none)).union(steps(both, 0, 0, none, amount))
    by_date = dates.join(changes, "run_date", "left").groupBy("run_date").agg(*[F.sum(c).alias(c) for c in ("profiles", "transactions", "total", "reported")])
    until = Window.orderBy("run_date")  # one row per date
    return by_date.select(
        "run_date",
        *[F.coalesce(F.sum(c).over(until), F.lit(0)).cast("long").alias(c) for c in ("profiles", "transactions")],
        *[F.coalesce(round_money(F.sum(c).over(until)), F.lit(0.0)).alias(name) for c, name in (("total", "total_amount"), ("reported", "reported_amount"))],
    )
