"""Customers followed by the month in which they signed up."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import exact_sum, round_money
from ledgerlake.plans import history


def _month_number() -> Column:
    """Months since year 0 of the text parts ``year`` and ``month``; NULL unless they name a month."""
    month = F.when(F.col("month").rlike(r"\A[0-9]{1,2}\z"), F.col("month")).cast("int")
    year = F.when(F.col("year").rlike(r"\A[0-9]{4}\z"), F.col("year")).cast("int")
    return F.when(month.between(1, 12), 12 * year + month - 1)


def retention(profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per signup month and distance in months: the size of the cohort, its customers who bought then, and
    what they spent.

    Transactions are summed per customer and month before the join, so a busy customer is a few rows."""
    signed = profiles.where("signup_date is not null").select("customer_id", _month_number().alias("signup")).where("signup is not null")
    bought = transactions.select("customer_id", "amount", _month_number().alias("bought")).where("bought is not null")
    monthly = bought.groupBy("customer_id", "bought").agg(exact_sum(F.col("amount")).alias("spent"))
    active = signed.join(monthly, "customer_id").groupBy("signup", (F.col("bought") - F.col("signup")).alias("months_since_signup")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spent").alias("spent")
    )
    sizes = signed.groupBy("signup").agg(F.count(F.lit(1)).alias("cohort_size"))
    month = F.concat(F.lpad(F.floor(F.col("signup") / 12).cast("string"), 4, "0"), F.lit("-"), F.lpad((F.col("signup") % 12 + 1).cast("string"), 2, "0"))
    return active.join(sizes, "signup").select(
        month.alias("signup_month"), "months_since_signup", "cohort_size", "active_customers", round_money(F.col("spent")).alias("total_spending")
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of all clean profiles over all clean transactions."""
    return retention(history.clean_profiles(spark, source_dir), history.clean_transactions(spark, source_dir))
