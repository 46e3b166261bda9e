"""The gold spending report as Spark SQL over the silver tables registered as views.

This is the form the daily job's gold step takes: one SQL query joining profiles to
transactions, summing per profile and ordering by spending.  Transactions are summed per
customer in a subquery first, so the join sees one row per customer on each side; the outer
group over all eight profile columns keeps the join-then-group result when the profile table
holds repeated rows.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.plans import daily

SPENDING_REPORT_SQL = """
SELECT p.customer_id, p.first_name, p.last_name, p.email, p.signup_date, p.year, p.month, p.day,
       CAST(ROUND(SUM(t.spent), 2) AS DOUBLE) AS total_spending
FROM {profiles} p
LEFT JOIN (
  SELECT customer_id, SUM(CAST(amount AS DECIMAL(38,18))) AS spent FROM {transactions} GROUP BY customer_id
) t ON p.customer_id = t.customer_id
GROUP BY p.customer_id, p.first_name, p.last_name, p.email, p.signup_date, p.year, p.month, p.day
ORDER BY total_spending DESC NULLS LAST, customer_id
"""


def spending_report_sql(spark: SparkSession, profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Run the spending report SQL over the two DataFrames, registered as session views
    under names unique to this call."""
    suffix = uuid.uuid4().hex[:8]
    names = {"profiles": f"silver_profile_{suffix}", "transactions": f"silver_transactions_{suffix}"}
    profiles.createOrReplaceTempView(names["profiles"])
    transactions.createOrReplaceTempView(names["transactions"])
    return spark.sql(SPENDING_REPORT_SQL.format(**names))


def customer_spending_sql(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer spending report of the landed files, computed by the SQL query."""
    return spending_report_sql(
        spark,
        daily.silver_profile_rows(spark, source_dir),
        daily.silver_transaction_rows(spark, source_dir),
    )
