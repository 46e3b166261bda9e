"""Gold rollups: rounded totals by key, the spending report and top-k.

Amounts are summed as decimals, so totals do not depend on how the rows are spread.  Every sum is
rounded once, after summing, to two decimals with halves away from zero.
Sums and counts aggregate partially on the map side, so a hot key costs one row per map
task in the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import exact_sum, round_money
from ledgerlake.schema import SILVER_PROFILE_COLUMNS


def totals_by(
    df: DataFrame,
    keys: Sequence[str],
    value: str = "amount",
    total: str = "total_amount",
    count: str | None = None,
) -> DataFrame:
    """One row per distinct key tuple (NULL is a group of its own) with the rounded sum of
    ``value`` and, when ``count`` is given, the number of rows."""
    aggs = [round_money(exact_sum(F.col(value))).alias(total)]
    if count:
        aggs.append(F.count(F.lit(1)).alias(count))
    return df.groupBy(*keys).agg(*aggs)


def customer_totals(transactions: DataFrame) -> DataFrame:
    """Total spent per customer id over silver transactions, profiled or not."""
    return totals_by(transactions, ["customer_id"])


def category_totals(transactions: DataFrame) -> DataFrame:
    """Total spent per cleaned category, compared exactly ('' is a group)."""
    return totals_by(transactions, ["category"])


def large_transaction_totals(transactions: DataFrame) -> DataFrame:
    """Per customer, the number and rounded total of transactions flagged large."""
    return (
        transactions.where(F.col("is_large_transaction"))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("large_count"),
            round_money(exact_sum(F.col("amount"))).alias("large_amount"),
        )
    )


def spending_report(
    profiles: DataFrame, transactions: DataFrame, profiles_distinct: bool = True
) -> DataFrame:
    """Every profile with ``total_spending``: the rounded sum of its transactions' amounts
    (NULL, not 0, when it has none), highest first, NULLs last, then customer id.

    Transactions are summed per customer before the join, so the join sees one row per
    customer on each side and a hot customer is never a hot join key.  The report groups by
    all eight profile columns: when the profile table holds repeated rows (an appended
    rerun), each customer still gives one row and every amount counts once per copy, as a
    join-then-group query does.  ``profiles_distinct=True`` skips that outer group when the
    profile rows are known to be distinct."""
    sums = transactions.groupBy("customer_id").agg(exact_sum(F.col("amount")).alias("_spent"))
    joined = profiles.select(*SILVER_PROFILE_COLUMNS).join(sums, "customer_id", "left")
    if profiles_distinct:
        report = joined.select(
            *SILVER_PROFILE_COLUMNS, round_money(F.col("_spent")).alias("total_spending")
        )
    else:
        report = joined.groupBy(*SILVER_PROFILE_COLUMNS).agg(
            round_money(F.sum("_spent")).alias("total_spending")
        )
    return report


def order_spending(report: DataFrame) -> DataFrame:
    """Highest spender first, NULL totals last, ties by customer id (code point order)."""
    return report.orderBy(F.col("total_spending").desc_nulls_last(), F.col("customer_id").asc())


def top_spenders(report: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` customers with the greatest non-NULL total, ties by customer id, ranked
    from 1.  The limit runs as a per-partition top-k followed by a merge of k rows each."""
    ranked = (
        report.where(F.col("total_spending").isNotNull())
        .orderBy(F.col("total_spending").desc(), F.col("customer_id").asc())
        .limit(k)
    )
    w = Window.orderBy(F.col("total_spending").desc(), F.col("customer_id").asc())
    return ranked.select(
        "customer_id",
        "email",
        "total_spending",
        F.row_number().over(w).cast("int").alias("spend_rank"),
    )


def spending_by_signup_month(report: DataFrame) -> DataFrame:
    """Per (year, month) of the signup date: profiles, profiles with spending, and the
    rounded sum of their totals (NULL when nobody spent)."""
    return report.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("total_spending").alias("spenders"),
        round_money(exact_sum(F.col("total_spending"))).alias("total_spending"),
    )


def profile_transaction_pairs(profiles: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every profile with each of its transactions, plus one row with NULL transaction for
    each profile that has none.

    Written as an inner join plus an anti join rather than one left outer join: Spark's
    adaptive skew handling may split only the preserved side of an outer join, while in an
    inner join it can split the hot customer's transactions across tasks."""
    ids = profiles.select("customer_id")
    txn = transactions.select("customer_id", "transaction_id", "amount")
    pairs = ids.join(txn, "customer_id", "inner")
    lonely = ids.join(txn.select("customer_id").distinct(), "customer_id", "left_anti").select(
        "customer_id",
        F.lit(None).cast("string").alias("transaction_id"),
        F.lit(None).cast("double").alias("amount"),
    )
    return pairs.unionByName(lonely)
