"""Privacy requests: erase customers from the stored deliveries and from every table built on them.

A store is a folder with the delivered records and lines of both sources, and the silver and gold
tables that they give.  An erasure writes a new store from what remains of the deliveries.  The silver
tables are built again rather than filtered: where a record of an erased customer had won its
transaction id, the best of the remaining records takes its place.

Ids are compared as exact texts.  Records and lines without a customer field stay, and so do header lines.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions import exact_sum, round_money
from ledgerlake.operators.dedup import keep_greatest
from ledgerlake.plans.layers import GOLD, gold_tables
from ledgerlake.plans.merge import PROFILE_RULES, TRANSACTION_RULES, Rules
from ledgerlake.schema import PROFILE_FIELDS, TRANSACTION_FIELDS
from ledgerlake.sources.files import remove_folder
from ledgerlake.sources.lines import profile_scan, transaction_scan
from ledgerlake.sources.tables import checkpointed, new_run_dir, read_source, read_table, write_new

#: Each delivered table, with the fields of its lines (none for a table of records).
DELIVERIES = {"profile_fields": None, "txn_fields": None, "profile_lines": PROFILE_FIELDS, "txn_lines": TRANSACTION_FIELDS}
#: Each stored table, with the column whose sum is reported.
TOTALS = dict.fromkeys([*DELIVERIES, "silver_profile"]) | {"silver_transactions": "amount"} | {name: total for name, (_, total) in GOLD.items()}
#: A request names every spelling under which the customer's id was delivered.
REQUEST = ("100000007", "100000042", " 100000042", "100000042 ", "0100000042")


def _silver(rules: Rules, *records: DataFrame) -> DataFrame:
    """The silver table of all records together."""
    every = reduce(DataFrame.unionByName, (r.select(rules.key, *rules.order) for r in records))
    return rules.finish(keep_greatest(every, rules.key, rules.order))


def write_store(spark: SparkSession, deliveries: Mapping[str, DataFrame], root: str) -> None:
    """Store the deliveries in the new folder ``root``, then the silver and gold tables built from them."""

    def stored(name: str, rows: DataFrame) -> DataFrame:
        write_new(rows, f"{root}/{name}")
        return read_table(spark, f"{root}/{name}", rows.schema)

    own = {name: stored(name, deliveries[name]) for name in DELIVERIES}
    profiles = stored("silver_profile", _silver(PROFILE_RULES, own["profile_fields"], profile_scan(own["profile_lines"])))
    transactions = stored("silver_transactions", _silver(TRANSACTION_RULES, own["txn_fields"], transaction_scan(own["txn_lines"])))
    for name, rows in gold_tables(profiles, transactions).items():
        stored(name, rows)


def _of_customers(fields: Sequence[str] | None, customers: Sequence[str]) -> Column:
    """Whether a record, or a line with these fields, belongs to one of the customers."""
    if fields is None:
        return F.coalesce(F.col("customer_id").isin(*customers), F.lit(False))
    customer = F.get(F.split("line", ",", -1), F.lit(fields.index("customer_id")))
    return F.coalesce((F.col("line_no") > 1) & customer.isin(*customers), F.lit(False))


def erase_customers(spark: SparkSession, store: str, target: str, customers: Sequence[str]) -> None:
    """Write the store again, to the new folder ``target``, as if the customers had never been delivered.

    The old store is left as it is: whoever owns it removes it once ``target`` is complete."""
    kept = {name: read_table(spark, f"{store}/{name}").where(~_of_customers(fields, customers)) for name, fields in DELIVERIES.items()}
    write_store(spark, kept, target)


def store_figures(spark: SparkSession, store: str) -> DataFrame:
    """``table_name``, ``row_count`` and ``total`` (null where nothing is summed) of every stored table."""

    def figures(name: str, column: str | None) -> DataFrame:
        total = F.lit(None).cast("double") if column is None else round_money(exact_sum(F.col(column)))
        return read_table(spark, f"{store}/{name}").agg(F.count(F.lit(1)).alias("row_count"), total.alias("total")).select(F.lit(name).alias("table_name"), "row_count", "total")

    return reduce(DataFrame.unionByName, (figures(name, column) for name, column in TOTALS.items()))


def customer_erasure(spark: SparkSession, source_dir: str, customers: Sequence[str] = REQUEST, out_dir: str | None = None) -> DataFrame:
    """Store all deliveries, erase ``customers``, and return the rows and totals of every table before and after.

    The first store lives in a folder of this run, which is removed even if the erasure fails."""
    first, target = new_run_dir(spark, "before_erasure"), out_dir or new_run_dir(spark, "customer_erasure")
    try:
        write_store(spark, {name: read_source(spark, source_dir, name) for name in DELIVERIES}, first)
        before = checkpointed(store_figures(spark, first), "before-erasure")
        erase_customers(spark, first, target, customers)
    finally:
        remove_folder(spark, first)
    after = store_figures(spark, target).select("table_name", F.col("row_count").alias("rows_after"), F.col("total").alias("total_after"))
    return before.join(after, "table_name").select(
        "table_name", F.col("row_count").alias("rows_before"), "rows_after", F.col("total").alias("total_before"), "total_after"
    )
