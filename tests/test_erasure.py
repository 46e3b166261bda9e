"""Erasing customers from stored deliveries and the tables built on them; all records are made up."""

import duckdb
import pytest

from ledgerlake.plans import erasure
from ledgerlake.plans.reference_sql import ORACLE_SQL
from ledgerlake.sources.files import child_names
from ledgerlake.sources.tables import lake_root, read_table
from tests.conftest import data_dir
from tests.helpers import lines_df, profile_records, transaction_records


@pytest.fixture()
def deliveries(spark):
    header = "a,b,c,d,e"
    return {
        "profile_fields": profile_records(spark, [("1", "Ann", "A", "a@x", "2024-01-02"), ("2", "Bo", "B", "b@x", "2024-01-03"), (" 1", "Ann", "A", "a@x", "2024-01-02")]),
        "txn_fields": transaction_records(spark, [("t1", "2", "2024-02-01 10:00:00", "5", "Books"), ("t2", "1", "2024-02-01 10:00:00", "7", "Books"), ("t4", None, "2024-02-01 10:00:00", "1", "Books")]),
        # A header that reads like the customer, and a short line of theirs.
        "profile_lines": lines_df(spark, {"p.csv": ["1,b,c,d,e", "1,Ann", "3,Cy,C,c@x,2024-01-04", ""]}),
        # Customer 1 wins transaction t1 from customer 2 by the greater category.
        "txn_lines": lines_df(spark, {"t.csv": [header, "t1,1,2024-02-02 10:00:00,11,Toys", "t3,3,2024-02-02 10:00:00,13,Toys", "t5,1"]}),
    }


def rows(spark, store, name, *columns):
    return {tuple(r) for r in read_table(spark, f"{store}/{name}").select(*columns).collect()}


def test_erased_customers_leave_every_table(spark, deliveries, scratch_dir):
    first, second, third = (f"{scratch_dir}/{name}" for name in ("first", "second", "third"))
    erasure.write_store(spark, deliveries, first)
    assert ("t1", "1", 11.0) in rows(spark, first, "silver_transactions", "transaction_id", "customer_id", "amount")
    erasure.erase_customers(spark, first, second, ["1"])
    assert rows(spark, second, "profile_fields", "customer_id") == {("2",), (" 1",)}
    assert rows(spark, second, "profile_lines", "line") == {("1,b,c,d,e",), ("3,Cy,C,c@x,2024-01-04",), ("",)}
    assert rows(spark, second, "txn_lines", "line_no") == {(1,), (3,)}
    assert rows(spark, second, "silver_transactions", "transaction_id", "customer_id", "amount") == {("t1", "2", 5.0), ("t3", "3", 13.0), ("t4", None, 1.0)}
    assert rows(spark, second, "customer_totals", "customer_id", "total_amount") == {("2", 5.0), ("3", 13.0), (None, 1.0)}
    assert rows(spark, second, "customer_spending", "customer_id", "total_spending") == {("2", 5.0), (" 1", None), ("3", 13.0)}

    erasure.erase_customers(spark, second, third, ["1"])
    assert erasure.store_figures(spark, third).collect() == erasure.store_figures(spark, second).collect()


def test_no_copy_from_before_the_erasure_stays(spark):
    found = {r["table_name"]: r for r in erasure.customer_erasure(spark, data_dir("sf0.001")).collect()}
    assert set(found) == set(erasure.TOTALS)
    assert all(r["rows_after"] <= r["rows_before"] for r in found.values())
    assert found["silver_profile"]["total_before"] is None and found["silver_transactions"]["total_before"] > 0
    assert not [name for name in child_names(spark, f"{lake_root(spark)}/runs") if name.startswith("before_erasure")]


def test_figures_equal_sql_over_filtered_tables(spark):
    """Silver figures before and after, from DuckDB over the tables with and without the customers' rows."""
    source = data_dir("sf0.01")
    with duckdb.connect() as database:
        some = [r[0] for r in database.execute(f"select distinct customer_id from '{source}/txn_fields.parquet' order by 1 limit 40").fetchall()]
        found = {r["table_name"]: r for r in erasure.customer_erasure(spark, source, some).collect()}
        listed = ", ".join("'" + c.replace("'", "''") + "'" for c in some if c is not None)
        for when, condition in (("before", "false"), ("after", "true")):
            for name, customer in (("profile_fields", "customer_id"), ("txn_fields", "customer_id"), ("profile_lines", "split(line, ',')[1]"), ("txn_lines", "split(line, ',')[2]")):
                header = "line_no > 1 and" if name.endswith("lines") else ""
                database.execute(f"create or replace view {name} as from '{source}/{name}.parquet' where not coalesce({condition} and {header} {customer} in ({listed}), false)")
                assert found[name][f"rows_{when}"] == database.execute(f"select count(*) from {name}").fetchone()[0]
            count, total = database.execute(f"select count(*), sum(amount::decimal(38, 10)) from ({ORACLE_SQL['transactions_merge']})").fetchone()
            assert found["silver_transactions"][f"rows_{when}"] == count
            assert found["silver_transactions"][f"total_{when}"] == pytest.approx(float(total), abs=0.006)
            assert found["silver_profile"][f"rows_{when}"] == database.execute(f"select count(*) from ({ORACLE_SQL['profile_merge']})").fetchone()[0]
        assert found["txn_fields"]["rows_after"] < found["txn_fields"]["rows_before"]
