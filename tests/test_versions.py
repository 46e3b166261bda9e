"""Histories and single layers on small made-up files, with hand-worked results."""

import datetime
import os

from ledgerlake.functions import clean_category, parse_amount, parse_timestamp
from ledgerlake.operators import rollups
from ledgerlake.plans import  refresh, versions
from ledgerlake.streaming import files
from tests.helpers import ARRIVED, lines_df

P = "customer_id,first_name,last_name,email,signup_date"
T = "transaction_id,customer_id,transaction_date,amount,category"
PROFILES = {"p/1/a.csv": [P, "1,A,B,a@x,2024-01-01"], "p/1/b.csv": [P, "1,A,B,null,2024-02-01", "2,C,D,c@x,2024-01-01"], "p/1/c.csv": [P, "1,A,B,z@x,2024-03-01"]}
TRANSACTIONS = {"t/1/a.csv": [T, "x,1,2024-01-01 00:00:00,10,Books"], "t/1/b.csv": [T, "x,1,2024-01-01 00:00:00,12.5,Toys", "y,3,2024-01-02 00:00:00,7,Books"]}


def tables(spark, folder):
    day = datetime.timedelta(days=1)
    for name, given in (("profile_lines", PROFILES), ("txn_lines", TRANSACTIONS)):
        parts = [lines_df(spark, {path: rows}, ARRIVED + i * day) for i, (path, rows) in enumerate(given.items())]
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        whole.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_a_failing_winner_leaves_a_gap_in_the_history(spark, scratch_dir):
    source, day = tables(spark, scratch_dir), datetime.timedelta(days=1)
    got = sorted((r["customer_id"], r["email"], r["valid_from"], r["valid_to"]) for r in versions.profile_history(spark, source, f"{source}/out").collect())
    assert got == [("1", "a@x", ARRIVED, ARRIVED + day), ("1", "z@x", ARRIVED + 2 * day, None), ("2", "c@x", ARRIVED + day, None)]


def test_figures_of_each_daily_run(spark, scratch_dir):
    got = [tuple(r)[1:] for r in versions.daily_run_history(spark, tables(spark, scratch_dir)).orderBy("run_date").collect()]
    assert got == [(1, 1, 10.0, 10.0), (1, 2, 19.5, 0.0), (2, 2, 19.5, 12.5)]


def write_deliveries(folder):
    for kind, given in (("profiles", PROFILES), ("transactions", TRANSACTIONS)):
        for path, rows in given.items():
            os.makedirs(f"{folder}/{kind}/{path.rpartition('/')[0]}", exist_ok=True)
            with open(f"{folder}/{kind}/{path}", "w", newline="") as file:
                file.write("\r\n".join(rows))
    return folder


def test_a_refresh_restarts_after_a_stop_during_landing(spark, scratch_dir):
    source = tables(spark, f"{scratch_dir}/tables")
    clean = refresh.full_refresh(spark, source, f"{scratch_dir}/clean", "7").collect()
    os.makedirs(f"{scratch_dir}/lake/raw/batch_id=7/_temporary/0")  # as a stopped landing leaves it
    assert refresh.full_refresh(spark, source, f"{scratch_dir}/lake", "7").collect() == clean


def test_a_late_file_with_an_old_modification_time_is_taken(spark, scratch_dir):
    for i, (path, age) in enumerate((("a", 0), ("b", 0), ("c", 10))):
        lines = lines_df(spark, {path: [T, f"id{i},1,2024-01-01 00:00:00,1,Books"]})
        lines.coalesce(1).write.parquet(f"{scratch_dir}/in/{path}.tmp")
        os.makedirs(f"{scratch_dir}/delivery", exist_ok=True)
        part = next(f for f in os.listdir(f"{scratch_dir}/in/{path}.tmp") if f.startswith("part"))
        os.rename(f"{scratch_dir}/in/{path}.tmp/{part}", f"{scratch_dir}/delivery/{path}.parquet")
        old = datetime.datetime.now().timestamp() - age * 86400
        os.utime(f"{scratch_dir}/delivery/{path}.parquet", (old, old))
        store = files.transaction_store(spark, f"{scratch_dir}/lake")
        files.run_to_end(files.start_store(spark, f"{scratch_dir}/delivery", f"{scratch_dir}/ck", store, files.transaction_scan))
    assert sorted(r["transaction_id"] for r in store.silver().collect()) == ["id0", "id1", "id2"]


def test_long_texts_and_second_sixty(spark):
    df = spark.createDataFrame([("9" * 100_000, "a" + " " * 100_000 + "b  ", "2024-01-05 10:00:60"), ("1_0", " x ", "2024-01-05 10:00:59")], "n string, c string, t string")
    long, short = df.select(parse_amount(df.n), clean_category(df.c), parse_timestamp(df.t)).collect()
    assert long[0] == float("inf") and len(long[1]) == 100_002 and long[2] is None
    assert short[0] == 10.0 and short[1] == "x" and short[2] is not None


def test_totals_do_not_depend_on_the_order_of_rows(spark):
    amounts = [("a", x) for x in [1e6, 0.1, 0.2, 0.3, 1e-9] * 500]
    df = spark.createDataFrame(amounts, "customer_id string, amount double")
    assert {rollups.customer_totals(df.repartition(n)).first()[1] for n in (1, 3, 7)} == {500000300.0}
