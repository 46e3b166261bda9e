"""Incremental batches equal one batch over all records, and re-applying a batch is a no-op."""

import datetime
import os
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import rollups
from ledgerlake.plans import silver
from ledgerlake.plans.merge import PROFILE_RULES, TRANSACTION_RULES, Rollup, Store
from tests.helpers import ARRIVED, profile_records, transaction_records

# Made-up records: a correction that wins, one that loses, a winner that starts failing,
# a new id, and ids only in the first batch.
FIRST = [
    ("a", "c1", "2024-01-01 00:00:00", "10", "Books"),
    ("b", "c1", "2024-01-02 00:00:00", "20", "Toys"),
    ("c", "c2", "2024-01-03 00:00:00", "30", "Books"),
    ("d", "c3", "2024-01-04 00:00:00", "40", "Garden"),
]
SECOND = [
    ("a", "c2", "2024-01-01 00:00:00", "11", "Toys"),
    ("b", "c1", "2024-01-02 00:00:00", "99", "Books"),
    ("c", "c2", "2024-01-04 00:00:00", "-1", "Music"),
    ("e", "c3", "2024-01-05 00:00:00", "50", "Books"),
    ("e", "c3", "2024-01-05 00:00:00", "50", "Books"),
]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_batches_equal_one_batch_and_retries_change_nothing(spark, scratch_dir):
    store = Store(
        spark,
        TRANSACTION_RULES,
        f"{scratch_dir}/silver",
        [Rollup(f"{scratch_dir}/by_customer", ["customer_id"]), Rollup(f"{scratch_dir}/by_category", ["category"])],
    )
    first, second = transaction_records(spark, FIRST), transaction_records(spark, SECOND)
    store.apply(first, 0)
    store.apply(second, 1)
    store.apply(second, 1)
    everything = silver.silver_transactions(first.unionByName(second))
    assert rows(store.silver()) == rows(everything)
    assert rows(store.rollup(store.rollups[0])) == rows(rollups.customer_totals(everything))
    assert rows(store.rollup(store.rollups[1])) == rows(rollups.category_totals(everything))
    ids = {r[0] for r in rows(store.silver())}
    assert ids == {"a", "b", "d", "e"}


def test_profile_batches(spark, scratch_dir):
    first = profile_records(spark, [("1", "A", "B", "a@x", "2024-01-01"), ("2", "C", "D", "c@x", "2024-01-01")])
    second = profile_records(spark, [("1", "A", "B", "null", "2024-02-01"), ("3", "E", "F", "e@x", "2024-01-01")])
    store = Store(spark, PROFILE_RULES, f"{scratch_dir}/psilver")
    store.apply(first, 0)
    store.apply(second, 1)
    assert rows(store.silver()) == rows(silver.silver_profiles(first.unionByName(second)))
    assert {r[0] for r in rows(store.silver())} == {"2", "3"}


def test_batches_never_touch_each_other_and_compaction_changes_nothing(spark, scratch_dir):
    totals = Rollup(f"{scratch_dir}/by_customer", ["customer_id"])
    store = Store(spark, TRANSACTION_RULES, f"{scratch_dir}/silver", [totals])
    store.apply(transaction_records(spark, FIRST), 0)
    first = sorted(os.listdir(f"{scratch_dir}/silver/batch=0"))
    store.apply(transaction_records(spark, SECOND), 1)
    store.apply(transaction_records(spark, [("a", "c9", "2024-01-09 00:00:00", "7", "Zoo")]), 2)
    assert sorted(os.listdir(f"{scratch_dir}/silver/batch=0")) == first
    before = rows(store.silver()), rows(store.rollup(totals))
    store.compact()
    assert (rows(store.silver()), rows(store.rollup(totals))) == before
    assert "base=1" in os.listdir(f"{scratch_dir}/silver")
    store.apply(transaction_records(spark, [("a", "c9", "2024-01-09 00:00:00", "7", "Zoo")]), 2)
    assert (rows(store.silver()), rows(store.rollup(totals))) == before


def test_first_batches_without_rows_or_without_valid_rows(spark, scratch_dir):
    totals = Rollup(f"{scratch_dir}/by_customer", ["customer_id"])
    store = Store(spark, TRANSACTION_RULES, f"{scratch_dir}/silver", [totals])
    store.apply(transaction_records(spark, FIRST).where("false"), 0)
    store.apply(transaction_records(spark, [("a", "c1", "2024-01-01 00:00:00", "-5", "Aaa")]), 1)
    assert rows(store.silver()) == rows(store.rollup(totals)) == []
    store.apply(transaction_records(spark, FIRST), 2)
    assert rows(store.rollup(totals)) == [("c1", 30.0), ("c2", 30.0), ("c3", 40.0)]


def test_a_stop_during_a_write_is_made_good_by_the_retry(spark, scratch_dir):
    store = Store(spark, TRANSACTION_RULES, f"{scratch_dir}/silver")
    for batch, records in enumerate([FIRST, SECOND]):
        os.makedirs(f"{scratch_dir}/silver/batch={batch}/_temporary/0")  # as a stopped write leaves it
        store.silver().count()
        store.apply(transaction_records(spark, records), batch)
    assert rows(store.silver()) == rows(silver.silver_transactions(transaction_records(spark, FIRST + SECOND)))


def test_files_of_one_batch_update_the_tables_one_after_the_other(spark, scratch_dir):
    # Made-up files: a correction that wins, one that fails and hides its id, and a record that changes nothing.
    files = [FIRST, SECOND, [("a", "c9", "2024-01-09 00:00:00", "7", "Zoo"), ("b", "c9", "2024-01-09 00:00:00", "7", "Art")]]
    times = [ARRIVED + datetime.timedelta(minutes=m) for m in range(3)]
    landed = reduce(DataFrame.unionByName, (transaction_records(spark, f).withColumn("landed", F.lit(t)) for f, t in zip(files, times)))
    totals = Rollup(f"{scratch_dir}/by_customer", ["customer_id"])
    store = Store(spark, TRANSACTION_RULES, f"{scratch_dir}/silver", [totals])
    old = [("d", "c4", "2024-01-04 00:00:00", "41", "Zoo")]
    store.apply(transaction_records(spark, old), 0)
    store.apply(landed, 1)
    for i, time in enumerate(times):
        want = silver.silver_transactions(transaction_records(spark, sum(files[: i + 1], old)))
        assert rows(store.silver(after=(1, time))) == rows(want)
        assert rows(store.rollup(totals, after=(1, time))) == rows(rollups.customer_totals(want))
    assert rows(store.rollup(totals)) == rows(rollups.customer_totals(want))
