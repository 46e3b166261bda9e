"""Kept tables read few folders; named tables are replaced whole."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.plans import database
from ledgerlake.sources.batches import FAN, BatchTable
from ledgerlake.sources.catalog import create_database, replace_named_table
from tests.helpers import lines_df


def test_folders_read_grow_with_the_logarithm_of_the_batches(spark, scratch_dir):
    table = BatchTable(spark, f"{scratch_dir}/t", T.StructType([T.StructField("v", T.LongType())]))
    combine = lambda rows: rows.agg(F.sum("v").alias("v"))
    read = []
    for batch in range(FAN * FAN + 3):
        table.merge(batch, combine)
        read.append(len(table.folders(before=batch)))
        table.write(spark.range(batch, batch + 1).select(F.col("id").alias("v")).coalesce(1), batch)
    assert max(read[: FAN + 1]) <= FAN and max(read) <= 2 * FAN - 1 and read[FAN * FAN] == 1
    for before in (5, FAN, FAN * FAN - 1, FAN * FAN + 3):
        assert table.read(before=before).agg(F.sum("v")).first()[0] == sum(range(before))
    again = BatchTable(spark, table.path, table.schema)
    again.merge(FAN, combine)  # a batch that runs again finds the same rows before it
    assert again.read(before=FAN).agg(F.sum("v")).first()[0] == sum(range(FAN))


def test_a_table_without_batches_costs_no_join(spark, scratch_dir, capsys):
    table = BatchTable(spark, f"{scratch_dir}/t", T.StructType([T.StructField("v", T.LongType())]))
    assert table.read().schema == table.schema and table.read().count() == 0
    table.read().join(spark.range(5).withColumnRenamed("id", "v"), "v", "left_semi").explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Exchange" not in plan


def test_a_stopped_write_leaves_the_named_table(spark):
    create_database(spark, "shop")
    replace_named_table(spark.range(3), "shop", "t")
    with pytest.raises(PySparkException):
        replace_named_table(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id")), "shop", "t")
    assert spark.table("shop.t").count() == 3
    replace_named_table(spark.range(5), "shop", "t")
    assert spark.sql("SELECT count(*) FROM shop.t").first()[0] == 5
    replace_named_table(spark.range(2).select(F.col("id").alias("other")), "shop", "t")
    assert spark.table("shop.t").columns == ["other"]


def test_the_daily_job_replaces_the_tables_of_a_database(spark):
    # Made-up landed files of one customer.
    profiles = lines_df(spark, {"p.csv": ["h", "1,A,B,a@example.com,2024-01-02"]})
    for amounts in ((5, 6), (7,)):
        lines = [f"t{a},1,2024-07-01 00:00:00,{a},Toys" for a in amounts]
        database.refresh_database(spark, profiles, lines_df(spark, {"t.csv": ["h", *lines]}), "daily")
        assert spark.table("daily.customer_spending").first()["total_spending"] == sum(amounts)
        assert spark.table("daily.silver_transactions").count() == len(amounts)
