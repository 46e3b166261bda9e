"""Landing, table write modes, partitioned round trips and the text-file reader."""

import os

import pytest
from pyspark.errors import AnalysisException

from ledgerlake.plans.storage import delivered_lines, land_lines, land_text_files, read_landed, read_text_landing
from ledgerlake.schema import SILVER_TRANSACTION_SCHEMA
from ledgerlake.sources.partition_files import partition_folder
from ledgerlake.sources.tables import read_partitioned, read_table, write_append, write_overwrite, write_partitioned
from tests.helpers import lines_df

FILES = {
    "landing/profiles/2024-07-01/a.csv": ["\ufeffcustomer_id,first_name,last_name,email,signup_date", "1,A,B,a@x,2024-01-01", ""],
    "landing/transactions/2024-07-01/b.csv": ["transaction_id,customer_id,transaction_date,amount,category", "t1,1,2024-01-01 00:00:00,5, Toys "],
}


def test_landing_is_create_only(spark, scratch_dir):
    plines = lines_df(spark, {k: v for k, v in FILES.items() if "profiles" in k})
    tlines = lines_df(spark, {k: v for k, v in FILES.items() if "transactions" in k})
    target = land_lines(delivered_lines(plines, tlines), f"{scratch_dir}/raw", "b1")
    landed = sorted(tuple(r) for r in read_landed(spark, target).collect())
    assert len(landed) == 5
    assert ("profiles", "landing/profiles/2024-07-01/a.csv", 1, FILES["landing/profiles/2024-07-01/a.csv"][0]) in landed
    with pytest.raises(AnalysisException):
        land_lines(delivered_lines(plines, tlines), f"{scratch_dir}/raw", "b1")
    assert sorted(tuple(r) for r in read_landed(spark, target).collect()) == landed
    land_lines(delivered_lines(plines, tlines), f"{scratch_dir}/raw", "b2")


def test_overwrite_and_append(spark, scratch_dir):
    df = spark.createDataFrame([("1", 2.5), ("2", None)], "k string, v double")
    path = f"{scratch_dir}/t"
    write_overwrite(df, path)
    write_overwrite(df, path)
    assert read_table(spark, path).count() == 2
    write_append(df, path)
    assert read_table(spark, path).count() == 4
    assert read_table(spark, path).schema["v"].dataType.typeName() == "double"


def test_partitioned_round_trip_keeps_text(spark, scratch_dir):
    rows = [
        ("t1", "1", "d", 1.0, "c", False, "2024", "03", "05"),
        ("t2", "1", "d", 1.0, "c", False, "2024", "9", "05T06:07:08"),
        ("t3", "1", "d", 1.0, "c", False, "15", "01", "2023"),
        ("t4", "1", "d", 1.0, "c", False, "2024", "03", ""),
        ("t5", "1", "d", 1.0, "c", False, "2024", "a/b", "x=y"),
    ]
    df = spark.createDataFrame(rows, SILVER_TRANSACTION_SCHEMA)
    path = f"{scratch_dir}/p"
    write_partitioned(df, path, ["year", "month", "day"])
    write_partitioned(df, path, ["year", "month", "day"])
    back = read_partitioned(spark, path, SILVER_TRANSACTION_SCHEMA, ["year", "month", "day"])
    assert sorted(tuple(r) for r in back.collect()) == sorted(rows)
    assert os.path.isdir(f"{path}/year=2024/month=03/day=05")


def test_partition_folders_have_spark_names_and_hold_one_file_each(spark, scratch_dir):
    values = ["", "a b", "é", *map(chr, range(1, 128))]
    df = spark.createDataFrame([(n, v) for n, v in enumerate(values)], "n int, v string")
    df.write.partitionBy("v").parquet(f"{scratch_dir}/spark")
    names = sorted(name for name in os.listdir(f"{scratch_dir}/spark") if "=" in name)
    assert sorted(partition_folder("v", v) for v in values) == names
    write_partitioned(df, f"{scratch_dir}/own", ["v"])
    assert sorted(name for name in os.listdir(f"{scratch_dir}/own") if "=" in name) == names
    assert {len(os.listdir(f"{scratch_dir}/own/{name}")) for name in names} == {1}
    back = read_partitioned(spark, f"{scratch_dir}/own", df.schema, ["v"])
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_reading_many_folders_needs_no_partition_discovery(spark, scratch_dir, capsys):
    df = spark.createDataFrame([("1", "+%2B 5"), ("2", "%")], "k string, v string")
    write_partitioned(df, f"{scratch_dir}/v=1/p", ["v"])
    back = read_partitioned(spark, f"{scratch_dir}/v=1/p", df.schema, ["v"])
    assert sorted(map(tuple, back.collect())) == [("1", "+%2B 5"), ("2", "%")]
    back.explain()
    assert "PartitionFilters: []" in (plan := capsys.readouterr().out) and "ReadSchema: struct<k:string>" in plan
    assert back.where("v = '%'").count() == 1


def test_partitioned_write_of_no_rows_empties_the_folder(spark, scratch_dir):
    df = spark.createDataFrame([("1", None), ("2", "")], "k string, v string")
    for rows, count in ((df, 2), (df.where("k = '3'"), 0)):
        write_partitioned(rows, f"{scratch_dir}/p", ["v"])
        assert read_partitioned(spark, f"{scratch_dir}/p", df.schema, ["v"]).count() == count


def test_text_landing_round_trip_is_exact(spark, scratch_dir):
    # Made-up delivered files with a byte-order mark, blank and padded lines, quotes,
    # Unicode, a repeated header and a file of one line.
    files = {
        "landing/transactions/2024-07-01/a.csv": [
            "\ufefftransaction_id,customer_id,transaction_date,amount,category",
            "t1,1,2024-07-01 00:00:00,5,\u3000Toys\u00a0",
            "",
            "   ",
            't2,1,2024-07-01 00:00:00,"1,5",Caf\u00e9',
            "transaction_id,customer_id,transaction_date,amount,category",
            "t3 , 2 , x , y , z ,extra",
        ],
        "landing/transactions/2024-07-01/a_retry1.csv": ["h"],
    }
    tlines = lines_df(spark, files)
    plines = tlines.limit(0)
    both = delivered_lines(plines, tlines)
    target = land_text_files(both, f"{scratch_dir}/raw_text", "b1")
    got = sorted(tuple(r) for r in read_text_landing(spark, target).collect())
    assert got == sorted(tuple(r) for r in both.collect())
    with pytest.raises(AnalysisException):
        land_text_files(both, f"{scratch_dir}/raw_text", "b1")


def test_text_landing_spreads_a_large_file_over_parts(spark, scratch_dir):
    # One made-up file with most of the lines, beside two small ones.
    files = {
        "landing/transactions/2024-07-02/big.csv": ["h"] + [f"t{i},c,2024-07-02,{i},Books" for i in range(3000)],
        "landing/transactions/2024-07-02/small.csv": ["h", "t,c,d,1,x"],
        "landing/transactions/2024-07-03/tiny.csv": ["\ufeffh"],
    }
    tlines = lines_df(spark, files)
    both = delivered_lines(tlines.limit(0), tlines)
    target = land_text_files(both, f"{scratch_dir}/raw_text", "b1", tasks=6)
    big = [d for d in os.listdir(f"{target}/source=transactions") if "big.csv" in d][0]
    parts = [f for f in os.listdir(f"{target}/source=transactions/{big}") if f.startswith("part-") and f.endswith(".txt")]
    assert len(parts) > 1
    got = sorted(tuple(r) for r in read_text_landing(spark, target).collect())
    assert got == sorted(tuple(r) for r in both.collect())
