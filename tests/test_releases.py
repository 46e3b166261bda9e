"""Tables are replaced in one step, and those of one release together."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgerlake.sources.files import create_text
from ledgerlake.sources.tables import read_table, release, write_append, write_overwrite


def stopping(df):
    """A table whose last row ends the job."""
    return df.withColumn("v", F.when(F.col("v") == 9, F.raise_error(F.lit("stopped"))).otherwise(F.col("v")))


def values(spark, path):
    return sorted(r["v"] for r in read_table(spark, path).collect())


def test_a_stopped_overwrite_leaves_the_old_rows(spark, scratch_dir):
    path = f"{scratch_dir}/lake/t"
    write_overwrite(spark.range(10).select(F.col("id").alias("v")), path)
    reader = read_table(spark, path)
    with pytest.raises(PySparkException):
        write_overwrite(stopping(spark.range(10).select(F.col("id").alias("v"))), path)
    assert values(spark, path) == list(range(10))
    write_overwrite(spark.range(3).select(F.col("id").alias("v")), path)
    assert values(spark, path) == [0, 1, 2] and reader.count() == 10
    write_append(spark.range(3, 5).select(F.col("id").alias("v")), path)
    assert values(spark, path) == [0, 1, 2, 3, 4]


def test_tables_of_one_release_change_together(spark, scratch_dir):
    root = f"{scratch_dir}/lake"
    old, new = (spark.range(n).select(F.col("id").alias("v")) for n in (2, 10))
    release(spark, root, {"a": old, "b": old, "other": old})
    with pytest.raises(PySparkException):
        release(spark, root, {"a": new, "b": stopping(new)})
    assert values(spark, f"{root}/a") == values(spark, f"{root}/b") == [0, 1]
    release(spark, root, {"a": new, "b": new})
    assert len(values(spark, f"{root}/a")) == len(values(spark, f"{root}/b")) == 10 and values(spark, f"{root}/other") == [0, 1]


def test_an_unfinished_release_file_does_not_count(spark, scratch_dir):
    root = f"{scratch_dir}/lake"
    write_overwrite(spark.range(1).select(F.col("id").alias("v")), f"{root}/a")
    assert not create_text(spark, f"{root}/releases/000000000001", "taken")
    assert create_text(spark, f"{root}/releases/000000000002", '{"a": "versions/a/half')
    assert values(spark, f"{root}/a") == [0]
    write_overwrite(spark.range(2).select(F.col("id").alias("v")), f"{root}/a")
    assert values(spark, f"{root}/a") == [0, 1]
