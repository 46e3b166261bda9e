"""Raw landing and table write modes: create-only, overwrite, append and partitioned."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.plans import daily
from ledgerlake.schema import (
    DATE_PARTS,
    PROFILES,
    RAW_LINES_SCHEMA,
    SILVER_PROFILE_SCHEMA,
    SILVER_TRANSACTION_SCHEMA,
    TRANSACTIONS,
)
from ledgerlake.sources.text_files import read_text_lines
from ledgerlake.sources.tables import (
    new_run_dir,
    read_partitioned,
    read_table,
    write_append,
    write_overwrite,
    write_partitioned,
)


def delivered_lines(profile_lines: DataFrame, transaction_lines: DataFrame) -> DataFrame:
    """Both sources' lines, unchanged, labelled by source."""

    def label(df: DataFrame, source: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), "file_path", "line_no", "line")

    return label(profile_lines, PROFILES).unionByName(label(transaction_lines, TRANSACTIONS))


def land_lines(lines: DataFrame, raw_root: str, batch_id: str, mode: str = "errorifexists") -> str:
    """Land lines create-only under ``<raw_root>/batch_id=<batch_id>``, partitioned by source.
    Landing into a target that already holds data fails and leaves it unchanged."""
    target = f"{raw_root.rstrip('/')}/batch_id={batch_id}"
    lines.write.mode(mode).partitionBy("source").parquet(target)
    return target


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(RAW_LINES_SCHEMA).parquet(target).select(*RAW_LINES_SCHEMA.fieldNames())


def raw_landing(
    spark: SparkSession,
    source_dir: str,
    raw_root: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Land every delivered profile and transaction file in the raw area, unchanged."""
    raw_root = raw_root or f"{new_run_dir(spark, 'raw_landing')}/raw"
    batch_id = batch_id or uuid.uuid4().hex
    lines = delivered_lines(daily.profile_lines(spark, source_dir), daily.transaction_lines(spark, source_dir))
    return read_landed(spark, land_lines(lines, raw_root, batch_id))


TEXT_PARTITIONS = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("file_path", T.StringType())]
)


def land_text_files(lines: DataFrame, raw_root: str, batch_id: str, tasks: int | None = None) -> str:
    """Land each delivered file as text, create-only, under
    ``<raw_root>/batch_id=<batch_id>/source=<source>/file_path=<delivered path>/``.

    Lines are range-partitioned on (source, file, line number) and sorted the same way, so
    every part file holds a contiguous run of one file's lines and the parts of a file
    follow its line order by task number.  A file holding a large share of all lines is
    spread over several tasks instead of one."""
    target = f"{raw_root.rstrip('/')}/batch_id={batch_id}"
    tasks = tasks or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("source"), F.col("file_path"), F.col("line_no")]
    (
        lines.repartitionByRange(tasks, *order)
        .sortWithinPartitions(*order)
        .select("source", "file_path", "line")
        .write.mode("errorifexists")
        .partitionBy("source", "file_path")
        .text(target)
    )
    return target


def read_text_landing(spark: SparkSession, target: str) -> DataFrame:
    """Landed text files back as lines with their delivered path and line number: a
    delivered file's parts are taken in task order and numbered on from each other."""
    parts = read_text_lines(
        spark, target, path_column="text_file", line_sep="\n", partitions=TEXT_PARTITIONS
    ).withColumn("_part", F.regexp_extract(F.col("text_file"), r"part-([0-9]+)", 1).cast("long"))
    sizes = parts.groupBy("source", "file_path", "_part").agg(F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("source", "file_path").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        "source", "file_path", "_part", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_offset")
    )
    return parts.join(offsets, ["source", "file_path", "_part"]).select(
        "source",
        "file_path",
        (F.col("_offset") + F.col("line_no")).cast("int").alias("line_no"),
        "line",
    )


def raw_text_landing(
    spark: SparkSession,
    source_dir: str,
    raw_root: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Land every delivered file as a text file and read the landing back as lines."""
    raw_root = raw_root or f"{new_run_dir(spark, 'raw_text_landing')}/raw_text"
    lines = delivered_lines(daily.profile_lines(spark, source_dir), daily.transaction_lines(spark, source_dir))
    return read_text_landing(spark, land_text_files(lines, raw_root, batch_id or uuid.uuid4().hex))


def table_overwrite(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create the silver transaction table, overwrite it with the same rows, read it back."""
    path = f"{out_dir or new_run_dir(spark, 'table_overwrite')}/silver_transactions"
    rows = daily.silver_transaction_rows(spark, source_dir)
    write_overwrite(rows, path)
    write_overwrite(rows, path)
    return read_table(spark, path)


def table_append(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Create the silver profile table, append the same rows again, read it back."""
    path = f"{out_dir or new_run_dir(spark, 'table_append')}/silver_profile"
    rows = daily.silver_profile_rows(spark, source_dir)
    write_append(rows, path)
    write_append(rows, path)
    return read_table(spark, path, SILVER_PROFILE_SCHEMA)


def silver_transactions_partitioned(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write silver transactions partitioned by year, month and day; read them back with
    partition values as exact text."""
    path = f"{out_dir or new_run_dir(spark, 'silver_partitioned')}/silver_transactions"
    write_partitioned(daily.silver_transaction_rows(spark, source_dir), path, DATE_PARTS)
    return read_partitioned(spark, path, SILVER_TRANSACTION_SCHEMA, DATE_PARTS)


def spending_after_profile_rerun(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The spending query after the silver profile job appended its rows twice."""
    profiles = table_append(spark, source_dir, out_dir)
    return daily.spending_with_profile_table(profiles, daily.silver_transaction_rows(spark, source_dir))
