"""Tables as Parquet folders: create-only, overwrite, append and partitioned.

Paths are always given by the caller.  ``lake_root`` only supplies a default root for jobs
run without one: the session's ``ledgerlake.root`` setting, else a folder under the
session's warehouse directory, both of which a cluster points at shared storage.
"""

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.sources.files import child_names, create_text, path_exists
from ledgerlake.sources.partition_files import NO_VALUE, add_files
from ledgerlake.sources.releases import release, table_folder

__all__ = [
    "checkpoint_dir", "checkpointed", "child_names", "lake_root", "new_run_dir", "path_exists", "read_partitioned", "read_source",
    "read_table", "release", "write_append", "write_new", "write_overwrite", "write_partitioned",
]

ROOT_SETTING = "ledgerlake.root"


def lake_root(spark: SparkSession) -> str:
    root = spark.conf.get(ROOT_SETTING, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerlake"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str, root: str | None = None) -> str:
    """A fresh folder name for one run of a job, unique across runs."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root or lake_root(spark)}/runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's reliable checkpoint folder (``spark.checkpoint.dir``).  Only when the
    session names none is one set, under the lake root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc.setCheckpointDir(configured or f"{lake_root(spark)}/_checkpoints")
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back."""
    path = f"{checkpoint_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables (``<source_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def write_new(df: DataFrame, path: str) -> None:
    """Create-only write: fails, leaving the target untouched, if it already exists."""
    df.write.mode("errorifexists").parquet(path)


def write_overwrite(df: DataFrame, path: str) -> None:
    """Create the table if missing and replace its contents in one step: until the new rows are
    complete, and for good if the write fails, readers see the old ones.  The stored schema is the
    DataFrame's own.  Read it with ``read_table``."""
    root, _, name = path.rstrip("/").rpartition("/")
    release(df.sparkSession, root, {name: df})


def write_append(df: DataFrame, path: str) -> None:
    """Create the table if missing and add rows, never touching earlier rows."""
    df.write.mode("append").parquet(table_folder(df.sparkSession, path))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows that the table holds now."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_folder(spark, path))


def write_partitioned(df: DataFrame, path: str, columns: list[str]) -> None:
    """Replace the folder with one folder level per partition column, in order.

    Rows are rebalanced on the partition columns: adaptive execution splits a large
    partition value (a busy day) into tasks of the advisory size and packs small ones
    together, so each task writes few folders and no task holds a whole large day."""
    empty = df.limit(0).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    empty.partitionBy(*columns).parquet(path)
    # As texts, where NULL and '' share a folder.
    texts = df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns})
    add_files(texts.hint("rebalance", *columns).sortWithinPartitions(*columns), path, columns)
    create_text(df.sparkSession, f"{path}/_SUCCESS", "")


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, text_partitions: list[str]
) -> DataFrame:
    """Read a whole folder that has one level for each of ``text_partitions``, in order.

    Their values are taken from the file paths as exact text ('03' stays '03', and '' comes
    back as '').  Spark's own partition discovery takes time with the square of the number
    of folders, which very many day texts make hours; without it, a filter on these columns
    leaves out no folders, so read a single one by its own path."""
    data = T.StructType([field for field in schema if field.name not in text_partitions])
    files = spark.read.schema(data).option("recursiveFileLookup", "true").parquet(path)
    folders = F.split(F.col("_metadata.file_path"), "/")

    def value(column: str) -> Column:
        text = F.substring_index(F.element_at(folders, text_partitions.index(column) - len(text_partitions) - 1), "=", -1)
        for _ in range(2):  # escaped once in the folder's name, and once more in the path as a URI
            text = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
        return F.when(text != NO_VALUE, text).otherwise("").cast(schema[column].dataType).alias(column)

    return files.select(*(value(c) if c in text_partitions else F.col(c) for c in schema.fieldNames()))
