"""Intermediate tables in the cluster's shared checkpoint folder."""

import uuid

from pyspark.sql import DataFrame

from ledgerlake.sources.tables import checkpoint_dir


def unused_name(df: DataFrame) -> str:
    """A column name that ``df`` does not have."""
    return "_" + max(df.columns, key=len, default="")


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back, so that later steps survive lost executors and do
    not repeat the work before it."""
    path = f"{checkpoint_dir(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
