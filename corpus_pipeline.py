"""The corpus pipeline: raw documents in, token ids of clean and distinct ones out.

Each stage takes the documents that the stage before it kept, as read back from Parquet, and the
folder of the source tables, where it finds labels and benchmark items.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import decontamination, near_dedup, pieces, quality, toxicity
from ledgerlake.sources.tables import checkpoint_dir, read_source


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of low quality."""
    return quality.of_quality(docs, read_source(spark, sf_dir, "labels"), read_source(spark, sf_dir, "documents"))


def civil_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out toxic documents."""
    return toxicity.without_toxic(docs, read_source(spark, sf_dir, "labels"), read_source(spark, sf_dir, "documents"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.one_of_each_group(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents with passages of benchmark items."""
    return decontamination.without_benchmarks(docs, read_source(spark, sf_dir, "benchmark"))


def tokenised_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents as piece ids."""
    return pieces.encoded(docs)


STAGES = [
    ("quality", good_documents),
    ("toxicity", civil_documents),
    ("near duplicates", distinct_documents),
    ("decontamination", unseen_documents),
    ("tokens", tokenised_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared checkpoint folder and read back."""
    docs = read_source(spark, sf_dir, "documents")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
