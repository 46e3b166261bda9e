from pyspark.sql import functions as F

from ledgerlake.llm import sharding
from tests.conftest import data_dir


def test_every_document_has_one_shard_within_the_limit(spark, scratch_dir):
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "text")
    sharding.write_shards(documents, f"{scratch_dir}/out", 100_000)
    back = spark.read.schema("doc_id long, text string, shard_bytes long, shard_docs long, shard string").parquet(f"{scratch_dir}/out")
    assert back.select("doc_id", "text").exceptAll(documents).isEmpty() and back.count() == documents.count()
    shards = back.groupBy("shard").agg(
        F.sum(F.octet_length("text")).alias("real"), F.max("shard_bytes").alias("said"), F.count("*").alias("n"), F.max("shard_docs").alias("docs")
    ).collect()
    assert all(s["real"] == s["said"] and s["n"] == s["docs"] and (s["real"] <= 100_000 or s["n"] == 1) for s in shards)
    names = sorted(s["shard"][2:] for s in shards)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))


def test_shards_hold_whole_documents(spark):
    source = data_dir("sf0.001")
    documents = spark.read.parquet(f"{source}/documents.parquet")
    written = spark.read.parquet(*sharding.document_shards(spark, source).inputFiles())
    assert written.select(documents.columns).exceptAll(documents).isEmpty() and written.count() == documents.count()


def test_odd_rows(odd_documents, no_documents):
    placed = sharding.assign_shards(odd_documents.unionByName(odd_documents), 50).collect()
    assert len(placed) == 18 and all(r["shard"] for r in placed)
    assert sharding.assign_shards(no_documents, 50).count() == 0
