"""Shards of bounded size by extendible hashing.

A document belongs to the shard whose bits begin the hash of its id.  The directory starts with
one shard; each round splits only the shards over the limit, on one more bit, until all fit.  Only
ids and sizes take part; the texts move once, when the shards are written.

Two cases can exceed the limit, because no bit separates them: a document that is larger by
itself, and rows that share a doc_id.  Null and empty texts count as 0 bytes but have a shard.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.staging import stage
from ledgerlake.sources.tables import new_run_dir, read_source

HASH_BITS = 64
SHARD_BYTES = 16 << 20


def _bits(hash_column: Column | str = "hash") -> Column:
    """The hash as text of 64 binary digits."""
    return F.lpad(F.bin(hash_column), HASH_BITS, "0")


def shard_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """``shard``, ``bytes`` and ``n_docs`` of every shard, for rows of (hash, bytes).

    Sizes are first added up per hash prefix of the depth at which an even spread would fill a
    shard with hundreds of prefixes, so each round works on few rows; only shards that are still
    too large at that depth go back to single hashes."""
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    depth = min(HASH_BITS, max(1, (total // limit + 1).bit_length() + 8))
    done, bits = None, 0
    open_ = stage(sizes.groupBy(F.substring(_bits(), 1, depth).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n_docs")), "shard-cells")
    while True:
        shards = open_.groupBy(F.substring("cell", 1, bits).alias("shard")).agg(F.sum("bytes").alias("bytes"), F.sum("n_docs").alias("n_docs"))
        fits = F.col("bytes") <= limit
        if bits == HASH_BITS:
            fits = F.lit(True)
        shards = stage(shards.withColumn("fits", fits), "shards")
        done = shards.where("fits").drop("fits") if done is None else done.unionByName(shards.where("fits").drop("fits"))
        large = shards.where("not fits").select("shard")
        if large.isEmpty():
            return done
        open_ = open_.join(large, F.substring("cell", 1, bits) == F.col("shard"), "left_semi")
        bits += 1
        if bits > depth:
            depth = HASH_BITS
            cells = sizes.select(_bits().alias("cell"), "bytes").join(large, F.substring("cell", 1, bits - 1) == F.col("shard"), "left_semi")
            open_ = stage(cells.groupBy("cell").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n_docs")), "shard-cells")


def assign_shards(documents: DataFrame, limit: int) -> DataFrame:
    """``documents`` with their ``shard`` (0b and its bits), ``shard_bytes`` and ``shard_docs``.

    The directory is looked up once for each depth that occurs in it.  It has few rows next to the
    documents, so Spark joins it without moving them unless it outgrows the session's limit."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    sizes = stage(documents.select(F.xxhash64("doc_id").alias("hash"), size.alias("bytes")), "shard-sizes")
    directory = stage(shard_directory(sizes, limit), "shard-directory")
    depths = sorted(r[0] for r in directory.select(F.length("shard")).distinct().collect())
    placed = documents.withColumn("_bits", _bits(F.xxhash64("doc_id")))
    for depth in depths:
        level = directory.where(F.length("shard") == depth).select(F.col("shard").alias("_key"), F.struct("shard", "bytes", "n_docs").alias(f"_at_{depth}"))
        placed = placed.join(level, F.substring("_bits", 1, depth) == F.col("_key"), "left").drop("_key")
    found = F.coalesce(*(F.col(f"_at_{d}") for d in depths)) if depths else F.lit(None).cast("struct<shard:string,bytes:bigint,n_docs:bigint>")
    return placed.withColumn("_at", found).select(
        *(F.col(c) for c in documents.columns), F.concat(F.lit("0b"), "_at.shard").alias("shard"), F.col("_at.bytes").alias("shard_bytes"), F.col("_at.n_docs").alias("shard_docs")
    )


def write_shards(documents: DataFrame, out_dir: str, limit: int = SHARD_BYTES) -> None:
    """Write one folder per shard below ``out_dir``, each with one file of its documents."""
    assign_shards(documents, limit).repartition("shard").write.partitionBy("shard").parquet(out_dir)


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document to its shard, and list from the shards where each one lies."""
    out_dir = new_run_dir(spark, "shards")
    write_shards(read_source(spark, source_dir, "documents"), out_dir)
    schema = "doc_id long, shard_bytes long, shard_docs long, shard string"
    return spark.read.schema(schema).parquet(out_dir).select("doc_id", "shard", "shard_bytes", "shard_docs")
