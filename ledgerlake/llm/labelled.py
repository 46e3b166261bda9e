"""Training samples for the classifiers."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of all, chosen by a hash of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_sample(documents: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text``, ``n_chars`` and ``label`` (0 or 1) of at most ``per_class`` documents of each
    class, none of them held out.  The documents are those with the lowest hashes of their id.

    The list of chosen ids is bounded by ``per_class``, so it can be broadcast."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).alias("label"))
    chosen = reduce(
        DataFrame.unionByName,
        [known.where(F.col("label") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)],
    )
    return documents.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id").drop("doc_id")
