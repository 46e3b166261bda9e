"""Passages of benchmark items in training documents, also with words replaced.

Two texts share a passage when 13 words in a row of one stand against 13 of the other and at
least 11 of them agree.  Fixed masks choose seven words of a stretch and ignore the others, so a
replaced word spoils only the stretches that choose it: whichever two of 13 words differ, at
least one mask still fits somewhere.  Hashes of the chosen words are joined, and each hit is
checked word by word on both sides of it.

An item of 8 to 12 words has to agree as a whole but for a fifth of its words, and a shorter one in
every word.  Each such length has masks of its own, which fit whichever of these words differ; they
are looked for only if the benchmark has items of that length.  Null and empty texts share nothing, and repeated rows give the same result once.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.staging import unused_name
from ledgerlake.llm.text import chunks, mix, words
from ledgerlake.sources.tables import read_source

PASSAGE = 13
AGREEMENT = 0.8
#: Shorter items must agree in every word.
LEAST_EDITED = 8
#: 1 is a chosen word, 0 an ignored one.
MASKS = ("11110111", "1110110011", "11010010111")


def _short_masks() -> Iterator[tuple[int, int, str]]:
    """Length of the item, first chosen word and mask, for items shorter than a passage.

    The words are dealt into two parts more than words may differ, so two parts are always intact;
    there is a mask for every two parts."""
    for length in range(1, PASSAGE):
        parts = 2 + (length - math.ceil(AGREEMENT * length) if length >= LEAST_EDITED else 0)
        for two in combinations(range(parts), 2):
            mask = "".join("01"[k % parts in two] for k in range(length))
            yield length, mask.index("1"), mask.strip("0")


SHORT_MASKS = tuple(_short_masks())
_FILTER_BITS = 22
_REACH = PASSAGE - 1
_AROUND = _REACH + max(map(len, MASKS)) + _REACH


def seeds(texts: list[str | None], sought: set[int] | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each mask: the length of the items it is for (0 for any); the text, first word and hash of
    every stretch; and all words as 16-bit numbers above 0, with ``_AROUND`` zeros around each text,
    from where the contexts are cut.

    Masks for short items go over whole texts with items of the ``sought`` lengths.  Without it, the
    texts are the items."""
    document, word = words(texts)
    size = np.bincount(document, minlength=len(texts))
    nth = np.arange(len(word)) - (np.cumsum(size) - size)[document]
    padded = np.zeros(len(word) + _AROUND * (len(texts) + 1), np.uint16)
    place = np.arange(len(word)) + _AROUND * (document + 1)
    padded[place] = (word >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
    lengths = {0, *(set(size.tolist()) if sought is None else sought)}
    for number, (length, first, mask) in enumerate([*((0, 0, m) for m in MASKS), *SHORT_MASKS]):
        if length not in lengths:
            continue
        n = max(len(word) - len(mask) + 1, 0)
        total = np.full(n, number, np.uint64)
        for k, chosen in enumerate(mask):
            if chosen == "1":
                total = total * np.uint64(0x9E3779B97F4A7C15) + word[k : k + n]
        whole = np.flatnonzero(document[:n] == document[len(mask) - 1 :][:n])
        if length and sought is None:
            whole = whole[(size[document[whole]] == length) & (nth[whole] == first)]
        yield length, document[whole], place[whole], mix(total[whole]), padded


def _seed_rows(id_column: str, kept: np.ndarray | None = None, sought: set[int] | None = None):
    """Rows of (id, hash, context, length) for every stretch whose hash ``kept`` may hold.  Of
    stretches that must agree in every word, one of a kind in each text is enough."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch[id_column].to_numpy()
            for part in chunks(texts):
                for length, document, place, key, padded in seeds(texts[part], sought):
                    if kept is not None:
                        rows = np.flatnonzero(kept[key >> np.uint64(64 - _FILTER_BITS)])
                        document, place, key = document[rows], place[rows], key[rows]
                    if 0 < length < LEAST_EDITED:
                        rows = np.unique(mix(key + document.astype(np.uint64)), return_index=True)[1]
                        document, place, key = document[rows], place[rows], key[rows]
                    context = padded[(place - _REACH)[:, None] + np.arange(_AROUND)]
                    yield pd.DataFrame({id_column: ids[part][document], "key": key.view(np.int64), "context": [c.tobytes() for c in context], "length": length})

    return run


def agreement(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The most words that agree in one passage, for rows of contexts (training, benchmark); 0
    where that is too few."""
    sums = np.cumsum(np.pad((first == second) & (second > 0), ((0, 0), (1, 0))), 1)
    best = (sums[:, PASSAGE:] - sums[:, :-PASSAGE]).max(1)
    length = np.minimum((second > 0).sum(1), PASSAGE)
    return np.where(best >= np.where(length < LEAST_EDITED, 1, AGREEMENT) * length, best, 0)


def _agreements(first: pd.Series, second: pd.Series) -> pd.Series:
    a, b = (np.frombuffer(b"".join(s), np.uint16).reshape(-1, _AROUND) for s in (first, second))
    return pd.Series(agreement(a, b))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and the number of ``words_shared`` in the best passage, for every
    document and item that share one.

    The hashes of the items first mark slots of a filter.  Its size is fixed whatever the size of
    the benchmark, so it can go to every task; it only spares the join most training hashes."""
    schema = "long, key long, context binary, length int"
    items = benchmark.select("item_id", "text").mapInPandas(_seed_rows("item_id"), f"item_id {schema}")
    slots = items.select(F.shiftrightunsigned("key", 64 - _FILTER_BITS).cast("int").alias("slot"), "length").distinct().toPandas()
    kept = np.zeros(1 << _FILTER_BITS, bool)
    kept[slots["slot"].to_numpy(np.int64)] = True
    hits = documents.select("doc_id", "text").mapInPandas(_seed_rows("doc_id", kept, set(slots["length"].tolist())), f"doc_id {schema}").drop("length")
    found = hits.join(items.withColumnRenamed("context", "item_context").distinct(), "key")
    return (
        found.select("doc_id", "item_id", F.pandas_udf(_agreements, "int")("context", "item_context").alias("words_shared"))
        .where("words_shared > 0").groupBy("doc_id", "item_id").agg(F.max("words_shared").alias("words_shared"))
    )


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that shares a passage with a benchmark item, with the item."""
    return benchmark_overlaps(read_source(spark, source_dir, "documents"), read_source(spark, source_dir, "benchmark"))


def without_benchmarks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, with all their columns.

    They are told apart by a hash of the text, since a doc_id can be null or repeat with other texts."""
    text, key = F.xxhash64("text"), unused_name(documents)
    shared = benchmark_overlaps(documents.select(text.alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias(key))
    return documents.join(shared, text == F.col(key), "left_anti").select(documents.columns)
