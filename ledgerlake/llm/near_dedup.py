"""Groups of near-duplicate documents by weighted MinHash (BagMinHash).

A document is the multiset of its runs of five words.  Two documents are linked when the
multisets overlap by 0.8 or more (the sum of the smaller counts over the sum of the larger), and
a group is everything that links connect.

Each run and weight range has a Poisson process of its own.  A range is twice as wide as the one
before, and a point falls on one of its whole weights; it counts if the document holds the run
that often.  The first counting point in each register is the same in two documents with a
probability equal to their overlap.  Registers are banded, documents that share a band are
candidates, and their real overlap decides.

Documents with the same words in the same order form one class before any comparison.  The
members of a band are compared with the one that shares most bands, which in a group of edited
copies is the text they stem from.  Where this leaves a band with members of different groups, an
exact search looks for links between them: with runs ordered by rarity, two documents that overlap
enough share one of their rarest runs, at places that leave room for the rest.  So no link is lost,
and large groups do not make all pairs.

Texts without words (null, empty, symbols only) match only texts that are equal, null counting as
empty.  Rows that repeat a doc_id count as one document.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected
from ledgerlake.llm.staging import stage, unused_name
from ledgerlake.llm.text import chunks, mix, shingles, words
from ledgerlake.sources.tables import read_source

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 25
ROWS = 5
_SLOT_BITS = 18
_DRAW = np.uint64(0x9E3779B97F4A7C15)


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers above 0 and up to 1 from 64-bit hashes."""
    return ((x >> np.uint64(11)).astype(float) + 1) / 2.0**53


def bag_minhash(document: np.ndarray, element: np.ndarray, weight: np.ndarray, n: int, registers: int) -> np.ndarray:
    """The first counting time in each register, one row for each of ``n`` documents.

    ``document``, ``element`` and ``weight`` list every element once per document."""
    ranges = np.frexp(np.maximum(weight - 1, 0).astype(float))[1] + 1
    nth = np.arange(ranges.sum()) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    owner, most = np.repeat(document, ranges), np.repeat(weight, ranges)
    low = np.where(nth == 0, 0, 1 << np.maximum(nth - 1, 0))
    width = np.maximum(low, 1)
    state = mix(np.repeat(element, ranges) + nth.astype(np.uint64) * _DRAW)
    time, best = np.zeros(len(owner)), np.full(n * registers, np.inf)
    while len(owner):
        state = state + _DRAW
        time = time - np.log(_uniform(mix(state))) / width
        place = mix(state ^ np.uint64(0xD6E8FEB86659FD93))
        counts = low + (place >> np.uint64(32)).astype(np.int64) % width < most
        register = (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % registers
        np.minimum.at(best, owner[counts] * registers + register[counts], time[counts])
        open_ = time < best.reshape(n, registers).max(1)[owner]
        owner, most, low, width, state, time = (a[open_] for a in (owner, most, low, width, state, time))
    return best.reshape(n, registers)


def _multiset(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, run of words and count, ordered by text and run."""
    document, run = shingles(texts, SHINGLE)
    order = np.lexsort((run, document))
    document, run = document[order], run[order]
    first = np.flatnonzero(np.r_[True, (document[1:] != document[:-1]) | (run[1:] != run[:-1])][: len(run)])
    return document[first], run[first], np.diff(np.append(first, len(run)))


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = batch["text"].tolist()
        for part in chunks(texts):
            own = [t or "" for t in texts[part]]
            document, word = words(own)
            key = np.zeros((len(own), 2), np.uint64)
            nth = np.arange(len(word)) - np.searchsorted(document, document)
            for k in (0, 1):
                np.add.at(key[:, k], document, mix(word + mix(nth.astype(np.uint64) * np.uint64(2) + np.uint64(k))))
            full = np.bincount(document, minlength=len(own)) > 0
            of, run, count = _multiset(own)
            times = bag_minhash(np.cumsum(full)[of] - 1, run, count, int(full.sum()), BANDS * ROWS)
            bands = np.zeros((int(full.sum()), BANDS), np.uint64)
            for r in range(ROWS):
                bands = mix(bands + times.view(np.uint64).reshape(-1, BANDS, ROWS)[:, :, r])
            listed = iter(bands.view(np.int64))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy()[part],
                "words": [f"{a:016x}{b:016x}" if f else t for (a, b), f, t in zip(key.tolist(), full, own)],
                "bands": [next(listed) if f else [] for f in full],
            })


def overlap(first: list[str | None], second: list[str | None]) -> np.ndarray:
    """The weighted overlap of the texts at the same positions of two lists; 0 without words."""
    n = len(first)
    document, run, count = _multiset([*first, *second])
    order = np.lexsort((run, document % n)) if n else document
    document, run, count = document[order], run[order], count[order]
    same = np.flatnonzero((run[1:] == run[:-1]) & (document[1:] % n == document[:-1] % n)) if n else document
    shared = np.bincount(document[same] % n, np.minimum(count[same], count[same + 1]), n) if n else np.zeros(0)
    return shared / np.maximum(np.bincount(document % max(n, 1), count, n) - shared, 1)


def _overlaps(first: pd.Series, second: pd.Series) -> pd.Series:
    a, b = first.tolist(), second.tolist()
    return pd.Series(np.concatenate([np.zeros(0), *(overlap(a[part], b[part]) for part in chunks([(x or "") + (y or "") for x, y in zip(a, b)]))]))


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of the (a, b) ``pairs`` whose texts overlap enough."""
    with_b = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.where(F.pandas_udf(_overlaps, "double")("text_a", "text_b") >= SIMILARITY).select("a", "b")


def _tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and slot of every run of words; the copies of a run in a text have hashes of their own."""
    document, run, count = _multiset(texts)
    copy = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    token = mix(np.repeat(run, count) + copy.astype(np.uint64) * _DRAW)
    return np.repeat(document, count), token, (token >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _count_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(1 << _SLOT_BITS, np.int64)
    for batch in batches:
        texts = batch["text"].tolist()
        for part in chunks(texts):
            total += np.bincount(_tokens(texts[part])[2], minlength=len(total))
    seen = np.flatnonzero(total)
    yield pd.DataFrame({"slot": seen, "n": total[seen]})


def _links_between(documents: DataFrame) -> DataFrame:
    """Candidate pairs (a, b) among the rows of (doc_id, text, component), of different components.
    Every pair that overlaps enough is one.

    Rarity comes from a table of fixed size.  Any order of the runs finds all pairs; a good one
    only keeps the other candidates few."""
    counted = documents.mapInPandas(_count_slots, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    rarity = np.zeros(1 << _SLOT_BITS, np.int64)
    rarity[counted["slot"].to_numpy(np.int64)] = counted["n"]

    def rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for part in chunks(texts):
                document, token, slot = _tokens(texts[part])
                order = np.lexsort((token, rarity[slot], document))
                document, token = document[order], token[order]
                place = np.arange(len(document)) - np.searchsorted(document, document) + 1
                size = np.bincount(document, minlength=1)[document]
                kept = place <= size - np.ceil(SIMILARITY * size - 1e-9) + 1
                rows = batch.iloc[part].iloc[document[kept]]
                yield pd.DataFrame({
                    "token": token[kept].view(np.int64), "doc_id": rows["doc_id"].to_numpy(), "component": rows["component"].to_numpy(),
                    "place": place[kept], "size": size[kept],
                })

    schema = "token long, doc_id long, component long, place long, size long"
    listed = stage(documents.mapInPandas(rarest, schema), "rarest-runs")
    a, b = listed.alias("a"), listed.alias("b")
    room = 1 + F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    needed = (F.col("a.size") + F.col("b.size")) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6
    meet = (F.col("a.token") == F.col("b.token")) & (F.col("a.component") < F.col("b.component")) & (room >= needed)
    return a.join(b, meet).select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct()


def near_duplicates(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``group_id``, the smallest doc_id of its group, of every document."""
    texts = documents.select("doc_id", "text")
    signed = stage(texts.mapInPandas(_signatures, "doc_id long, words string, bands array<long>"), "signatures")
    classes = signed.groupBy("words").agg(F.min("doc_id").alias("first_id"))
    members = stage(signed.select("doc_id", "words").join(classes, "words").groupBy("doc_id").agg(F.min("first_id").alias("first_id")), "members")
    firsts = members.where("doc_id = first_id").select("doc_id")
    banded = (
        signed.join(firsts, "doc_id", "left_semi").select("doc_id", F.posexplode("bands").alias("band", "hash"))
        .select("doc_id", F.xxhash64("band", "hash").alias("bucket"))
    )
    met = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = stage(banded.join(met, "bucket"), "bands")
    known = shared.groupBy("doc_id").agg(F.struct(F.sum("n").alias("meetings"), (-F.col("doc_id")).alias("first")).alias("rank"))
    centres = shared.join(known, "doc_id").groupBy("bucket").agg((-F.max("rank")["first"]).alias("centre"))
    stars = shared.join(centres, "bucket").where("doc_id <> centre").select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
    groups = connected(stage(_links(stars.distinct(), texts), "links"))

    grouped = shared.select("bucket", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    grouped = stage(grouped.select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")), "grouped-bands")
    split = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = grouped.join(split.select("bucket"), "bucket", "left_semi").groupBy("doc_id").agg(F.first("component").alias("component"))
    more = stage(_links(_links_between(stage(texts.join(apart, "doc_id"), "apart")), texts), "links")
    groups = connected(more.unionByName(groups.select(F.col("component").alias("a"), F.col("node").alias("b")).where("a < b")))
    return members.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "doc_id", F.coalesce("component", "first_id").alias("group_id")
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_source(spark, source_dir, "documents"))


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """The row with the smallest doc_id of each group, with all its columns.

    Rows are told apart by a number of their own, since a doc_id can be null or repeat with other
    texts.  A null doc_id counts as the largest."""
    row = unused_name(documents)
    rows = stage(documents.withColumn(row, F.monotonically_increasing_id()), "numbered-rows")
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).withColumnRenamed("doc_id", row)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)).alias("first")
    kept = rows.select(row, "doc_id").join(groups, row).groupBy("group_id").agg(first).select(F.col("first")[row].alias(row))
    return rows.join(kept, row, "left_semi").select(documents.columns)
