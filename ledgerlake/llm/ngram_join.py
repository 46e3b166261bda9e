"""Groups of documents whose sets of word 4-grams have a Jaccard similarity of 0.85 or more.

Words are what white space of ASCII separates, with A to Z in lower case.  A text of fewer than four
words has one n-gram, all of its words.  A group is everything that links connect, so no link between
different texts is lost, and none is looked for where a group is already joined.

All n-grams have one global order, by how often they occur.  Two similar sets share one of their rarest
n-grams, which is how documents meet.  Of those that meet at an n-gram, one is the centre: the one that
meets most others.  The rest are stored in a trie, commonest n-gram first, so that edited copies of one
text share long paths.  The centre walks the trie once: documents below one node share the overlap up to
it, and a subtree ends where more n-grams are missing than any set of a fitting size could make up for.

Jaccard distance obeys the triangle inequality.  So the distances to the centre tell which documents
that met there can still be similar to each other although they are not linked yet, and only those are
compared in the same way.  A group of copies costs about as much as its documents, not as its pairs.

A small sketch of every set is compared before any text is fetched.  Each n-gram flips one of its bits, so
two sketches differ in at most as many bits as the sets differ in n-grams: no similar pair is ruled out.

Null and empty texts, and those of white space only, have no n-grams and no links.  Rows with the same
doc_id stay separate rows but belong to one group.  A row without doc_id takes the group of the rows
with the same set of n-grams; alone, it has none.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected
from ledgerlake.llm.staging import stage
from ledgerlake.llm.text import Block, chunks, mix, word_hashes
from ledgerlake.sources.tables import read_source

LENGTH = 4
SIMILARITY = 0.85
#: Below this similarity to a common centre, a text cannot be similar to one that is linked with the centre.
FAR = 2 * SIMILARITY - 1
_SLOT_BITS = 18
_SKETCH_BITS = 512
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def ngram_sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """The sorted hashes of the distinct n-grams of each text."""
    joined = b"\n".join([b"", *(t or b"" for t in texts), b""]).lower()
    codes = np.frombuffer(joined, np.uint8)
    inside = ~_SPACE[codes]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    borders = np.searchsorted(starts, np.cumsum([1] + [len(t or b"") + 1 for t in texts]))
    word = word_hashes(Block(codes, inside, starts, ends, starts)) if len(starts) else np.zeros(0, np.uint64)
    gram = word[: max(0, len(word) - LENGTH + 1)].copy()
    for k in range(1, LENGTH):
        gram = gram * _BASE + word[k : k + len(gram)]
    gram = mix(gram)
    sets = []
    for first, last in zip(borders[:-1].tolist(), borders[1:].tolist()):
        if last - first >= LENGTH:
            sets.append(np.unique(gram[first : last - LENGTH + 1]))
        else:
            few = np.full(min(1, last - first), last - first, np.uint64)
            for k in range(first, last):
                few = mix(few * _BASE + word[k : k + 1])
            sets.append(few)
    return sets


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits, as longs, for each set: whether an odd number of its n-grams falls on the bit."""
    place = np.concatenate(sets) % np.uint64(_SKETCH_BITS) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    odd = np.bincount(owner * _SKETCH_BITS + place.astype(np.int64), minlength=len(sets) * _SKETCH_BITS) % 2
    return np.packbits(odd.astype(bool).reshape(len(sets), _SKETCH_BITS), axis=1).view(np.int64)


def similarities(query: np.ndarray, paths: list[np.ndarray], least: float) -> np.ndarray:
    """The Jaccard similarity of a sorted set to each of ``paths``, sets that are all in one global
    order; NaN for those that a trie walk rules out to reach ``least``."""
    result, most_missing = np.full(len(paths), np.nan), len(query) * (1 - least) / least + 1e-9
    before, missing, end = paths[0][:0], np.zeros(1, np.int64), 1
    for i in sorted(range(len(paths)), key=lambda i: paths[i].tobytes()):
        path, length = paths[i], min(len(paths[i]), len(before))
        differ = path[:length] != before[:length]
        shared = int(differ.argmax()) if differ.any() else length
        before = path
        if shared >= end:
            continue
        new = path[shared:]
        at = np.minimum(np.searchsorted(query, new), len(query) - 1)
        missing = np.concatenate([missing[: shared + 1], missing[shared] + np.cumsum(query[at] != new)])
        end = int(np.searchsorted(missing, most_missing, "right"))
        if end > len(path):
            result[i] = (len(path) - missing[-1]) / (len(query) + missing[-1])
    return result


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Size, 128-bit key and sketch of every set; at the end, one row with how often n-grams fall in each slot."""
    total = np.zeros(1 << _SLOT_BITS, np.int64)
    for batch in batches:
        texts = batch["text"].tolist()
        for part in chunks(texts):
            sets = ngram_sets(texts[part])
            size, grams = np.array([len(s) for s in sets]), np.concatenate(sets)
            total += np.bincount(_slots(grams), minlength=len(total))
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(grams ^ np.uint64(salt)))]) for salt in (1, 2)]
            end = np.cumsum(size)
            keys = [(s[end] - s[end - size]).tolist() for s in sums]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].iloc[part], "size": size, "key": [f"{a:016x}{b:016x}" for a, b in zip(*keys)],
                "sketch": list(sketches(sets)), "slots": None,
            })
    yield pd.DataFrame({"doc_id": [None], "size": [None], "key": [None], "sketch": [None], "slots": [total]})


def _rarest(common: np.ndarray):
    """A function that lists the n-grams by which documents meet: so many of the rarest that any two similar sets share one."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for part in chunks(texts):
                sets = ngram_sets(texts[part])
                first = [s[np.argsort(common[_slots(s)], kind="stable")[: len(s) - int(np.ceil(SIMILARITY * len(s) - 1e-9)) + 1]] for s in sets]
                count = np.array([len(f) for f in first])
                yield pd.DataFrame({
                    "gram": np.concatenate(first).view(np.int64), "doc_id": np.repeat(ids[part], count), "whole": np.repeat([mix(s).sum(dtype=np.uint64) for s in sets], count).view(np.int64),
                    "place": np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count), "size": np.repeat([len(s) for s in sets], count),
                })

    return run


def _met(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of rows sorted by n-gram, set and doc_id, the first of each set, where an n-gram has several sets."""
    held, meets = None, False
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        gram, whole = rows["gram"].to_numpy(), rows["whole"].to_numpy()
        first = np.flatnonzero(np.r_[True, (gram[1:] != gram[:-1]) | (whole[1:] != whole[:-1])][: len(rows)])
        if len(first):
            same = gram[first[1:]] == gram[first[:-1]]
            met = np.r_[meets, same] | np.r_[same, False]
            held, meets = rows.iloc[first[-1:]], bool(met[-1])
            yield rows.iloc[first[:-1][met[:-1]]].drop(columns="whole")
    if meets:
        yield held.drop(columns="whole")


def _fits(size: str, place: str, other_size: str, other_place: str) -> Column:
    """Whether two sets can be similar if this is the first n-gram that they share."""
    rest = F.least(F.col(size) - F.col(place), F.col(other_size) - F.col(other_place))
    return rest >= (F.col(size) + F.col(other_size)) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6


def _possible(pairs: DataFrame, sketched: DataFrame, least: float) -> DataFrame:
    """The ``pairs`` whose sketches leave room for a similarity of ``least``."""
    own = pairs.join(sketched, "doc_id")
    both = own.join(sketched.select(F.col("doc_id").alias("centre"), F.col("size").alias("centre_size"), F.col("sketch").alias("centre_sketch")), "centre")
    bits = F.zip_with("sketch", "centre_sketch", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    room = (F.col("size") + F.col("centre_size")) * ((1 - least) / (1 + least)) + 1e-6
    return both.where(F.aggregate(bits, F.lit(0), lambda total, n: total + n) <= room).select("doc_id", "centre").distinct()


def _compared(pairs: DataFrame, sketched: DataFrame, texts: DataFrame, common: np.ndarray, least: float) -> DataFrame:
    """The (doc_id, centre) ``pairs`` with their ``similarity``, null if it is below ``least``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in chunks([(a or b"") + (b or b"") for a, b in zip(batch["text"], batch["centre_text"])]):
                rows = batch.iloc[part].reset_index(drop=True)
                sets = ngram_sets(rows["text"].tolist())
                paths = [s[np.argsort(-common[_slots(s)], kind="stable")] for s in sets]
                found = np.full(len(rows), np.nan)
                for own in rows.groupby(["centre", "centre_text"]).indices.values():
                    query = ngram_sets([rows["centre_text"][own[0]]])[0]
                    found[own] = similarities(query, [paths[i] for i in own], least)
                yield rows[["doc_id", "centre"]].assign(similarity=found)

    pairs = stage(pairs, "pairs")
    possible = stage(_possible(pairs, sketched, least), "possible-pairs")
    wanted = stage(possible.select("doc_id").union(possible.select("centre")).distinct(), "compared-ids")  # few, so Spark may broadcast them
    texts = stage(texts.join(wanted, "doc_id", "left_semi"), "compared-texts")
    with_text = possible.join(texts, "doc_id")
    both = with_text.join(texts.select(F.col("doc_id").alias("centre"), F.col("text").alias("centre_text")), "centre")
    found = both.mapInPandas(run, "doc_id long, centre long, similarity double")
    found = found.groupBy("doc_id", "centre").agg(F.max(F.nanvl("similarity", F.lit(None))).alias("similarity"))
    return pairs.join(found, ["doc_id", "centre"], "left")


def similar_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` (the size of its set) and ``component_id`` (the smallest doc_id of its
    group) of every document."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    described = stage(texts.mapInPandas(_describe, "doc_id long, size long, key string, sketch array<long>, slots array<long>"), "ngram-sets")
    counted = described.where("slots is not null").select(F.posexplode("slots").alias("slot", "n")).groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    common = np.zeros(1 << _SLOT_BITS, np.int64)
    common[counted["slot"]] = counted["n"]

    rows = described.where("key is not null").select("doc_id", "size", "key")
    equal = rows.where("size > 0").groupBy("key").agg(F.min("doc_id").alias("first_id"))
    members = stage(rows.join(equal, "key", "left").select("doc_id", "size", F.when(F.col("size") > 0, F.col("first_id")).otherwise(F.col("doc_id")).alias("first_id")), "members")
    lowest = members.groupBy("doc_id").agg(F.min("first_id").alias("low"), F.max("first_id").alias("high")).where("low < high")
    repeated = members.join(lowest, "doc_id").where("first_id > low").select(F.col("first_id").alias("a"), F.col("low").alias("b"))

    sketched = described.where("doc_id is not null and size > 0").select("doc_id", "size", "sketch")
    listed = texts.where("doc_id is not null").mapInPandas(_rarest(common), "gram long, doc_id long, whole long, place int, size int")
    together = listed.repartition("gram").sortWithinPartitions("gram", "whole", "doc_id")  # a document lists an n-gram once, so none is hot
    shared = stage(together.mapInPandas(_met, "gram long, doc_id long, place int, size int"), "shared-ngrams")
    met = shared.groupBy("gram").agg(F.count("*").alias("n"))
    rank = shared.select("gram", "doc_id").join(met, "gram").groupBy("doc_id").agg(F.sum("n").alias("meetings"))
    best = F.max(F.struct("meetings", (-F.col("doc_id")).alias("first"), "place", "size")).alias("best")
    centres = shared.join(rank, "doc_id").groupBy("gram").agg(best).select("gram", (-F.col("best.first")).alias("centre"), F.col("best.place").alias("centre_place"), F.col("best.size").alias("centre_size"))
    around = stage(shared.join(centres, "gram"), "around-centres")
    near = around.where((F.col("doc_id") != F.col("centre")) & _fits("size", "place", "centre_size", "centre_place"))
    compared = stage(_compared(near.select("doc_id", "centre").distinct(), sketched, texts, common, FAR), "compared")

    link = F.col("similarity") >= SIMILARITY
    links = compared.where(link).select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).unionByName(repeated)
    groups = connected(links)
    more = stage(_compared(_open_pairs(around, compared, groups), sketched, texts, common, SIMILARITY), "compared").where(link)
    joined = more.select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).unionByName(groups.where("node > component").select(F.col("node").alias("a"), F.col("component").alias("b")))
    found = members.join(connected(joined).withColumnRenamed("node", "first_id"), "first_id", "left")
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "first_id").alias("component_id"))


def _open_pairs(around: DataFrame, compared: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs (doc_id, centre) of documents that meet, are not in one group yet, and can be similar by
    their sizes, the places of the n-gram, and their distances to the centre where they meet."""
    placed = around.join(compared.withColumn("tried", F.lit(True)), ["doc_id", "centre"], "left").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    distance = F.when(F.col("doc_id") == F.col("centre"), 0.0).otherwise(1 - F.col("similarity"))
    least = F.when(F.col("tried"), 1 - FAR).otherwise(1 - SIMILARITY)
    placed = placed.select(
        "gram", "doc_id", "place", "size", F.coalesce("component", "doc_id").alias("component"),
        F.coalesce(distance, least).alias("nearest"), F.coalesce(distance, F.lit(1.0)).alias("farthest"),
    )
    apart = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("gram")
    placed = stage(placed.join(apart, "gram", "left_semi"), "open-ngrams")
    linked = F.col("farthest") <= 1 - SIMILARITY + 1e-9
    a, b = placed.where(~linked).alias("a"), placed.alias("b")
    gap = F.greatest(F.col("a.nearest") - F.col("b.farthest"), F.col("b.nearest") - F.col("a.farthest"))
    fits = (F.col("a.gram") == F.col("b.gram")) & (F.col("a.component") != F.col("b.component")) & _fits("a.size", "a.place", "b.size", "b.place") & (gap <= 1 - SIMILARITY + 1e-9)
    once = (F.col("a.doc_id") < F.col("b.doc_id")) | (F.col("b.farthest") <= 1 - SIMILARITY + 1e-9)
    return a.join(b, fits & once).select(F.greatest("a.doc_id", "b.doc_id").alias("doc_id"), F.least("a.doc_id", "b.doc_id").alias("centre")).distinct()


def ngram_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of every document, and the size of its set of n-grams."""
    return similar_groups(read_source(spark, source_dir, "documents"))
