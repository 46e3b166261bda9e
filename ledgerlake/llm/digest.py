"""Similarity digests from the improbable features of a text.

Every window of 16 bytes has an entropy.  How rare each level of entropy is among all documents
ranks the windows; a window that is the rarest of 16 neighbours at least four times is a feature.
Features go into a chain of Bloom filters of 2,048 bits, at most 160 to a filter.  Two chains
compare by the overlap of bits, less the overlap that chance would give, as a share of the largest
possible; each filter of the shorter chain counts with its best match in the other.

Texts of up to 512 bytes have few features, so their digests hold a second chain with all their
windows.  Two such texts compare by it; any other two compare by their features, so that near copies
are alike whatever their lengths.

Equal texts have equal digests.  A text of under 16 bytes has itself as its only feature; a null or
empty text has an empty digest, which is like another empty one (1) and unlike all others (0).  Rows
without doc_id come after all others in the order of documents.
"""

import base64
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.text import chunks, mix
from ledgerlake.sources.tables import read_source

WINDOW = 16
NEIGHBOURS = 16
WINS = 4
DENSE_BYTES = 512
LEVELS = 1000
FILTER_BITS = 2048
PER_FILTER = 160
HASHES = 5
BATCH_CHARS = 1 << 18
_PIECE = 1 << 20
_NO_ID = -(1 << 63)


class Digest(NamedTuple):
    """Chained filters, one row of bytes per filter: of the features, and of all windows if the text
    is short."""

    features: np.ndarray
    windows: np.ndarray

    def __str__(self) -> str:
        """Both chains in base64, with a dot before the second if there is one."""
        return ".".join(base64.b64encode(chain.tobytes()).decode() for chain in self if len(chain))


def _pieces(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, and the text and end of the piece that each byte lies in.  Long
    texts are cut into pieces at fixed places, which overlap by a window."""
    data, owner, size = [], [], []
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "replace")
        for at in range(0, max(len(raw) - WINDOW + 1, 1), _PIECE):
            piece = raw[at : at + _PIECE + WINDOW - 1]
            data.append(piece)
            owner.append(i)
            size.append(len(piece))
    ends = np.cumsum(size)
    return np.frombuffer(b"".join(data), np.uint8), np.repeat(owner, size), np.repeat(ends, size)


def _levels(data: np.ndarray) -> np.ndarray:
    """The entropy level of the window that starts at each byte, from 0 to LEVELS."""
    n = len(data)
    before, after = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for k in range(1, min(WINDOW, n)):
        same = data[k:] == data[:-k]
        before[k:] += same
        after[: n - k] += same
    # The entropy follows from the sum of count * log2(count) over the bytes in a window.  ``step`` is
    # what one more byte of a kind adds, in whole numbers, so that equal windows get equal sums.
    count = np.arange(WINDOW + 1)
    total = np.round(count * np.log2(np.maximum(count, 1)) * (1 << 20)).astype(np.int32)
    entering, leaving = np.diff(total)[before], np.diff(total)[after]
    sums = np.zeros(n, np.int32)
    if n >= WINDOW:
        sums[0] = entering[:WINDOW].sum()
        sums[1 : n - WINDOW + 1] = sums[0] + np.cumsum(entering[WINDOW:] - leaving[: n - WINDOW], dtype=np.int32)
    return (LEVELS + 0.5 - sums * (LEVELS / total[WINDOW])).astype(np.int32)


def level_counts(documents: DataFrame) -> np.ndarray:
    """How many windows of all documents have each level."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LEVELS + 1, np.int64)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for part in chunks(texts, BATCH_CHARS):
                data, _, ends = _pieces(texts[part])
                if len(data) >= WINDOW:
                    total += np.bincount(_levels(data)[np.arange(len(data)) + WINDOW <= ends], minlength=LEVELS + 1)
        yield pd.DataFrame({"level": np.arange(LEVELS + 1), "n": total})

    found = documents.select("text").mapInPandas(count, "level int, n long").groupBy("level").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(found["level"].to_numpy(np.int64), found["n"].to_numpy(float), LEVELS + 1)


def _chains(at: np.ndarray, data: np.ndarray, owner: np.ndarray, ends: np.ndarray, n_texts: int) -> list[np.ndarray]:
    """The chained filters of each text, from the windows that start ``at`` these bytes."""
    hashes = np.zeros(len(at), np.uint64)
    for k in range(WINDOW):
        inside = at + k < ends[at]
        hashes = hashes * np.uint64(0x100000001B3) + np.where(inside, data[np.minimum(at + k, len(data) - 1)] + np.uint64(1), np.uint64(0))
    hashes, of = mix(hashes), owner[at]
    _, first = np.unique(mix(hashes + of.astype(np.uint64)), return_index=True)
    first.sort()
    hashes, of = hashes[first], of[first]
    nth = np.arange(len(of)) - np.searchsorted(of, of)
    filters = -(-np.bincount(of, minlength=n_texts) // PER_FILTER)
    row = (np.cumsum(filters) - filters)[of] + nth // PER_FILTER
    bits = np.zeros((int(filters.sum()), FILTER_BITS), bool)
    for k in range(HASHES):
        bits[row, (hashes >> np.uint64(11 * k)).astype(np.int64) % FILTER_BITS] = True
    return np.split(np.packbits(bits, axis=1), np.cumsum(filters)[:-1])


def digests(texts: list[str | None], counts: np.ndarray) -> list[Digest]:
    """The digest of each text."""
    texts = [t or "" for t in texts]
    data, owner, ends = _pieces(texts)
    n = len(data)
    if not n:
        return [Digest(*np.zeros((2, 0, FILTER_BITS // 8), np.uint8))] * len(texts)
    kind = np.int32 if n < 1 << 20 else np.int64
    place = np.arange(n, dtype=kind)
    whole = place + WINDOW <= ends
    rank = np.argsort(np.argsort(counts, kind="stable")).astype(kind)
    rank[: LEVELS // 10] = LEVELS + 1  # long runs of one character say nothing
    best = np.where(whole, rank[_levels(data)], kind(LEVELS + 2)) * kind(n + 1) + place
    for shift in (1 << k for k in range(NEIGHBOURS.bit_length() - 1)):
        best[:-shift] = np.minimum(best[:-shift], best[shift:])
    best = best[whole & (place + WINDOW + NEIGHBOURS - 1 <= ends)]
    wins = np.bincount(best[best < (LEVELS + 1) * (n + 1)] % (n + 1), minlength=n)
    start = np.r_[True, owner[1:] != owner[:-1]]
    short = (np.bincount(owner, minlength=len(texts)) <= DENSE_BYTES)[owner]
    chains = []
    for chosen, wanted in ((wins >= WINS, True), (whole & short, short)):
        none = np.bincount(owner[chosen], minlength=len(texts)) == 0
        chains.append(_chains(np.flatnonzero(chosen | none[owner] & start & wanted), data, owner, ends, len(texts)))
    return [Digest(*both) for both in zip(*chains)]


def likeness(first: Digest, second: Digest) -> float:
    """How alike two digests are, from 0 to 1."""
    a, b = (first.windows, second.windows) if len(first.windows) and len(second.windows) else (first.features, second.features)
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if len(a) > len(b) or len(a) == len(b) and a.tobytes() > b.tobytes():
        a, b = b, a
    a, b = a.view(np.uint64), b.view(np.uint64)
    size_a, size_b = (np.bitwise_count(x).sum(1, dtype=np.int64) for x in (a, b))
    scores, at_once = [], max(1, (1 << 16) // len(b))
    for i in range(0, len(a), at_once):
        shared = np.bitwise_count(a[i : i + at_once, None] & b).sum(2, dtype=np.int64)
        size = size_a[i : i + at_once, None]
        chance, most = size * size_b / FILTER_BITS, np.minimum(size, size_b)
        scores.append(((shared - chance) / np.maximum(most - chance, 1)).max(1))
    return float(np.clip(np.concatenate(scores), 0, 1).mean())


def with_next(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``part`` and ``tail``: documents in parts of falling doc_id, each part
    sorted in one task and followed by the first document of the next part, marked ``tail``.  A missing
    doc_id becomes the lowest long.

    After the last part comes the first document of all.  So each task has every document of its
    part next to the one that follows it, and no task has them all."""
    documents = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    n = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*(F.lit(1 - i / n) for i in range(n)))
    top = documents.agg(F.max("doc_id"), F.percentile_approx("doc_id", shares, 100 * n)).first()
    firsts = sorted({top[0], *(top[1] or [])} - {None}, reverse=True)
    bounds = F.array(*(F.lit(b).cast("long") for b in firsts))
    part = F.size(F.filter(bounds, lambda b: b >= F.col("doc_id"))) - 1
    before = F.when(F.element_at(bounds, part + 1) == F.col("doc_id"), F.pmod(part - 1, F.lit(max(len(firsts), 1))))
    places = F.array(F.struct(part.alias("part"), F.lit(False).alias("tail")), F.struct(before.alias("part"), F.lit(True).alias("tail")))
    return (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.explode(places).alias("at"))
        .where("at.part is not null").select("doc_id", "text", "at.part", "at.tail")
        .repartitionByRange(max(len(firsts), 1), "part").sortWithinPartitions("part", "tail", F.desc("doc_id"), "text")
    )


def edited_text(text: str, following: str) -> str:
    """``text`` with its last half replaced by the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def digest_report(documents: DataFrame) -> DataFrame:
    """Digest every document, and the same text with its last half overwritten by the start of the
    next document (by falling doc_id; the last is followed by the first), and compare."""
    counts = level_counts(documents)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            held = rows.iloc[-1:]
            texts, ids, part, tail = rows["text"].tolist(), rows["doc_id"].to_numpy(), rows["part"].to_numpy(), rows["tail"].to_numpy(bool)
            for some in chunks(texts[:-1], BATCH_CHARS):
                own = texts[some.start : some.stop + 1]
                edited = [edited_text(a, b) for a, b in zip(own, own[1:])]
                found, changed = digests(own, counts), digests(edited, counts)
                result = pd.DataFrame({
                    "doc_id": ids[some],
                    "n_chars": [len(t) for t in own[:-1]],
                    "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
                    "fingerprint": [str(d) for d in found[:-1]],
                    "edited_fingerprint": [str(d) for d in changed],
                    "near_edited": [likeness(a, b) for a, b in zip(found, changed)],
                    "near_next": [likeness(a, b) for a, b in zip(found, found[1:])],
                })
                yield result[~tail[some] & (part[some] == part[some.start + 1 : some.stop + 1])]

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next(documents).mapInPandas(run, schema).withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def document_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """The digests of every document, compared with an edited copy and with the next document."""
    return digest_report(read_source(spark, source_dir, "documents"))
