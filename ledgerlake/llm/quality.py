"""Quality scores from a factorisation machine.

Features of a document are its hashed words, weighted by their share, and ranges of a few
measures of its form (capitals, symbols, repetition, line and word length) and of its stated
length.  The machine adds a weight per feature and, for every pair of features, the product of
two short vectors; the sum over all pairs takes linear time, as half the square of the sum less
the sum of the squares.

Null and empty texts have the features of an empty form, and a null length has one of its own.
Equal rows score alike.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.labelled import held_out, training_sample
from ledgerlake.llm.text import chunks, words
from ledgerlake.sources.tables import read_source

WORD_BUCKETS = 1 << 16
RANGES = 24
RANK = 8
MEASURES = 9


class QualityModel(NamedTuple):
    level: float
    weight: np.ndarray
    vector: np.ndarray


def _measures(texts: list[str], stated: np.ndarray, document: np.ndarray, word: np.ndarray, pair: np.ndarray) -> np.ndarray:
    """Measures of form, each from 0 to 1, one row per text."""
    size = np.array([len(t) for t in texts]) + 1e-9
    n_words = np.bincount(document, minlength=len(texts)) + 1e-9
    again = np.bincount(document[1:][(word[1:] == word[:-1]) & (document[1:] == document[:-1])], minlength=len(texts))
    bytes_of = [np.bincount(np.frombuffer(t.encode("utf-8", "replace"), np.uint8), minlength=256) for t in texts]
    table = np.array(bytes_of).reshape(-1, 256)
    symbols = np.r_[33:48, 58:65, 91:97, 123:127]
    shares = [
        table[:, 65:91].sum(1) / size,
        table[:, symbols].sum(1) / size,
        table[:, [33, 124]].sum(1) / size,
        table[:, 48:58].sum(1) / size,
        np.minimum(table[:, 10] / size * 20, 1),
        again / n_words,
        np.bincount(pair // WORD_BUCKETS, minlength=len(texts)) / n_words,
        np.minimum(n_words / size * 3, 1),
        np.log1p(np.nan_to_num(stated, nan=0.0).clip(0)) / 20,
    ]
    return np.clip(np.stack(shares, 1), 0, 1)


def features(texts: list[str | None], stated: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features of all texts as (text, feature, value), in the order of the texts."""
    texts = [t or "" for t in texts]
    document, word = words(texts)
    pair, count = np.unique(document * WORD_BUCKETS + (word % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    owner = pair // WORD_BUCKETS
    length = np.sqrt(np.bincount(owner, count.astype(float) ** 2, len(texts)))
    within = np.sqrt(_measures(texts, stated, document, word, pair)) * (RANGES - 2)
    place = within.astype(np.int64) + np.arange(MEASURES) * RANGES + WORD_BUCKETS
    place[np.isnan(stated), MEASURES - 1] = WORD_BUCKETS + MEASURES * RANGES - 1
    rows = np.concatenate([owner, np.repeat(np.arange(len(texts)), MEASURES)])
    order = np.argsort(rows, kind="stable")
    ids = np.concatenate([pair % WORD_BUCKETS, place.ravel()])
    values = np.concatenate([count / length[owner], np.full(place.size, 0.5)])
    return rows[order], ids[order], values[order].astype(np.float32)


def _sums(first: np.ndarray, ids: np.ndarray, x: np.ndarray, m: QualityModel) -> tuple[np.ndarray, np.ndarray]:
    """The raw score of each document, and the sum of its weighted vectors.  ``first`` holds the
    place of each document's first feature."""
    scaled = m.vector[ids] * x[:, None]
    total = np.add.reduceat(scaled, first, 0)
    pairs = (total**2).sum(1) - np.add.reduceat((scaled**2).sum(1), first)
    return m.level + np.add.reduceat(m.weight[ids] * x, first) + 0.5 * pairs, total


def _train(first: np.ndarray, ids: np.ndarray, x: np.ndarray, y: np.ndarray, epochs: int = 12) -> QualityModel:
    """Adagrad on the cross entropy; words have to earn their weight against a small decay."""
    draw = np.random.default_rng(7)
    size = WORD_BUCKETS + MEASURES * RANGES
    m = QualityModel(0.0, np.zeros(size, np.float32), draw.normal(0, 0.02, (size, RANK)).astype(np.float32))
    seen_w, seen_v = np.full(size, 1e-2, np.float32), np.full((size, RANK), 1e-2, np.float32)
    ends = np.append(first[1:], len(ids))
    share = y.mean() if len(y) else 0.5
    balance = np.where(y == 1, 0.5 / max(share, 1e-3), 0.5 / max(1 - share, 1e-3))
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(len(y)), max(1, len(y) // 64)):
            if not len(rows):
                continue
            counts = ends[rows] - first[rows]
            starts = np.cumsum(counts) - counts
            at = np.repeat(first[rows] - starts, counts) + np.arange(counts.sum())
            f, v = ids[at], x[at]
            raw, total = _sums(starts, f, v, m)
            error = (balance[rows] * (1 / (1 + np.exp(-raw.clip(-30, 30))) - y[rows]) / len(rows)).astype(np.float32)
            each = np.repeat(error, counts) * v
            used, slot = np.unique(f, return_inverse=True)
            g_w = np.bincount(slot, each, len(used)).astype(np.float32) + 1e-5 * m.weight[used]
            pull = each[:, None] * (np.repeat(total, counts, 0) - m.vector[f] * v[:, None])
            g_v = np.stack([np.bincount(slot, pull[:, k], len(used)) for k in range(RANK)], 1).astype(np.float32) + 1e-5 * m.vector[used]
            seen_w[used] += g_w**2
            seen_v[used] += g_v**2
            m.weight[used] -= 0.1 * g_w / np.sqrt(seen_w[used])
            m.vector[used] -= 0.05 * g_v / np.sqrt(seen_v[used])
            m = m._replace(level=m.level - 0.1 * float(error.sum()))
    return m


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 4000) -> QualityModel:
    """Train on at most ``per_class`` documents of each class.  Executors turn them into
    features; the driver gets those, never the texts."""

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, stated = batch["text"].tolist(), batch["n_chars"].to_numpy(float, na_value=np.nan)
            for part in chunks(texts):
                rows, ids, x = features(texts[part], stated[part])
                cuts = np.flatnonzero(np.diff(rows)) + 1
                yield pd.DataFrame({"ids": np.split(ids.astype(np.int32), cuts), "x": np.split(x, cuts), "label": batch["label"].to_numpy()[part]})

    sample = training_sample(documents, labels, "quality", per_class)
    rows = sample.mapInPandas(featurise, "ids array<int>, x array<float>, label int").toPandas()
    rows = rows.assign(size=[len(i) for i in rows["ids"]], key=[np.asarray(i).tobytes() + np.asarray(x).tobytes() for i, x in zip(rows["ids"], rows["x"])])
    rows = rows.sort_values(["label", "size", "key"])  # so that the order in which tasks end does not matter
    if rows.empty:
        return _train(*(np.zeros(0, t) for t in (np.int64, np.int64, np.float32, np.float32)))
    first = np.cumsum(rows["size"].to_numpy()) - rows["size"].to_numpy()
    return _train(first, np.concatenate(rows["ids"].tolist()), np.concatenate(rows["x"].tolist()), rows["label"].to_numpy(np.float32))


def score_texts(texts: list[str | None], stated: np.ndarray, model: QualityModel) -> np.ndarray:
    """The score of each text, 0 to 1."""
    if not len(texts):
        return np.zeros(0)
    rows, ids, x = features(texts, stated)
    raw, _ = _sums(np.searchsorted(rows, np.arange(len(texts))), ids, x, model)
    return 1 / (1 + np.exp(-raw.clip(-30, 30).astype(float)))


def quality(text: Column, n_chars: Column, model: QualityModel) -> Column:
    """The quality of each text, 0 to 1."""

    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for text, n_chars in batches:
            texts, stated = text.tolist(), n_chars.to_numpy(float, na_value=np.nan)
            yield pd.Series(np.concatenate([np.zeros(0), *(score_texts(texts[part], stated[part], model) for part in chunks(texts))]))

    return F.pandas_udf(score, "double")(text, n_chars)


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document.  ``held_out`` documents had no part in training; ``predicted`` is 1
    from a score of 0.3."""
    documents = read_source(spark, source_dir, "documents")
    model = fit(documents, read_source(spark, source_dir, "labels"))
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality(F.col("text"), F.col("n_chars"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def of_quality(documents: DataFrame, labels: DataFrame, labelled: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The ``documents`` that score at least ``threshold``, with all their columns; the model learns
    from the ``labelled`` documents."""
    return documents.where(quality(F.col("text"), F.col("n_chars"), fit(labelled, labels)) >= threshold)
