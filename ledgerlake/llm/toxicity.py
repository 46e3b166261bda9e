"""Toxicity scores from a small bidirectional recurrent network, trained here in numpy.

Each word enters the network by itself and by its most telling run of five characters, which
catches inflected and new forms of known words.  Both bring a small vector that the network learns,
and how much more often they occur in toxic than in clean training documents.  A gated recurrent layer
reads every window of 32 words in both directions, and attention pools it to one score.  Windows
overlap by half and cover the whole text; the highest score counts.

A text without words (null, empty, symbols only) scores 0.  Equal texts score alike.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.labelled import held_out, training_sample
from ledgerlake.llm.text import Block, blocks, chunks, mix, word_hashes
from ledgerlake.sources.tables import read_source

BUCKETS = 1 << 18
WINDOW = 32
STRIDE = 16
HIDDEN = 8
GRAM = 5
PRIOR = 10
VECTOR = 4
NONE = 2 * BUCKETS


class ToxicityModel(NamedTuple):
    """Evidence and vector of each bucket, and the weights of the network.  The last row of both
    tables, NONE, is 0: it stands for no word, or for a word too short to hold a run."""

    evidence: np.ndarray
    vectors: np.ndarray
    weights: dict[str, np.ndarray]


def _features(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of each word, and of the character run that begins at each position, with
    whether the run lies in a word (it may begin at the character before the word)."""
    codes = np.where(block.inside, block.codes, 0).astype(np.uint64)
    size = len(codes) - GRAM + 1
    if size < 1:
        return word_hashes(block) % np.uint64(BUCKETS), np.zeros(len(codes), np.uint64), np.zeros(len(codes), bool)
    gram, valid = np.zeros(len(codes), np.uint64), np.zeros(len(codes), bool)
    valid[:size] = True
    for k in range(GRAM):
        gram[:size] = gram[:size] * np.uint64(0x100000001B3) + codes[k : k + size]
        if k:
            valid[:size] &= block.inside[k : k + size]
    return word_hashes(block) % np.uint64(BUCKETS), mix(gram) % np.uint64(BUCKETS) + np.uint64(BUCKETS), valid


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many documents of each class each bucket occurs."""
    counts = np.zeros((2, 2 * BUCKETS), np.int64)
    for batch in batches:
        label = batch["label"].to_numpy()
        for block in blocks(batch["text"].tolist()):
            word, gram, valid = _features(block)
            of = np.zeros(len(block.codes), np.int64)
            of[block.starts - 1] = np.diff(block.document, prepend=0)
            of = np.cumsum(of)
            pairs = np.unique(
                np.concatenate([block.document * 2 * BUCKETS + word.astype(np.int64), (of * 2 * BUCKETS + gram.astype(np.int64))[valid]])
            )
            for c in (0, 1):
                counts[c] += np.bincount(pairs[label[pairs // (2 * BUCKETS)] == c] % (2 * BUCKETS), minlength=2 * BUCKETS)
    seen = np.flatnonzero(counts.any(0))
    yield pd.DataFrame({"bucket": seen, "clean": counts[0][seen], "toxic": counts[1][seen]})


def _evidence(clean: np.ndarray, toxic: np.ndarray, rate: float, own: int | None = None) -> np.ndarray:
    """Log odds of a toxic document given a bucket, less those of any document; PRIOR imagined
    documents at the general rate keep rare buckets near 0.  ``own`` takes a training
    document's own class out of the counts."""
    clean, toxic = np.maximum(clean - (own == 0), 0), np.maximum(toxic - (own == 1), 0)
    found = np.log((toxic + PRIOR * rate) / (clean + PRIOR * (1 - rate))) - np.log(rate / (1 - rate))
    return np.append(found, 0).astype(np.float32)


def _buckets(block: Block, evidence: np.ndarray) -> np.ndarray:
    """The bucket of each word and of its most telling run."""
    word, gram, valid = _features(block)
    gram = gram.astype(np.int64)
    # Floats from 0 up sort like their bits, so one maximum finds the best run and its bucket.
    runs = np.where(valid, np.maximum(evidence[gram], 0).view(np.int32).astype(np.int64) << 20 | gram, -1)
    best = np.maximum.reduceat(runs, block.starts - 1) if len(block.starts) else runs[:0]
    return np.stack([word.astype(np.int64), np.where(best < 0, NONE, best & 0xFFFFF)], 1).astype(np.int32)


def _inputs(buckets: np.ndarray, evidence: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """What the network reads of each word, given its two buckets."""
    known = evidence[buckets] / 2
    known[..., 1] = np.maximum(known[..., 1], 0)
    return np.concatenate([known, vectors[buckets].reshape(*buckets.shape[:-1], 2 * VECTOR)], -1)


def _windows(document: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document of each window, its buckets, and which of its places hold a word."""
    owner, first, count = np.unique(document, return_index=True, return_counts=True)
    of_each = np.maximum(-(-(count - WINDOW) // STRIDE), 0) + 1
    nth = np.arange(of_each.sum()) - np.repeat(np.cumsum(of_each) - of_each, of_each)
    place = (np.repeat(first, of_each) + nth * STRIDE)[:, None] + np.arange(WINDOW)
    filled = place < np.repeat(first + count, of_each)[:, None]
    return np.repeat(owner, of_each), np.where(filled[:, :, None], buckets[np.where(filled, place, 0)], NONE), filled


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def _read(x: np.ndarray, w: dict, way: str, steps: list | None = None) -> np.ndarray:
    """Hidden states of one direction for inputs (time, window, feature)."""
    given = x @ w["in" + way] + w["bias" + way]
    h, states = np.zeros((x.shape[1], HIDDEN), np.float32), np.empty((*x.shape[:2], HIDDEN), np.float32)
    for t in range(len(x)) if way == "+" else reversed(range(len(x))):
        past = h @ w["back" + way]
        gates = _sigmoid(given[t, :, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
        reset, keep = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[t, :, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
        if steps is not None:
            steps.append((t, h, past[:, 2 * HIDDEN :], reset, keep, new))
        h = new + keep * (h - new)
        states[t] = h
    return states


def _pool(states: np.ndarray, filled: np.ndarray, w: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over the places of each window, the pooled state, and the window's score."""
    match = np.where(filled.T, states @ w["attend"], -1e9)
    share = np.exp(match - match.max(0))
    share /= share.sum(0)
    pooled = np.einsum("tn,tnh->nh", share, states)
    return share, pooled, _sigmoid(pooled @ w["out"] + w["level"])


def _scores(buckets: np.ndarray, filled: np.ndarray, model: ToxicityModel) -> np.ndarray:
    found, w = [np.zeros(0, np.float32)], model.weights
    for i in range(0, len(buckets), 4096):
        x = _inputs(buckets[i : i + 4096].transpose(1, 0, 2), model.evidence, model.vectors)
        states = np.concatenate([_read(x, w, "+"), _read(x, w, "-")], 2)
        found.append(_pool(states, filled[i : i + 4096], w)[2])
    return np.concatenate(found)


def _gradient(x: np.ndarray, filled: np.ndarray, y: np.ndarray, w: dict) -> dict:
    """Of the mean cross entropy, by back-propagation through time; ``x`` is that of the inputs."""
    steps = {"+": [], "-": []}
    states = np.concatenate([_read(x, w, way, steps[way]) for way in "+-"], 2)
    share, pooled, score = _pool(states, filled, w)
    error = (score - y) / len(y)
    g = {"out": pooled.T @ error, "level": error.sum(keepdims=True)}
    d_pooled = error[:, None] * w["out"]
    d_share = np.einsum("nh,tnh->tn", d_pooled, states)
    d_match = share * (d_share - (share * d_share).sum(0))
    g["attend"] = np.einsum("tn,tnh->h", d_match, states)
    d_states = share[:, :, None] * d_pooled + d_match[:, :, None] * w["attend"]
    g["x"] = np.zeros_like(x)
    for way, part in (("+", d_states[:, :, :HIDDEN]), ("-", d_states[:, :, HIDDEN:])):
        g |= {k + way: np.zeros_like(w[k + way]) for k in ("in", "back", "bias")}
        d_h = np.zeros_like(part[0])
        for t, h, past, reset, keep, new in reversed(steps[way]):
            d_h = d_h + part[t]
            d_new = d_h * (1 - keep) * (1 - new**2)
            d_keep = d_h * (h - new) * keep * (1 - keep)
            d_reset = d_new * past * reset * (1 - reset)
            d_given = np.concatenate([d_reset, d_keep, d_new], 1)
            d_past = np.concatenate([d_reset, d_keep, d_new * reset], 1)
            g["in" + way] += x[t].T @ d_given
            g["x"][t] += d_given @ w["in" + way].T
            g["bias" + way] += d_given.sum(0)
            g["back" + way] += h.T @ d_past
            d_h = d_h * keep + d_past @ w["back" + way].T
    return g


def _train(buckets: np.ndarray, filled: np.ndarray, y: np.ndarray, tables: list[np.ndarray], steps: int = 400) -> tuple[np.ndarray, dict]:
    """Vectors and weights, learned on random batches of which a quarter is toxic.

    ``tables`` hold the evidence for clean and for toxic training documents.  Adam trains the weights.
    Vectors take plain steps, so that rare words move little, and half of them are blanked in every
    batch: the network then does not learn single documents by heart."""
    draw = np.random.default_rng(7)
    size = 2 + 2 * VECTOR
    shapes = {f"{k}{way}": s for way in "+-" for k, s in (("in", (size, 3 * HIDDEN)), ("back", (HIDDEN, 3 * HIDDEN)), ("bias", 3 * HIDDEN))}
    w = {k: draw.normal(0, 0.3, s).astype(np.float32) for k, s in (shapes | {"attend": 2 * HIDDEN, "out": 2 * HIDDEN}).items()}
    w["level"] = np.zeros(1, np.float32)
    vectors = np.zeros((NONE + 1, VECTOR), np.float32)
    classes = [np.flatnonzero(y == c) for c in (0, 1)]
    if not all(map(len, classes)):
        return vectors, w | {"out": 0 * w["out"], "level": np.full(1, 6 if len(classes[1]) else -6, np.float32)}
    met, nth = np.unique(np.append(buckets, NONE), return_inverse=True)
    nth = nth[:-1].reshape(buckets.shape)
    own = np.zeros((len(met), VECTOR), np.float32)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        rows = np.concatenate([draw.choice(c, n) for c, n in zip(classes, (192, 64))])
        known = np.concatenate([_inputs(buckets[rows[:192]], tables[0], vectors), _inputs(buckets[rows[192:]], tables[1], vectors)])
        kept = 2 * (draw.random((*nth[rows].shape, 1)) < 0.5).astype(np.float32)
        known[..., 2:] = (own[nth[rows]] * kept).reshape(*known.shape[:2], -1)
        g = _gradient(known.transpose(1, 0, 2), filled[rows], y[rows], w)
        slope = g["x"].transpose(1, 0, 2)[..., 2:].reshape(*kept.shape[:3], VECTOR) * kept
        np.subtract.at(own, nth[rows], np.float32(0.3) * slope)
        own[-1] = 0
        for k in w:
            mean[k] = 0.9 * mean[k] + 0.1 * g[k]
            square[k] = 0.99 * square[k] + 0.01 * g[k] ** 2
            w[k] = (w[k] - 0.02 * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    vectors[met] = own
    return vectors, w


def fit(documents: DataFrame, labels: DataFrame, per_class: int = 4000) -> ToxicityModel:
    """Train on at most ``per_class`` documents of each class.

    The highest window decides a document's score, so the network learns from those with the most
    evidence (one of a toxic document, two of a clean one).  Texts stay on the executors; the driver gets
    one count per bucket, and the buckets of these windows."""
    sample = training_sample(documents, labels, "toxic", per_class)
    counted = (
        sample.mapInPandas(_count, "bucket long, clean long, toxic long")
        .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    )
    clean, toxic = (np.bincount(counted["bucket"].to_numpy(np.int64), counted[c].to_numpy(float), 2 * BUCKETS) for c in ("clean", "toxic"))
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    rate = (sizes.get(1, 0) + 0.5) / (sum(sizes.values()) + 1)

    def strongest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = [_evidence(clean, toxic, rate, label) for label in (0, 1)]
        for batch in batches:
            for label in (0, 1):
                for block in blocks(batch["text"][batch["label"] == label].tolist()):
                    if len(block.starts):
                        document, x, filled = _windows(block.document, _buckets(block, own[label]))
                        order = np.lexsort((-np.maximum(own[label][x], 0).sum((1, 2)), document))
                        best = order[np.arange(len(order)) - np.searchsorted(document, document) < 2 - label]
                        yield pd.DataFrame({"x": list(x[best].reshape(len(best), -1)), "n": filled[best].sum(1), "label": label})

    rows = sample.mapInPandas(strongest, "x array<int>, n int, label int").toPandas()
    rows = rows.assign(key=[tuple(x) for x in rows["x"]]).sort_values(["label", "n", "key"])
    x = np.array(rows["x"].tolist(), np.int32).reshape(-1, WINDOW, 2)
    filled = np.arange(WINDOW) < rows["n"].to_numpy()[:, None]
    tables = [_evidence(clean, toxic, rate, own) for own in (0, 1)]
    return ToxicityModel(_evidence(clean, toxic, rate), *_train(x, filled, rows["label"].to_numpy(np.float32), tables))


def score_texts(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    """The score of each text, 0 to 1."""
    best = np.zeros(len(texts))
    carried: tuple[np.ndarray, np.ndarray] | None = None
    for block in blocks(texts):
        document, buckets = block.document, _buckets(block, model.evidence)
        if carried is not None and len(document) and document[0] == carried[0][0]:
            document, buckets = np.concatenate([carried[0], document]), np.concatenate([carried[1], buckets])
        if len(document):
            owner, x, filled = _windows(document, buckets)
            np.maximum.at(best, owner, _scores(x, filled, model))
            last = document[-WINDOW:] == document[-1]
            carried = document[-WINDOW:][last], buckets[-WINDOW:][last]
    return np.clip(best, 0, 1)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The toxicity of each text, 0 to 1."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series(np.concatenate([np.zeros(0), *(score_texts(texts[part], model) for part in chunks(texts))]))

    return F.pandas_udf(score, "double")(text)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document.  ``held_out`` documents had no part in training; ``predicted`` is 1
    from a score of 0.5."""
    documents = read_source(spark, source_dir, "documents")
    model = fit(documents, read_source(spark, source_dir, "labels"))
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame, labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The ``documents`` that score below ``threshold``, with all their columns; the model learns
    from the ``labelled`` documents."""
    return documents.where(toxicity(F.col("text"), fit(labelled, labels)) < threshold)
