import hashlib
import random

import numpy as np

from ledgerlake.llm import digest
from tests.conftest import data_dir


def test_levels_follow_the_entropy_of_each_window():
    data = np.frombuffer(b"aaaaaaaaaaaaaaaaaaaabcabcabc the quick brown fox 0123456789", np.uint8)
    levels = digest._levels(data)
    for i in range(len(data) - digest.WINDOW + 1):
        share = np.bincount(data[i : i + digest.WINDOW]) / digest.WINDOW
        entropy = -(share[share > 0] * np.log2(share[share > 0])).sum()
        assert abs(levels[i] - entropy / np.log2(digest.WINDOW) * digest.LEVELS) <= 1


def test_edited_copies_are_closer_than_the_next_document(spark):
    documents = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    rows = sorted(digest.digest_report(documents.repartition(7)).collect(), key=lambda r: -r["doc_id"])
    texts = [r["text"] for r in documents.orderBy(documents.doc_id.desc()).collect()]
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, texts[1:] + texts[:1])]
    assert [r["edited_sha256"] for r in rows] == [hashlib.sha256(t.encode()).hexdigest() for t in edited]
    assert np.mean([r["near_edited"] > r["near_next"] for r in rows]) > 0.97


def test_near_copies_are_alike_at_every_length():
    draw = random.Random(2)
    text = " ".join("".join(draw.choices("etaoinshrdlu", k=draw.randrange(2, 9))) for _ in range(400))
    counts = np.bincount(digest._levels(np.frombuffer(text.encode(), np.uint8)), minlength=digest.LEVELS + 1)
    sizes = (400, 500, 508, 516, 524, 600)
    found = dict(zip(sizes, digest.digests([text[:n] for n in sizes], counts)))
    assert min(digest.likeness(found[a], found[b]) for a in sizes for b in sizes) > 0.9
    other = digest.digests([text[1000:1508], text[1000:1516]], counts)
    assert max(digest.likeness(a, b) for a in found.values() for b in other) < 0.2


def test_odd_rows(odd_documents, no_documents):
    rows = {r["doc_id"]: r for r in digest.digest_report(odd_documents).collect()}
    assert len(rows) == 9 and rows[0]["n_chars"] == 0 and rows[0]["fingerprint"] == rows[1]["fingerprint"] == ""
    assert rows[4]["fingerprint"] == rows[5]["fingerprint"] and rows[5]["near_next"] == 1
    assert digest.digest_report(no_documents).count() == 0


def test_rows_without_id_are_digested(spark):
    for ids in ([None], [None, None], [3, None, 7, None]):
        rows = [(key, f"text number {i} of a few short ones") for i, key in enumerate(ids)]
        found = digest.digest_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        assert sorted(str(r["doc_id"]) for r in found) == sorted(map(str, ids))
